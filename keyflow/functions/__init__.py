"""Column expressions shared by the operators: tokens, line parsing and time columns."""

from keyflow.functions.parsing import keyed_time_fields, sensor_fields
from keyflow.functions.timecols import epoch_millis_time, epoch_seconds_time, micros

__all__ = [
    "epoch_millis_time",
    "epoch_seconds_time",
    "keyed_time_fields",
    "micros",
    "sensor_fields",
]
