"""Validation and typing of raw socket lines, as column expressions.

Each parser returns a struct column with an ``ok`` flag and the typed fields, so one
projection both routes a line (accepted or quarantined) and types it, without Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sensor line is "<id> <temperature> <epoch seconds>" separated by single spaces.
# \z is the very end of the text; $ would let a line break follow.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A keyed time line is "key,yyyy-MM-dd HH:mm:ss"; the shape is checked before the calendar.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def sensor_fields(line: Column | str) -> Column:
    """struct<ok, sensor_id int, temperature double, ts bigint> for a sensor line.

    The line is split at every single space without trimming, so a leading or doubled space
    makes an empty field and the line is rejected. Fields after the third are ignored.
    """
    line = F.col(line) if isinstance(line, str) else line
    # At most four parts: the three fields and the untouched rest (a long trailing comment
    # is never split).
    parts = F.split(line, " ", 4)
    f1, f2, f3 = (F.get(parts, i) for i in range(3))
    sensor_id = F.when(f1.rlike(INT_TEXT), f1.try_cast("int"))
    temperature = F.when(f2.rlike(DECIMAL_TEXT), f2.try_cast("double"))
    ts = F.when(f3.rlike(INT_TEXT), f3.try_cast("bigint"))
    ok = (F.size(parts) >= 3) & sensor_id.isNotNull() & temperature.isNotNull() & ts.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        sensor_id.alias("sensor_id"),
        temperature.alias("temperature"),
        ts.alias("ts"),
    )


def keyed_time_fields(line: Column | str) -> Column:
    """struct<ok, key string, event_time timestamp> for a ``key,yyyy-MM-dd HH:mm:ss`` line.

    The time must have exactly that shape and be a real calendar instant (hour 00-23,
    minute and second 00-59); it is read as UTC. Fields after the second are ignored.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ",", 3)
    key, text = F.get(parts, 0), F.get(parts, 1)
    event_time = F.when(
        text.rlike(DATETIME_TEXT),
        F.try_to_timestamp(text, F.lit(DATETIME_PATTERN)),
    ).cast("timestamp")
    ok = (F.size(parts) >= 2) & event_time.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        key.alias("key"),
        event_time.alias("event_time"),
    )


# Text shapes accepted for each declared type of a delimited field.
_FIELD_TEXT = {
    "int": INT_TEXT, "bigint": INT_TEXT, "smallint": INT_TEXT, "tinyint": INT_TEXT,
    "double": DECIMAL_TEXT, "float": DECIMAL_TEXT,
}


def delimited_fields(line: Column | str, sep: str, fields: list[tuple[str, str]]) -> Column:
    """struct<ok, field...> of a line split at every ``sep``, fields converted by position.

    ``fields`` is ``[(name, spark type), ...]``. Extra trailing fields are ignored; a missing
    or malformed field makes ``ok`` false (its value is null), so callers can quarantine
    the line or stop at it.
    """
    line = F.col(line) if isinstance(line, str) else line
    # A regex pattern: separators that are regex metacharacters are escaped.
    parts = F.split(line, re.escape(sep), len(fields) + 1)
    typed, checks = [], [F.size(parts) >= len(fields)]
    for i, (name, dtype) in enumerate(fields):
        text = F.get(parts, i)
        shape = _FIELD_TEXT.get(dtype)
        value = text if dtype == "string" else F.when(text.rlike(shape), text.try_cast(dtype)) if shape else text.try_cast(dtype)
        typed.append(value.alias(name))
        checks.append(value.isNotNull())
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *typed)
