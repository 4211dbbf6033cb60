"""keyflow: keyed event analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame, so jobs compose with
``df.transform``. Order-dependent operators take an explicit arrival-order column
(``seq``), because DataFrames carry no order of their own.
"""

from keyflow.session import checkpoint_root, tune_session

__all__ = ["checkpoint_root", "tune_session"]
