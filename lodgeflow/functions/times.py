"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def more_than_days_after(end_col: str, start_col: str, days: int) -> Column:
    """Check whether ``end_col`` is more than ``days`` 24-hour periods after ``start_col``."""
    return F.col(end_col) - F.col(start_col) > F.make_dt_interval(F.lit(days))


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that puts the latest timestamp first when sorted ascending."""
    return F.expr(EPOCH_SQL) - F.col(timestamp_col)
