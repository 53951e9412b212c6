"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"CAST(CAST(`{column}` AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(`{column}`))"
    )


def week_start(column: str) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return F.trunc(F.col(column).cast("date"), "week")
