"""Arrival time expressions evaluated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_year(timestamp: str) -> Column:
    """Extract the UTC calendar year from a timestamp."""
    return F.expr(
        f"year(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))))"
    )


def is_late(timestamp: str, year: str = "year", quarter: str = "quarter") -> Column:
    """Check whether the timestamp is at or after the end of the quarter following the given one."""
    months = f"({quarter} + 1) * 3"
    return F.expr(
        f"{timestamp} >= make_timestamp_ltz({year} + {months} DIV 12, {months} % 12 + 1, 1, 0, 0, 0, 'UTC')"
    )
