"""UTC dates and time buckets from `start_time`. Epoch arithmetic keeps them independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def has_start_time() -> Column:
    """Check whether the match has a valid start time. The service sends null or 0 when it is missing."""
    return F.expr("start_time > 0")


def time_bucket(bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals between the Unix epoch and the match's start time."""
    return F.expr(f"start_time DIV {bucket_seconds}")


def match_day() -> Column:
    """Return the UTC date on which the match started, or null if it has no valid start time."""
    return F.when(has_start_time(), F.date_from_unix_date(time_bucket(DAY).cast("int")))


def week_start() -> Column:
    """Return the Monday of the UTC week in which the match started."""
    day = match_day()
    return F.date_sub(day, F.weekday(day))
