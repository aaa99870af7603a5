"""Time arithmetic on epoch milliseconds.

All calculations are in UTC, so results do not depend on the session time zone.

Jobs group and filter by integer bucket index or epoch day, which is defined even for times logged
in the wrong unit. They convert to a timestamp or date only for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    timestamp_millis,
    unix_millis,
    when,
)

from portcullis import settings

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sentinel end time for open-ended intervals.
MAX_EPOCH_MS = 2**63 - 1

# Maximum offset from the epoch that a Spark timestamp can represent.
_TIMESTAMP_RANGE_MS = MAX_EPOCH_MS // 1000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def bucket_number(
    millis: Column | str, width_ms: int = settings.RATE_WINDOW_MS
) -> Column:
    """Return the epoch-aligned bucket index, ``floor(millis / width_ms)``."""
    truncated = call_function("div", _to_column(millis), lit(width_ms).cast("long"))
    return truncated - (_to_column(millis) % width_ms < 0).cast("long")


def date_number(millis: Column | str) -> Column:
    """Return the UTC date as days since the epoch."""
    return bucket_number(millis, DAY_MS)


def bucket_start(
    bucket: Column | str, width_ms: int = settings.RATE_WINDOW_MS
) -> Column:
    """Return a bucket's start time, or null outside the timestamp range (about 292,000 years)."""
    max_bucket = _TIMESTAMP_RANGE_MS // width_ms
    valid_bucket = when(
        _to_column(bucket).between(-max_bucket, max_bucket), _to_column(bucket)
    )
    return timestamp_millis(valid_bucket * width_ms)


def as_date(epoch_day: Column | str) -> Column:
    """Convert an epoch day to a date, or null outside the date range (over five million years)."""
    return date_from_unix_date(_to_column(epoch_day).try_cast("int"))


def time_bucket(
    millis: Column | str, width_ms: int = settings.RATE_WINDOW_MS
) -> Column:
    """Return the start of the epoch-aligned bucket containing ``millis``."""
    return bucket_start(bucket_number(millis, width_ms), width_ms)


def event_time(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    return time_bucket(millis, SECOND_MS)


def hour_of_day(millis: Column | str) -> Column:
    """Return the hour component (0-23) of an epoch time or a duration."""
    return pmod(bucket_number(millis, HOUR_MS), lit(24))


def ceil_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a microsecond-precision timestamp to epoch milliseconds, rounding up.

    A request precedes the timestamp if and only if its time is less than this value.
    """
    return unix_millis(_to_column(timestamp) + expr("INTERVAL 999 MICROSECONDS"))


def day_to_date(day: Column | str) -> Column:
    """Parse a log day (yyyy/MM/dd) as a date."""
    return replace(_to_column(day), lit("/"), lit("-")).try_cast("date")


def date_to_day(date: Column | str) -> Column:
    """Format a date as a log day (yyyy/MM/dd)."""
    return replace(_to_column(date).cast("string"), lit("-"), lit("/"))


def strict_date(text: Column, separator: str = "-") -> Column:
    """Strictly parse untrusted text as a zero-padded year, month and day; null if invalid."""
    pattern = separator.join((r"\A(?!0000)[0-9]{4}", "[0-9]{2}", r"[0-9]{2}\z"))
    return when(text.rlike(pattern), day_to_date(text))
