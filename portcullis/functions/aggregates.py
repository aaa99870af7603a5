"""Aggregate expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from portcullis.functions.times import DAY_MS, SECOND_MS, bucket_number, hour_of_day


def num_requests() -> Column:
    """Count the rows in the group."""
    return count("*").alias("num_requests")


def total(column: str) -> Column:
    """Sum a column of partial counts, keeping its name."""
    return F.sum(column).alias(column)


def sum_if(condition: Column, column: str = "num_requests") -> Column:
    """Sum a column over the rows matching the condition, or return 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def share_if(condition: Column) -> Column:
    """Return the fraction of rows in the group that match the condition."""
    return count_if(condition) / count("*")


def distinct_count(column: str) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(struct(column))


def active_days(day: Column) -> Column:
    """Collect distinct days in ascending order. The array size is bounded by the date range."""
    return array_sort(collect_set(day))


def active_hours(
    start: str = "start_unixtime", end: str = "end_unixtime"
) -> tuple[Column, Column]:
    """Return the UTC hour of the earliest request (0-23) and the hour after the latest (1-24)."""
    return (
        hour_of_day(F.min(start)).alias("first_hour"),
        (hour_of_day(F.max(end)) + 1).alias("last_hour"),
    )


def activity_span(start: str = "start_unixtime", end: str = "end_unixtime") -> Column:
    """Return whole hours from the first to the last active second, modulo 24 (26 hours gives 2)."""
    seconds = bucket_number(F.max(end), SECOND_MS) - bucket_number(
        F.min(start), SECOND_MS
    )
    return hour_of_day(seconds % (DAY_MS // SECOND_MS) * SECOND_MS)


def scraped_share() -> tuple[Column, Column]:
    """Sum request counts over all rows and over the rows flagged as ``scraper``."""
    return total("num_requests"), sum_if(col("scraper")).alias("num_scraped")
