"""Persisted client IP profiles, updated incrementally from daily logs."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import is_blocked, all_not_null
from portcullis.sources.scopes import log_day
from portcullis.sources.snapshots import SnapshotStore


def merge_days(
    profiles: SnapshotStore, log: DataFrame, dates: Iterable[dt.date]
) -> list[str]:
    """Merge the logs for any unprocessed ``dates`` into the profiles, and return the merged days.

    Processed days are never reread. The list of processed days is committed together with the rows,
    so each day is counted exactly once, even if it is replayed or arrives out of order.
    """
    processed_days = profiles.notes()
    new_days = sorted(set(map(log_day, dates)) - set(processed_days))
    if new_days or profiles.is_empty():
        partial_profiles = _daily_profiles(log.filter(col("day").isin(new_days)))
        if not profiles.is_empty():
            partial_profiles = partial_profiles.unionByName(profiles.read())
        profiles.store(
            _combine_profiles(partial_profiles), sorted([*processed_days, *new_days])
        )
    return new_days


def read_profiles(profiles: SnapshotStore) -> DataFrame:
    """Read the current profiles, including the last known country of each client IP."""
    snapshot = profiles.read()
    return snapshot.withColumn("last_country", col("last_located.country")).drop(
        "last_located"
    )


def _daily_profiles(log: DataFrame) -> DataFrame:
    # Store the country with its request's sort key so late-arriving rows can't overwrite newer ones.
    location = when(
        all_not_null("unixtime", "country"),
        struct("unixtime", "request_id", "day", "country"),
    )
    return (
        log.filter(all_not_null("client_ip"))
        .groupBy("client_ip", "day")
        .agg(
            num_requests(),
            count_if(is_blocked()).alias("num_blocked"),
            lit(1).cast("long").alias("days_seen"),
            F.min("unixtime").alias("first_unixtime"),
            F.max("unixtime").alias("last_unixtime"),
            F.max(location).alias("last_located"),
        )
        .drop("day")
    )


def _combine_profiles(partial_profiles: DataFrame) -> DataFrame:
    return partial_profiles.groupBy("client_ip").agg(
        total("num_requests"),
        total("num_blocked"),
        total("days_seen"),
        F.min("first_unixtime").alias("first_unixtime"),
        F.max("last_unixtime").alias("last_unixtime"),
        F.max("last_located").alias("last_located"),
    )
