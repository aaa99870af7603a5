"""Traffic summaries by rule, time, country and site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from portcullis import settings
from portcullis.analyses.scrapers import detect_scrapers
from portcullis.functions.aggregates import num_requests, total, sum_if
from portcullis.functions.conditions import is_allowed, is_blocked, all_not_null
from portcullis.functions.times import (
    DAY_MS,
    HOUR_MS,
    bucket_number,
    bucket_start,
    date_number,
    hour_of_day,
)
from portcullis.operators.lineage import checkpoint, checkpoint_measuring

ROLLUP_LEVELS = ("site", "day", "action", "terminating_rule")


def traffic_rollup(log: DataFrame, levels: Sequence[str] = ROLLUP_LEVELS) -> DataFrame:
    """Roll up request and distinct IP counts. ``depth`` is the number of levels grouped by."""
    # Pre-aggregate because the rollup duplicates its input for each grouping set.
    counts_by_ip = log.groupBy(*levels, "client_ip").agg(num_requests())
    return (
        counts_by_ip.rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).cast("long").alias("depth"),
            total("num_requests"),
            count_distinct("client_ip").alias("addresses"),
        )
        .select("depth", *levels, "num_requests", "addresses")
    )


def traffic_timeline(
    log: DataFrame, sites: Sequence[str] = settings.SITES
) -> DataFrame:
    """Count total and blocked requests per site and five-minute bucket.

    Covers every date with any traffic, filling empty buckets with zeros. ``trailing_mean`` is the
    one-hour moving average, up to and including the current bucket.
    """
    bucket_ms = settings.RATE_WINDOW_MS
    buckets_per_day = DAY_MS // bucket_ms
    buckets_per_hour = HOUR_MS // bucket_ms
    counts = checkpoint(
        log.filter(all_not_null("unixtime"))
        .groupBy("site", bucket_number("unixtime").alias("bucket"))
        .agg(num_requests(), count_if(is_blocked()).alias("num_blocked"))
    )
    midnight = col("midnight")
    time_spine = (
        counts.select(
            (bucket_number("bucket", buckets_per_day) * buckets_per_day).alias(
                "midnight"
            )
        )
        .distinct()
        .select(
            explode(sequence(midnight, midnight + buckets_per_day - 1)).alias("bucket")
        )
        .withColumn("site", explode(lit(list(sites))))
    )
    # Each site's window partition holds 288 rows per date, regardless of request volume.
    hour_window = (
        Window.partitionBy("site")
        .orderBy("bucket")
        .rangeBetween(1 - buckets_per_hour, 0)
    )
    return (
        time_spine.join(counts, ["site", "bucket"], "left")
        .fillna(0, ["num_requests", "num_blocked"])
        .select(
            "site",
            bucket_start("bucket").alias("time_window"),
            "num_requests",
            "num_blocked",
            (F.sum("num_requests").over(hour_window) / buckets_per_hour).alias(
                "trailing_mean"
            ),
        )
    )


def country_traffic_spikes(
    log: DataFrame, min_requests: int = 50, factor: int = 3
) -> DataFrame:
    """Find hours when a country exceeds both ``min_requests`` and ``factor`` times its baseline.

    The baseline is the median request count for the same hour over the previous seven days, so
    the log's first week is excluded from the results.
    """
    lookback_days = 7
    hourly_counts, first_date = checkpoint_measuring(
        log.filter(all_not_null("unixtime"))
        .groupBy(
            "country",
            date_number("unixtime").alias("date"),
            hour_of_day("unixtime").alias("hour"),
        )
        .agg(num_requests()),
        F.min("date"),
    )
    window = (
        Window.partitionBy("country", "hour")
        .orderBy("date")
        .rangeBetween(-lookback_days, -1)
    )
    # Hours without traffic have no row. Sort descending so that these implicit zeros fall past
    # the end of the array and the median index stays fixed.
    sorted_counts = sort_array(collect_list("num_requests").over(window), asc=False)
    hour_start = bucket_start(col("date") * 24 + col("hour"), HOUR_MS)
    return (
        hourly_counts.withColumn(
            "baseline", zeroifnull(get(sorted_counts, lookback_days // 2))
        )
        .filter(col("date") - lookback_days >= lit(first_date))
        .filter(
            col("num_requests") > greatest(lit(min_requests), factor * col("baseline"))
        )
        .select("country", hour_start.alias("hour_start"), "num_requests", "baseline")
    )


def hourly_traffic_mix(log: DataFrame) -> DataFrame:
    """Break down hourly requests into scraper, verified bot, declared bot and other traffic."""
    label_class = (
        when(col("bot_verified"), "verified_bot")
        .when(col("signal_nobrowser"), "declared_bot")
        .otherwise("other")
    )
    hour = bucket_number("unixtime", HOUR_MS).alias("hour")
    activity = detect_scrapers(
        log, hour, label_class.alias("by_label"), "action"
    ).activity
    traffic_class = when(col("scraper"), "scraper").otherwise(col("by_label"))
    hourly_total = F.sum("num_requests").over(Window.partitionBy("hour"))
    return (
        activity.groupBy("hour", traffic_class.alias("traffic_class"))
        .agg(total("num_requests"), sum_if(is_blocked()).alias("num_blocked"))
        .withColumn("share", col("num_requests") / hourly_total)
        .withColumn("hour", bucket_start("hour", HOUR_MS))
        .withColumnRenamed("hour", "hour_start")
    )


def cross_site_addresses(
    log: DataFrame, sites: Sequence[str] = settings.SITES
) -> DataFrame:
    """Return per-site request and block counts for each IP that was blocked at least once.

    ``open_site`` is the first of ``sites`` that allowed the IP and never blocked it.
    """
    count_exprs, open_site_exprs = [], []
    for site in sites:
        is_site = col("site") == site
        num_blocked = count_if(is_site & is_blocked())
        count_exprs.append(count_if(is_site).alias(f"{site.lower()}_requests"))
        count_exprs.append(num_blocked.alias(f"{site.lower()}_blocked"))
        open_site_exprs.append(
            when(bool_or(is_site & is_allowed()) & (num_blocked == 0), site)
        )
    return (
        log.filter(all_not_null("client_ip"))
        .groupBy("client_ip")
        .agg(
            *count_exprs,
            coalesce(*open_site_exprs).alias("open_site"),
            bool_or(is_blocked()).alias("hit"),
        )
        .filter("hit")
        .drop("hit")
    )
