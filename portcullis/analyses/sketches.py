"""Bounded-size daily sketches and the cardinality and frequency estimates derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from portcullis.analyses.scrapers import detect_scrapers
from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import all_not_null, has_session
from portcullis.functions.times import date_to_day, day_to_date
from portcullis.operators.lineage import checkpoint
from portcullis.operators.projections import select_once
from portcullis.sources.scopes import SCOPE_COLUMNS

CLIENT_SUMMARY_SCHEMA = """
    site string, day string, num_requests bigint,
    addresses binary, sessions binary, user_agents binary
"""
FREQUENCY_SUMMARY_SCHEMA = """
    site string, day string, dimension string, total_requests bigint,
    frequent_items struct<
        sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string
    >
"""
HEAVY_HITTER_DIMENSIONS = ("client_ip", "user_agent", "uri")

# With 2**15 entries a distinct count has a standard error of about 0.6 percent.
_LOG2_ENTRIES = 15

# Tracking this many items bounds the frequency error at about 0.02 percent of all requests.
_TRACKED_ITEMS = 10_000

# Each task builds partial sketches. Merge them in batches of this size first, so that no single
# task has to merge all of a day's sketches.
_SKETCHES_PER_MERGE = 256

_CLIENT_SKETCHES = ("addresses", "sessions", "user_agents")


def client_summaries(log: DataFrame) -> DataFrame:
    """Count requests and build HyperLogLog sketches of IPs, sessions and agents by site and day."""
    sketch_inputs = {
        "addresses": ("client_ip", all_not_null("client_ip")),
        "sessions": ("c_session", has_session()),
        "user_agents": ("user_agent", all_not_null("user_agent")),
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(when(is_present, xxhash64(column)), _LOG2_ENTRIES).alias(name)
        for name, (column, is_present) in sketch_inputs.items()
    )
    requests = select_once(log, *SCOPE_COLUMNS, "client_ip", "c_session", "user_agent")
    return (
        _by_day_and_shard(requests)
        .agg(num_requests(), *sketches)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            total("num_requests"),
            *(hll_union_agg(n).alias(n) for n in _CLIENT_SKETCHES),
        )
    )


def distinct_clients(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per site and day, plus a per-site total row with a null day."""
    return summaries.groupingSets([SCOPE_COLUMNS, ["site"]], *SCOPE_COLUMNS).agg(
        total("num_requests"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _CLIENT_SKETCHES
        ),
    )


def frequency_summaries(
    log: DataFrame, dimensions: Sequence[str] = HEAVY_HITTER_DIMENSIONS
) -> DataFrame:
    """Count non-null values and build a frequent-items sketch per site, day and dimension."""
    summaries = (
        struct(
            lit(dimension).alias("dimension"),
            count(dimension).alias("total_requests"),
            _frequent_items("approx_top_k_accumulate", dimension),
        )
        for dimension in dimensions
    )
    return (
        _by_day_and_shard(log.select(*SCOPE_COLUMNS, *dimensions))
        .agg(array(*summaries).alias("summaries"))
        .select(*SCOPE_COLUMNS, inline("summaries"))
        .groupBy(*SCOPE_COLUMNS, "dimension")
        .agg(total("total_requests"), _frequent_items("approx_top_k_combine"))
    )


def heavy_hitters(summaries: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return items whose estimated share of their dimension's requests exceeds ``min_share``.

    The default threshold returns every item above 0.2 percent and none below 0.1 percent.
    """
    # At most 1 / min_share items can qualify. Add one because the sketch may also return null.
    max_items = lit(int(1 / min_share) + 1)
    top_items = call_function("approx_top_k_estimate", col("frequent_items"), max_items)
    return (
        summaries.groupBy("dimension")
        .agg(total("total_requests"), _frequent_items("approx_top_k_combine"))
        .select("dimension", inline(top_items), "total_requests")
        .filter(
            all_not_null("item") & (col("count") > min_share * col("total_requests"))
        )
        .withColumnRenamed("count", "estimated_requests")
    )


def proxy_reuse(log: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the scraper IP sets for each pair of days.

    The self-join uses one Theta sketch per day, so its cost is independent of the log's size.
    """
    daily_sketches = checkpoint(
        detect_scrapers(log, "client_ip")
        .activity.filter(col("scraper") & all_not_null("client_ip"))
        .groupBy(day_to_date("day").alias("date"))
        .agg(theta_sketch_agg(xxhash64("client_ip"), _LOG2_ENTRIES).alias("pool"))
    )
    date_pairs = (
        daily_sketches.toDF("date_a", "pool_a")
        .withColumn("dates", daily_sketches.agg(collect_list("date")).scalar())
        .select("date_a", "pool_a", explode("dates").alias("date_b"))
        .filter(col("date_a") < col("date_b"))
    )
    intersection_size = theta_sketch_estimate(theta_intersection("pool_a", "pool_b"))
    union_size = theta_sketch_estimate(theta_union("pool_a", "pool_b", _LOG2_ENTRIES))
    return date_pairs.join(
        daily_sketches.toDF("date_b", "pool_b").hint("merge"), "date_b"
    ).select(
        date_to_day("date_a").alias("day_a"),
        date_to_day("date_b").alias("day_b"),
        least(intersection_size, union_size).alias("shared_addresses"),
        union_size.alias("all_addresses"),
    )


def _by_day_and_shard(requests: DataFrame) -> GroupedData:
    shard = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    return requests.withColumn("shard", shard).groupBy(*SCOPE_COLUMNS, "shard")


def _frequent_items(agg_name: str, column: str = "frequent_items") -> Column:
    return call_function(agg_name, col(column), lit(_TRACKED_ITEMS)).alias(
        "frequent_items"
    )
