"""Inputs for tuning attack rules: paths probed by scanners and query parameter profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    inline,
    length,
    sort_array,
    transform,
    when,
)

from portcullis import settings
from portcullis.functions.aggregates import num_requests, total, sum_if
from portcullis.functions.conditions import is_allowed, all_not_null
from portcullis.functions.http import query_parameters
from portcullis.operators.lookups import Lookup


def missed_probes(
    log: DataFrame, min_scanners: int = 3, rule: str = settings.ATTACK_RULE
) -> DataFrame:
    """Find paths that are requested mostly by scanners and were allowed at least once.

    A scanner is any IP that has triggered the attack rule. A path needs at least ``min_scanners``
    scanners, making up more than half of its IPs. Counts span all sites and days.
    """
    requests = log.filter(all_not_null("client_ip"))
    matches_rule = col("terminating_rule") == rule
    scanners = Lookup(
        requests.filter(matches_rule).select("client_ip").distinct(), ["client_ip"]
    )
    uri_ip_counts = (
        requests.filter(all_not_null("uri"))
        .groupBy("uri", "client_ip")
        .agg(
            num_requests(),
            count_if(matches_rule).alias("num_caught"),
            count_if(is_allowed()).alias("num_allowed"),
            F.max(when(is_allowed(), col("unixtime"))).alias("last_allowed"),
        )
    )
    return (
        scanners.mark(uri_ip_counts, "is_scanner")
        .groupBy("uri")
        .agg(
            count("*").alias("addresses"),
            count_if("is_scanner").alias("scanners"),
            *map(total, ("num_requests", "num_caught", "num_allowed")),
            F.max("last_allowed").alias("last_allowed_unixtime"),
        )
        .filter(
            (col("scanners") >= min_scanners) & (2 * col("scanners") > col("addresses"))
        )
        .filter(col("num_allowed") > 0)
    )


def query_parameter_profile(log: DataFrame) -> DataFrame:
    """Profile query parameter usage and values per site, page and decoded parameter name.

    ``num_doubled`` counts the requests that contain the parameter more than once. ``numeric_share``
    is the fraction of its occurrences whose value consists of ASCII digits.
    """
    params = col("pieces")

    def with_occurrence_flags(param: Column, index: Column) -> Column:
        """Flag the first and second occurrence of a parameter name. The array must be sorted."""
        seen, seen_twice = (
            get(params, index - offset)["name"].eqNullSafe(param["name"])
            for offset in (1, 2)
        )
        return param.withField("is_first", ~seen).withField(
            "is_second", seen & ~seen_twice
        )

    page_keys = ("site", "uri_c")
    is_numeric = col("value").rlike(r"\A[0-9]+\z")
    return (
        log.filter(col("params") != "")
        .select(
            *page_keys,
            "action",
            sort_array(query_parameters(col("params"))).alias("pieces"),
        )
        .select(*page_keys, "action", inline(transform(params, with_occurrence_flags)))
        .groupBy(*page_keys, "name", "value")
        .agg(
            count("*").alias("num_pieces"),
            count_if("is_first").alias("num_requests"),
            count_if(col("is_first") & is_allowed()).alias("num_allowed"),
            count_if("is_second").alias("num_doubled"),
        )
        .groupBy(*page_keys, col("name").alias("param_name"))
        .agg(
            *map(total, ("num_requests", "num_allowed", "num_doubled")),
            count("*").alias("distinct_values"),
            F.max(length("value")).cast("long").alias("max_length"),
            (sum_if(is_numeric, "num_pieces") / F.sum("num_pieces")).alias(
                "numeric_share"
            ),
        )
    )
