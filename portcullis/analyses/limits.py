"""Rate limit tuning, and detection of traffic that the current limit misses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_add,
    when,
    zeroifnull,
)

from portcullis import settings
from portcullis.analyses.rates import with_bucket, with_time_window
from portcullis.functions.addresses import subnet
from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import (
    is_allowed,
    is_blocked,
    is_blocked_by,
    is_endpoint_request,
    all_not_null,
    is_unlisted_traffic,
)
from portcullis.functions.times import (
    HOUR_MS,
    as_date,
    bucket_number,
    bucket_start,
    date_number,
    ceil_epoch_millis,
)
from portcullis.operators.lookups import Lookup
from portcullis.operators.sequences import as_of_join

CANDIDATE_LIMITS = (50, 100, 200, 400, 800, 1600)
RATE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def rate_limit_eligible_requests(log: DataFrame) -> DataFrame:
    """Return the requests that count towards the per-IP rate limit."""
    return log.filter(is_unlisted_traffic() & all_not_null("client_ip", "unixtime"))


def address_rates(
    log: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count rate-limit-eligible requests per IP and five-minute bucket.

    ``by`` adds grouping columns and ``also`` adds aggregate expressions.
    """
    requests = with_bucket(rate_limit_eligible_requests(log))
    return requests.groupBy(*by, "client_ip", "bucket").agg(num_requests(), *also)


def rate_threshold_sweep(
    log: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the buckets, IPs and requests that would have exceeded each candidate limit."""
    rate = col("num_requests")

    def excess_requests(limit: int) -> Column:
        return when(rate > limit, rate - limit)

    ip_counts = (
        address_rates(log)
        .groupBy("client_ip")
        .agg(
            total("num_requests"),
            *(count_if(rate > limit).alias(f"buckets_{limit}") for limit in limits),
            *(
                F.sum(excess_requests(limit)).alias(f"excess_{limit}")
                for limit in limits
            ),
        )
    )
    threshold_metrics = (
        struct(
            lit(limit).cast("long").alias("threshold"),
            zeroifnull(F.sum(f"buckets_{limit}")).alias("buckets"),
            count(f"excess_{limit}").alias("addresses"),
            zeroifnull(F.sum(f"excess_{limit}")).alias("excess_requests"),
        )
        for limit in limits
    )
    return (
        ip_counts.agg(
            array(*threshold_metrics).alias("outcomes"), total("num_requests")
        )
        .select(inline("outcomes"), "num_requests")
        .withColumn("excess_share", col("excess_requests") / col("num_requests"))
        .drop("num_requests")
    )


def approx_rate_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily quantiles of per-IP five-minute rates, with rank error <= 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "num_requests", list(RATE_QUANTILES.values()), accuracy
    )
    return (
        address_rates(log, by=["day"])
        .groupBy("day")
        .agg(
            count("*").alias("buckets"),
            F.max("num_requests").alias("max_rate"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RATE_QUANTILES)
            ),
        )
    )


def sliding_peak_rates(
    log: DataFrame, min_rate: int = settings.FAST_ADDRESS_RATE
) -> DataFrame:
    """Return the peak five-minute sliding-window rate per IP and UTC date, if above ``min_rate``.

    Each request emits +1 on arrival and -1 five minutes later, and the rate is the running sum. A
    fixed bucket's initial rate equals the number of requests that expire within it, so each bucket
    can be summed independently, with at most two rows per millisecond.
    """
    requests = rate_limit_eligible_requests(log).select(
        "client_ip", "unixtime", date_number("unixtime").alias("event_date")
    )
    counts_per_ms = (
        _dates_with_bursts(log, min_rate)
        .matching(requests)
        .groupBy("client_ip", "unixtime")
        .agg(count("*").alias("change"))
    )
    arrival = struct("unixtime", "change")
    expiry = struct(
        try_add("unixtime", lit(settings.RATE_WINDOW_MS)).alias("unixtime"),
        (-col("change")).alias("change"),
    )
    running_window = Window.partitionBy("client_ip", "bucket").orderBy("unixtime")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_rate = F.sum(greatest(-col("change"), lit(0))).over(bucket_window)
    return (
        counts_per_ms.select("client_ip", inline(array(arrival, expiry)))
        .withColumn("bucket", bucket_number("unixtime"))
        .withColumns(
            {
                "rate": initial_rate + F.sum("change").over(running_window),
                "bucket_rate": F.sum(greatest("change", lit(0))).over(bucket_window),
            }
        )
        .filter(col("change") > 0)
        .groupBy("client_ip", date_number("unixtime").alias("event_date"))
        .agg(
            F.max("rate").alias("peak_rate"),
            min_by("unixtime", struct(-col("rate"), "unixtime")).alias("peak_unixtime"),
            F.max("bucket_rate").alias("bucket_peak"),
        )
        .filter(col("peak_rate") > min_rate)
        .withColumn("event_date", as_date("event_date"))
    )


def _dates_with_bursts(log: DataFrame, min_rate: int) -> Lookup:
    """Return a lookup of the (IP, date) pairs needed to find sliding rates above ``min_rate``.

    A sliding window overlaps at most two fixed buckets, so one must exceed half of ``min_rate``.
    """
    buckets_per_day = 24 * HOUR_MS // settings.RATE_WINDOW_MS
    adjacent_dates = array(
        *(bucket_number(col("bucket") + offset, buckets_per_day) for offset in (-1, 1))
    )
    candidate_dates = (
        address_rates(log)
        .filter(2 * col("num_requests") > min_rate)
        .select("client_ip", explode(adjacent_dates).alias("event_date"))
        .distinct()
    )
    return Lookup(candidate_dates, candidate_dates.columns)


def rate_limit_leakage(
    log: DataFrame, rule_versions: DataFrame, rule: str = settings.RATE_LIMIT_RULE
) -> DataFrame:
    """Report leaked requests and time to block for buckets above the limit then in effect."""
    first_bucket = bucket_number(ceil_epoch_millis("valid_from") - 1) + 1
    limits = rule_versions.filter(col("rule_id") == rule).select(
        "rule_id",
        first_bucket.alias("bucket"),
        "valid_from",
        "version_id",
        "rate_limit",
    )
    time_to_block = F.min(when(is_blocked(), col("unixtime"))) - F.min("unixtime")
    agg_exprs = [
        count_if(is_blocked()).alias("num_blocked"),
        count_if(is_allowed()).alias("num_allowed"),
        time_to_block.alias("ms_to_block"),
    ]
    bursts = (
        address_rates(log, also=agg_exprs)
        .filter(col("num_requests") > limits.agg(F.min("rate_limit")).scalar())
        .withColumn("rule_id", lit(rule))
    )
    limit = col("latest.rate_limit")
    return (
        as_of_join(bursts, limits, ["rule_id"], "bucket", ["client_ip"])
        .filter(col("num_requests") > limit)
        .select(
            "client_ip",
            bucket_start("bucket").alias("time_window"),
            limit.alias("rate_limit"),
            "num_requests",
            "num_blocked",
            greatest(col("num_allowed") - limit, lit(0)).alias("leaked"),
            "ms_to_block",
        )
    )


def repeat_offenders(log: DataFrame, min_dates: int = 2) -> DataFrame:
    """Find IPs rate-limited on at least ``min_dates`` UTC dates, with their longest streak."""
    daily_blocks = (
        log.filter(is_blocked_by() & all_not_null("client_ip", "unixtime"))
        .groupBy("client_ip", date_number("unixtime").alias("date"))
        .agg(count("*").alias("num_blocked"))
    )
    # Gaps and islands: date minus row number is constant within a streak of consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("client_ip").orderBy("date"))
    return (
        daily_blocks.withColumn("streak", col("date") - row_number)
        .withColumn(
            "length", count("*").over(Window.partitionBy("client_ip", "streak"))
        )
        .groupBy("client_ip")
        .agg(
            total("num_blocked"),
            count("*").alias("dates_blocked"),
            as_date(F.min("date")).alias("first_date"),
            as_date(F.max("date")).alias("last_date"),
            F.max("length").alias("longest_streak"),
        )
        .filter(col("dates_blocked") >= min_dates)
    )


def subnet_bursts(
    log: DataFrame, min_rate: int = settings.FAST_ADDRESS_RATE
) -> DataFrame:
    """Find buckets in which a /24 subnet exceeds ``min_rate``.

    ``spread_out`` is true if no single IP in the subnet exceeds it.
    """
    return with_time_window(
        address_rates(log)
        .groupBy(subnet(col("client_ip")).alias("subnet"), "bucket")
        .agg(
            total("num_requests"),
            count("*").alias("addresses"),
            F.max("num_requests").alias("top_address_requests"),
        )
        .filter(all_not_null("subnet") & (col("num_requests") > min_rate))
        .withColumn("spread_out", col("top_address_requests") <= min_rate)
    )


def login_attacks(
    log: DataFrame, min_attempts: int = 20, login_page: str = settings.LOGIN_PAGE
) -> DataFrame:
    """Find hours in which an IP made more than ``min_attempts`` login attempts on a site.

    Brute-force attacks are effective at rates far below the general limit. ``peak_rate``, the most
    attempts in a five-minute bucket, shows how low a login-specific limit would have to be.
    """
    is_login_post = is_endpoint_request(login_page) & (col("method") == "POST")
    attempts = log.filter(is_login_post & all_not_null("client_ip", "unixtime"))
    hour = bucket_number("unixtime", HOUR_MS).alias("hour")
    return (
        attempts.groupBy("site", "client_ip", hour, bucket_number("unixtime"))
        .agg(
            count("*").alias("num_attempts"),
            count_if(is_allowed()).alias("num_allowed"),
        )
        .groupBy("site", "client_ip", "hour")
        .agg(
            total("num_attempts"),
            total("num_allowed"),
            F.max("num_attempts").alias("peak_rate"),
        )
        .filter(col("num_attempts") > min_attempts)
        .withColumn("hour", bucket_start("hour", HOUR_MS))
        .withColumnRenamed("hour", "hour_start")
    )
