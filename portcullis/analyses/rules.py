"""Audits of firewall rules, IP lists and challenges against the request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from portcullis import settings
from portcullis.analyses.enrichment import REQUEST_KEY
from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import (
    is_allowed,
    is_blocked,
    is_challenged,
    all_not_null,
)
from portcullis.functions.times import (
    DAY_MS,
    MAX_EPOCH_MS,
    bucket_number,
    ceil_epoch_millis,
)
from portcullis.operators.intervals import min_active_value_history
from portcullis.operators.lookups import Lookup
from portcullis.operators.sequences import Sequences, as_of_join


def blocking_rules(rule_versions: DataFrame) -> list[str]:
    """Return the sorted IDs of firewall rules that have a BLOCK action in any version."""
    rule_ids = (
        rule_versions.filter(col("rule_action") == "BLOCK").select("rule_id").distinct()
    )
    return sorted(row.rule_id for row in rule_ids.collect())


def rule_version_hits(log: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Count the requests terminated by each rule version, and those with a mismatched action.

    Versions with no hits are included. Requests that match no active version of their rule are
    grouped under a null ``version_id``.
    """
    requests = _decided_requests(log, "action")
    request_time = col("unixtime")
    is_active = (request_time >= col("start_unixtime")) & (
        request_time < col("end_unixtime")
    )
    return (
        Lookup(_version_periods(rule_versions), ["rule_id"])
        .join(requests, "left", is_active)
        .unionByName(
            rule_versions.select("rule_id", "version_id"), allowMissingColumns=True
        )
        .groupBy("rule_id", "version_id")
        .agg(
            count(request_time).alias("num_requests"),
            count_if(col("action") != col("rule_action")).alias("other_action"),
            F.max(request_time).alias("last_unixtime"),
        )
    )


def rule_change_impact(
    log: DataFrame, rule_versions: DataFrame, window_ms: int = DAY_MS
) -> DataFrame:
    """Compare a rule's hits in the ``window_ms`` before and after each version took effect.

    Both windows are clipped at the adjacent version changes, so a version is only compared with
    its predecessor; ``ms_before`` and ``ms_after`` are the window lengths. ``new_addresses`` counts
    IPs that hit the rule only after the change, and ``lost_addresses`` only before. Versions with
    an empty validity interval, or with no hits in either window, are omitted.
    """
    start = col("start_unixtime")
    time = col("unixtime")
    client_ip = col("client_ip")
    previous_start = lag(start).over(Window.partitionBy("rule_id").orderBy(start))
    changes = (
        _version_periods(rule_versions)
        .filter(start < col("end_unixtime"))
        .withColumn("ms_before", least(start - previous_start, lit(window_ms)))
        .withColumn("ms_after", least("end_unixtime", start + window_ms) - start)
    )
    in_window = (time >= start - col("ms_before")) & (time < start + col("ms_after"))
    version_keys = ("rule_id", "version_id", "ms_before", "ms_after")
    return (
        Lookup(changes, ["rule_id"])
        .join(_decided_requests(log, "client_ip"), "inner", in_window)
        .groupBy(*version_keys, "client_ip")
        .agg(
            count_if(time < start).alias("requests_before"),
            count_if(time >= start).alias("requests_after"),
        )
        .groupBy(*version_keys)
        .agg(
            total("requests_before"),
            total("requests_after"),
            count(when(col("requests_before") == 0, client_ip)).alias("new_addresses"),
            count(when(col("requests_after") == 0, client_ip)).alias("lost_addresses"),
        )
    )


def _version_periods(rule_versions: DataFrame) -> DataFrame:
    """Return each rule version with its half-open, possibly empty validity interval."""
    version_window = Window.partitionBy("rule_id").orderBy("valid_from", "version_id")
    start = ceil_epoch_millis("valid_from")
    return rule_versions.select(
        "rule_id",
        "version_id",
        "rule_action",
        start.alias("start_unixtime"),
        lead(start, default=MAX_EPOCH_MS).over(version_window).alias("end_unixtime"),
    )


def _decided_requests(log: DataFrame, *columns: str) -> DataFrame:
    requests = log.filter(all_not_null("terminating_rule", "unixtime"))
    return requests.select(
        col("terminating_rule").alias("rule_id"), "unixtime", *columns
    )


def with_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return IP list entries with their half-open validity intervals in epoch milliseconds."""
    start = ceil_epoch_millis("added_at")
    end = greatest(start, coalesce(ceil_epoch_millis("removed_at"), lit(MAX_EPOCH_MS)))
    return entries.select(
        "entry_id",
        "list_name",
        "client_ip",
        start.alias("start_unixtime"),
        end.alias("end_unixtime"),
    )


def ip_list_audit(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the request count, violation count and last request time for each IP list entry.

    A high-traffic IP may have many entries, so this avoids joining requests to entries. It computes
    running totals per IP instead, and takes their difference between each entry's start and end.
    """
    listed_ips = Lookup(entries.select("client_ip").distinct(), ["client_ip"])
    counts_by_time = (
        listed_ips.matching(
            log.filter(all_not_null("unixtime")).select(
                "client_ip", "unixtime", "action"
            )
        )
        .groupBy("client_ip", "unixtime")
        .agg(
            num_requests(),
            count_if(is_allowed()).alias("num_allowed"),
            count_if(is_blocked()).alias("num_blocked"),
        )
        .withColumns({"last_unixtime": col("unixtime"), "is_request": lit(True)})
    )
    boundary_structs = (
        struct(col(column).alias("unixtime"), lit(sign).alias("sign"))
        for column, sign in (("start_unixtime", -1), ("end_unixtime", 1))
    )
    boundary_events = with_validity_intervals(entries).select(
        "entry_id",
        "list_name",
        "client_ip",
        lit(False).alias("is_request"),
        inline(array(*boundary_structs)),
    )
    timeline = Sequences(
        counts_by_time.unionByName(boundary_events, allowMissingColumns=True),
        keys=["client_ip"],
        order=["unixtime", "is_request", "entry_id", "sign"],
    )
    violation_count = when(col("list_name") == "deny", col("num_allowed")).when(
        col("list_name") == "allow", col("num_blocked")
    )
    return (
        timeline.accumulate(
            num_requests=F.sum,
            num_allowed=F.sum,
            num_blocked=F.sum,
            last_unixtime=F.max,
        )
        .filter(~col("is_request"))
        .withColumn("num_requests", col("sign") * zeroifnull("num_requests"))
        .withColumn("violations", col("sign") * zeroifnull(violation_count))
        .groupBy("entry_id", "list_name")
        .agg(
            total("num_requests"),
            total("violations"),
            when(F.sum("num_requests") > 0, F.max("last_unixtime")).alias(
                "last_unixtime"
            ),
        )
    )


def deny_history(entries: DataFrame) -> DataFrame:
    """Return the change history of each IP's effective deny ``entry_id``, null when not denied.

    The lowest ID takes precedence among overlapping deny entries. Any allow entry overrides them.
    """
    intervals = with_validity_intervals(entries).withColumns(
        {
            name: when(col("list_name") == name, col("entry_id"))
            for name in ("allow", "deny")
        }
    )
    return min_active_value_history(intervals, ["client_ip"], ["allow", "deny"]).select(
        "client_ip", "unixtime", when(isnull("allow"), col("deny")).alias("entry_id")
    )


def deny_list_leaks(log: DataFrame, history: DataFrame) -> DataFrame:
    """Return requests allowed while their IP was deny-listed, deduplicated per delivery day."""
    denied_ips = Lookup(
        history.filter(all_not_null("entry_id")).select("client_ip").distinct(),
        ["client_ip"],
    )
    allowed_requests = log.filter(is_allowed() & all_not_null("unixtime")).select(
        *REQUEST_KEY, "day", "client_ip", "unixtime"
    )
    candidates = denied_ips.matching(allowed_requests).distinct()
    return (
        as_of_join(
            candidates, history, ["client_ip"], "unixtime", [*REQUEST_KEY, "day"]
        )
        .select(*allowed_requests.columns, "latest.entry_id")
        .filter(all_not_null("entry_id"))
    )


def captcha_outcomes(
    log: DataFrame, timeout_ms: int = settings.RATE_WINDOW_MS
) -> DataFrame:
    """Return the outcome and wait time of each challenge in a single site's log.

    A challenge is ``passed`` if a strictly later request from the same IP and user agent is
    allowed within ``timeout_ms``.
    """
    join_keys = ["client_ip", "user_agent"]
    requests = log.filter(all_not_null("client_ip", "unixtime"))
    challenges = (
        requests.filter(is_challenged())
        .select("request_id", "day", *join_keys, "unixtime")
        .distinct()
    )
    # Only requests in a challenge's time bucket or the next one can fall within the timeout.
    bucket = bucket_number("unixtime", timeout_ms)
    buckets = challenges.select(
        "client_ip", explode(array(bucket, bucket + 1)).alias("bucket")
    )
    allowed = Lookup(buckets.distinct(), buckets.columns).matching(
        requests.filter(is_allowed()).select(
            *join_keys, "unixtime", bucket.alias("bucket")
        )
    )
    # Reverse the time order so that the backward as-of join finds the next allowed request.
    time = col("unixtime")
    reversed_time = bitwise_not("unixtime")
    joined = as_of_join(
        challenges.withColumn("countdown", try_subtract(reversed_time, lit(1))),
        allowed.select(
            *join_keys, reversed_time.alias("countdown"), time.alias("answered")
        ).distinct(),
        join_keys,
        "countdown",
        ["request_id", "day"],
    )
    wait_ms = try_subtract("latest.answered", time)
    passed = coalesce(wait_ms <= timeout_ms, lit(False))
    return joined.select(
        *challenges.columns,
        passed.alias("passed"),
        when(passed, wait_ms).alias("wait_ms")
    )
