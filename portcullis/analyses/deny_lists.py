"""Deny list generation from scraper IPs: candidate selection, CIDR aggregation and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    every,
    explode,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from portcullis.analyses.scrapers import detect_scrapers, ever_flagged
from portcullis.functions.addresses import (
    covering_cidr,
    ipv4_number,
    network_prefix,
    common_prefix_length,
)
from portcullis.functions.aggregates import scraped_share, total, sum_if
from portcullis.functions.conditions import all_not_null, has_session
from portcullis.functions.times import day_to_date

CANDIDATE_LIFETIMES = (1, 3, 7, 14)


def address_usage(log: DataFrame) -> DataFrame:
    """Count scraper and non-scraper requests and sessions per IP.

    An IP is ``safe_to_block`` if it has scraper requests and each of its sessions was flagged on at
    least one day. The same cookie on two sites counts as two sessions.
    """
    detection = detect_scrapers(log, "client_ip")
    sessions = (
        detection.activity.filter(all_not_null("client_ip"))
        .groupBy("client_ip", "site", "c_session")
        .agg(*scraped_share())
    )
    has_scraped = col("num_scraped") > 0
    return (
        ever_flagged(detection.sessions, "site")
        .mark(sessions, "ever_flagged")
        .groupBy("client_ip")
        .agg(
            total("num_scraped"),
            F.sum(col("num_requests") - col("num_scraped")).alias("other_requests"),
            count_if(has_scraped).alias("flagged_sessions"),
            count_if(has_session() & ~col("ever_flagged")).alias("other_sessions"),
        )
        .withColumn("safe_to_block", has_scraped & (col("other_sessions") == 0))
    )


def block_candidates(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Return scraper IPs with no active list entry, and the other traffic a block would affect."""
    listed_ips = entries.filter(isnull("removed_at")).select("client_ip").distinct()
    scraper_ips = address_usage(log).filter(col("num_scraped") > 0)
    return scraper_ips.join(listed_ips, "client_ip", "left_anti")


def deny_list_ranges(
    log: DataFrame, entries: DataFrame, min_prefix_len: int = 24
) -> DataFrame:
    """Aggregate the IPv4 addresses that are safe to block into a minimal set of CIDR ranges.

    Firewall lists have a size limit, and proxy IPs tend to cluster in subnets. Ranges exclude every
    other IP in the log and every allow-listed IP. Each range is as narrow as its IPs permit, with a
    prefix of at least ``min_prefix_len`` bits. Pass the logs of all sites that share the list.
    """
    usage = address_usage(log).select("client_ip", "num_scraped", "safe_to_block")
    allow_listed = entries.filter((col("list_name") == "allow") & isnull("removed_at"))
    ip_int = col("number")
    addresses = (
        usage.union(allow_listed.select("client_ip", lit(0), lit(False)))
        .groupBy(ipv4_number(col("client_ip")).alias("number"))
        .agg(total("num_scraped"), every("safe_to_block").alias("safe_to_block"))
        .filter(all_not_null("number"))
    )
    # Use the shortest prefix that does not cover the nearest excluded IP on either side.
    subnet_window = Window.partitionBy(network_prefix(ip_int, lit(min_prefix_len)))
    excluded_ip = when(~col("safe_to_block"), ip_int)
    nearest_excluded = (
        F.max(excluded_ip).over(subnet_window.orderBy(ip_int)),
        F.min(excluded_ip).over(subnet_window.orderBy(ip_int.desc())),
    )
    prefix_len = greatest(
        lit(min_prefix_len),
        *(common_prefix_length(ip_int, ip) + 1 for ip in nearest_excluded)
    )
    return (
        addresses.withColumn("length", prefix_len)
        .filter("safe_to_block")
        .groupBy("length", network_prefix(ip_int, col("length")).alias("prefix"))
        .agg(
            covering_cidr(F.min(ip_int), F.max(ip_int)).alias("cidr"),
            count("*").alias("addresses"),
            total("num_scraped"),
        )
        .drop("length", "prefix")
    )


def deny_list_backtest(
    log: DataFrame, lifetimes: Sequence[int] = CANDIDATE_LIFETIMES
) -> DataFrame:
    """Count the requests a deny list of past scraper IPs would have blocked, per day and TTL.

    An IP is listed the day after it scrapes, once the daily report is available, and expires after
    ``lifetime_days``. Longer TTLs block more scraper requests, but also more non-scraper requests
    (``other_stopped``). Pass the logs of all sites that share the list.
    """
    daily_counts = (
        detect_scrapers(log, "client_ip")
        .activity.filter(all_not_null("client_ip"))
        .groupBy("client_ip", "day")
        .agg(*scraped_share())
        .withColumn("num_other", col("num_requests") - col("num_scraped"))
    )
    date = day_to_date("day")
    # Each window partition has one row per day, regardless of the IP's request volume.
    ip_window = Window.partitionBy("client_ip").orderBy("day")
    prior_days_window = ip_window.rowsBetween(Window.unboundedPreceding, -1)
    last_scrape_date = F.max(when(col("num_scraped") > 0, date)).over(prior_days_window)
    is_listed = col("age") <= col("lifetime_days")
    return (
        daily_counts.withColumn("age", date_diff(date, last_scrape_date))
        .groupBy("day", "age")
        .agg(total("num_scraped"), total("num_other"))
        .withColumn(
            "lifetime_days", explode(lit(list(lifetimes)).cast("array<bigint>"))
        )
        .groupBy("day", "lifetime_days")
        .agg(
            total("num_scraped"),
            sum_if(is_listed, "num_scraped").alias("scraped_stopped"),
            sum_if(is_listed, "num_other").alias("other_stopped"),
        )
        .withColumn("stopped_share", try_divide("scraped_stopped", "num_scraped"))
    )
