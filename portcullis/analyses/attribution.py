"""Attribution of scraper traffic to networks and client tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    max_by,
    struct,
    substring_index,
    when,
)

from portcullis.analyses.enrichment import enrich_requests
from portcullis.analyses.scrapers import detect_scrapers
from portcullis.functions.addresses import ipv4_number, is_ipv4_range, network_prefix
from portcullis.functions.aggregates import scraped_share, total
from portcullis.functions.conditions import all_not_null, has_session
from portcullis.functions.http import header_fingerprint
from portcullis.operators.lookups import Lookup
from portcullis.operators.ranking import top_n_per_group

NETWORK_FIELDS = ("network_id", "owner_name", "kind")


def scraper_networks(log: DataFrame, networks: DataFrame) -> DataFrame:
    """Count total and scraper requests per network. Unmatched IPs are grouped into one row."""
    activity = detect_scrapers(log, "client_ip").activity
    ip_counts = activity.groupBy("client_ip").agg(*scraped_share())
    return (
        with_network(ip_counts, networks)
        .groupBy(*NETWORK_FIELDS)
        .agg(
            total("num_requests"),
            total("num_scraped"),
            count("client_ip").alias("addresses"),
        )
    )


def with_network(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """Add the IPv4 network of each distinct ``client_ip`` by longest-prefix match.

    Ties are broken by network id. Each IP is exploded to one row per prefix length in use (at most
    33), which allows an equi-join instead of a range join.
    """
    cidr = col("cidr")
    prefix_length = substring_index(cidr, "/", -1).try_cast("int")
    prefix = network_prefix(ipv4_number(substring_index(cidr, "/", 1)), prefix_length)
    ipv4_networks = networks.filter(is_ipv4_range(cidr)).select(
        prefix_length.alias("length"), prefix.alias("prefix"), *NETWORK_FIELDS
    )
    join_keys = ["length", "prefix"]
    lookup = Lookup(
        top_n_per_group(ipv4_networks, join_keys, [col("network_id")], 1), join_keys
    )
    lengths = lookup.rows.agg(collect_set("length")).scalar()
    ip_prefixes = (
        addresses.withColumns(
            {"number": ipv4_number(col("client_ip")), "lengths": lengths}
        )
        .select(*addresses.columns, "number", explode_outer("lengths").alias("length"))
        .withColumn("prefix", network_prefix(col("number"), col("length")))
    )
    matched_length = when(all_not_null("network_id"), col("length"))
    return (
        lookup.join(ip_prefixes, "left")
        .groupBy(*addresses.columns)
        .agg(max_by(struct(*NETWORK_FIELDS), matched_length).alias("network"))
        .select(*addresses.columns, "network.*")
    )


def header_fingerprints(raw_log: DataFrame) -> DataFrame:
    """Count requests, user agents and sessions per header-order fingerprint.

    A tool sends its headers in the same order regardless of the user agent it reports.
    """
    log = enrich_requests(
        raw_log, col("httprequest.headers.name").alias("header_names")
    )
    # Compute the fingerprint once per pre-aggregated row rather than once per request.
    return (
        detect_scrapers(log, "header_names")
        .activity.groupBy(header_fingerprint(col("header_names")).alias("fingerprint"))
        .agg(
            *scraped_share(),
            count_distinct("user_agent").alias("user_agents"),
            count_distinct(when(has_session(), col("c_session"))).alias("sessions"),
        )
    )
