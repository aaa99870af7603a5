"""Jobs for scraper detection, network attribution and analysis of scraped content."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.analyses import (
    attribution,
    catalog,
    deny_lists,
    links,
    scrapers,
    signatures,
    sketches,
)
from portcullis.operators.lineage import checkpoint
from portcullis.queries.inputs import (
    all_logs,
    main_log,
    main_raw_log,
    resolve_output_folder,
)
from portcullis.sources.logs import read_table
from portcullis.sources.scopes import log_day, collect_scopes
from portcullis.sources.snapshots import SnapshotStore
from portcullis.sources.tables import PartitionedTable

EVIDENCE_SCHEMA = """
    request_id bigint, day string, unixtime bigint, c_session string, client_ip string,
    user_agent string, uri string, params string, action string, heavy_agent boolean
"""


def scraper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions that use more than nine browser-like user agents in a day."""
    return scrapers.scraper_sessions(all_logs(spark, data_dir))


def heavy_scraper_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user agents with more than 5,000 requests a day in scraper sessions."""
    detection = scrapers.detect_scrapers(all_logs(spark, data_dir))
    return scrapers.heavy_scraper_agents(detection.activity)


def scraper_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all scraper requests as evidence, partitioned by day, flagging high-volume agents."""
    root = f"{resolve_output_folder(spark, out_dir)}/scraper-evidence"
    table = PartitionedTable(spark, root, EVIDENCE_SCHEMA, ["day"])
    columns = ("request_id", "unixtime", "client_ip", "uri", "params", "action")
    log = main_log(spark, data_dir)
    # On a rerun, clear the partitions of logged days that no longer have flagged requests.
    days = (
        [(log_day(scope.date),) for scope in collect_scopes(log)]
        if table.partitions()
        else []
    )
    table.replace(table.clustered(scrapers.scraper_evidence(log, *columns)), days)
    return table.read()


def scraper_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute total traffic and scraper traffic to network owners."""
    networks = read_table(spark, data_dir, "ip_networks")
    return attribution.scraper_networks(main_log(spark, data_dir), networks)


def block_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate unlisted scraper IPs and write those safe to block as a proposed deny list."""
    entries = read_table(spark, data_dir, "ip_list_entries")
    candidates = checkpoint(
        deny_lists.block_candidates(main_log(spark, data_dir), entries)
    )
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/proposed-deny-list"
    )
    store.store(candidates.filter("safe_to_block").select("client_ip"))
    return candidates


def deny_list_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scraper-only IPs into a compact set of ranges that contain no other clients."""
    entries = read_table(spark, data_dir, "ip_list_entries")
    return deny_lists.deny_list_ranges(all_logs(spark, data_dir), entries)


def deny_list_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic that denying each day's scraper IPs for some days would have blocked."""
    return deny_lists.deny_list_backtest(all_logs(spark, data_dir))


def header_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint requests by header order to identify a single tool using many user agents."""
    return attribution.header_fingerprints(main_raw_log(spark, data_dir))


def scraper_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine combinations of request attributes as candidate firewall rules."""
    log = main_log(spark, data_dir)
    return signatures.scraper_signatures(log, scrapers.flagged_sessions(log))


def signature_backtest(
    spark: SparkSession, data_dir: str, trial_days: int = 3
) -> DataFrame:
    """Mine signatures with the last ``trial_days`` days held out, then evaluate on the holdout."""
    log = main_log(spark, data_dir)
    dates = [scope.date for scope in collect_scopes(log)]
    return signatures.signature_backtest(
        log, scrapers.flagged_sessions(log), dates[-trial_days:]
    )


def scraped_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each catalogue category has been scraped."""
    log = main_log(spark, data_dir)
    articles = read_table(spark, data_dir, "catalog_articles")
    return catalog.scraped_catalog_coverage(
        log, scrapers.flagged_sessions(log), articles
    )


def product_rescrape_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the intervals between repeated scrapes of each product."""
    log = main_log(spark, data_dir)
    return catalog.product_rescrape_intervals(log, scrapers.flagged_sessions(log))


def catalog_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions that enumerate article numbers sequentially."""
    return catalog.catalog_walks(main_log(spark, data_dir))


def approx_proxy_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of scraper IPs shared by each pair of days."""
    return sketches.proxy_reuse(main_log(spark, data_dir))


def similar_scraper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sessions that fetch nearly identical sets of products."""
    return links.similar_scraper_sessions(main_log(spark, data_dir))


def scraper_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scraper sessions into connected components (rings) linked by shared IPs."""
    return links.scraper_rings(main_log(spark, data_dir))


def scraper_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph distance from scraper sessions through shared IPs."""
    return links.scraper_link_distance(main_log(spark, data_dir))


def address_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every IP by the risk propagated from scraper sessions."""
    return links.address_risk_spread(main_log(spark, data_dir))
