"""Overview queries for traffic and named bots."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.analyses import bots, sketches, traffic
from portcullis.queries.inputs import all_logs, main_log, resolve_output_folder
from portcullis.sources.scopes import SCOPE_COLUMNS
from portcullis.sources.snapshots import SnapshotStore
from portcullis.sources.tables import PartitionedTable


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request and IP counts by site, day, action and rule, with subtotals."""
    return traffic.traffic_rollup(all_logs(spark, data_dir))


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled five-minute time series of requests and blocks for each site."""
    return traffic.traffic_timeline(all_logs(spark, data_dir))


def country_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a country's traffic is far above its baseline."""
    return traffic.country_traffic_spikes(main_log(spark, data_dir))


def hourly_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down hourly traffic into scrapers, verified bots, declared bots and other clients."""
    return traffic.hourly_traffic_mix(main_log(spark, data_dir))


def cross_site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that are blocked on one site and allowed on the other."""
    return traffic.cross_site_addresses(all_logs(spark, data_dir))


def bot_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which named bots appear, grow or disappear day over day."""
    return bots.bot_day_over_day(main_log(spark, data_dir))


def crawler_impostors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unverified IP addresses that spoof a verified crawler's user agent."""
    return bots.crawler_impostors(main_log(spark, data_dir))


def agent_label_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the dated history of firewall labels for each bot user agent."""
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/agent-label-history"
    )
    return store.store(bots.agent_label_history(main_log(spark, data_dir)))


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct IP, session and user agent counts from stored daily sketches."""
    root = f"{resolve_output_folder(spark, out_dir)}/client-summaries"
    summaries = PartitionedTable(
        spark, root, sketches.CLIENT_SUMMARY_SCHEMA, SCOPE_COLUMNS
    )
    summaries.replace(sketches.client_summaries(all_logs(spark, data_dir)))
    return sketches.distinct_clients(summaries.read())


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent IPs, user agents and paths from stored daily sketches."""
    root = f"{resolve_output_folder(spark, out_dir)}/frequency-summaries"
    summaries = PartitionedTable(
        spark, root, sketches.FREQUENCY_SUMMARY_SCHEMA, SCOPE_COLUMNS
    )
    summaries.replace(sketches.frequency_summaries(main_log(spark, data_dir)))
    return sketches.heavy_hitters(summaries.read())
