"""Log ingestion, enrichment and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from portcullis.analyses import fields, probes, quality
from portcullis.analyses.enrichment import REQUEST_KEY, enrich_requests
from portcullis.operators.lineage import checkpoint
from portcullis.plans import ingestion, profiles
from portcullis.plans.deduplication import store_deduplicated
from portcullis.plans.enriched import enriched_table, materialize_days, read_enriched
from portcullis.queries.inputs import (
    all_logs,
    logged_days,
    main_log,
    main_raw_log,
    resolve_output_folder,
    raw_logs,
)
from portcullis.sources.deliveries import LINE_KEY, parse_lines
from portcullis.sources.logs import read_table, sources_in
from portcullis.sources.scopes import SCOPE_COLUMNS, Force, collect_scopes
from portcullis.sources.snapshots import SnapshotStore


def enriched_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: Force = False
) -> DataFrame:
    """Materialize the flattened request table by site and day, and read it back."""
    table = enriched_table(spark, resolve_output_folder(spark, out_dir))
    scopes = logged_days(spark, data_dir)
    materialize_days(table, sources_in(data_dir), scopes, force)
    return read_enriched(table, scopes)


def ingest_log_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid delivered lines into a nested raw table and return a summary row per line."""
    lines = read_table(spark, data_dir, "delivered_lines")
    ingested_df = ingestion.ingest_lines(lines, resolve_output_folder(spark, out_dir))
    return enrich_requests(
        ingested_df,
        *LINE_KEY,
        array_size("httprequest.headers").cast("long").alias("num_headers"),
        array_size("labels").cast("long").alias("num_labels"),
    ).select(
        *LINE_KEY,
        *SCOPE_COLUMNS,
        "request_id",
        "unixtime",
        "action",
        "terminating_rule",
        "client_ip",
        "country",
        "method",
        "uri",
        "params",
        "num_headers",
        "num_labels",
    )


def rejected_log_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid delivered lines and return the rejection reason for each."""
    parsed = checkpoint(
        parse_lines(read_table(spark, data_dir, "delivered_lines")).drop("record")
    )
    quarantined_df = ingestion.quarantine_bad_lines(
        parsed, resolve_output_folder(spark, out_dir)
    )
    return quarantined_df.select(*LINE_KEY, "reason")


def merge_late_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late and redelivered lines into the enriched table, skipping duplicates."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = enriched_table(spark, out_dir)
    materialize_days(table, sources_in(data_dir), logged_days(spark, data_dir))
    lines = read_table(spark, data_dir, "delivered_lines")
    return ingestion.merge_deliveries(lines, table, out_dir)


def deduplicated_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw logs and return one row per request."""
    deduped = store_deduplicated(
        raw_logs(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    requests = enrich_requests(deduped, "copies")
    return requests.select(
        *REQUEST_KEY, "day", "unixtime", "client_ip", "uri", "copies"
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, late-arriving rows and missing fields per day."""
    return quality.log_quality_audit(all_logs(spark, data_dir))


def session_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per Cookie header, along with the session ID parsed from it."""
    return fields.session_cookies(main_raw_log(spark, data_dir))


def canonical_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per path, along with its canonical URL."""
    return fields.canonical_uris(main_log(spark, data_dir))


def bot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests by bot and signal."""
    return fields.bot_labels(main_log(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the demand for each product on the product page."""
    return fields.search_terms(main_log(spark, data_dir))


def query_parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the decoded query parameters of each page to inform firewall rules."""
    return probes.query_parameter_profile(all_logs(spark, data_dir))


def address_profile_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, recent_days: int = 2
) -> DataFrame:
    """Bulk load IP profiles from older days, then upsert each recent day incrementally."""
    table = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/address-profiles"
    )
    log = main_log(spark, data_dir)
    dates = [scope.date for scope in collect_scopes(log)]
    profiles.merge_days(table, log, dates[:-recent_days])
    # Replay the latest day to simulate a scheduler retry.
    for date in (*dates[-recent_days:], *dates[-1:]):
        profiles.merge_days(table, log, [date])
    return profiles.read_profiles(table)
