"""Ingest delivered log files: load, quarantine and merge records, and refresh stale reports."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from portcullis.analyses.enrichment import REQUEST_KEY, enrich_requests
from portcullis.functions.times import date_to_day
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.operators.ranking import ascending, top_n_per_group
from portcullis.operators.tasks import small_tasks
from portcullis.plans.enriched import EnrichedTable, find_new_requests
from portcullis.plans.reports import (
    RATE_LIMIT_RESULTS,
    rate_limit_report,
    find_stale_days,
    stored_totals,
)
from portcullis.sources import schemas
from portcullis.sources.deliveries import (
    DELIVERY_ORDER,
    LINE_KEY,
    accepted_records,
    parse_lines,
    rejected_lines,
)
from portcullis.sources.logs import Sources
from portcullis.sources.results import RESULT_KEY, ResultStore, result_files
from portcullis.sources.scopes import SCOPE_COLUMNS, collect_scopes
from portcullis.sources.tables import PartitionedTable

logger = logging.getLogger(__name__)

ORIGIN_SCHEMA = "delivered_at timestamp, file_path string, line_no bigint"
QUARANTINE_SCHEMA = f"{ORIGIN_SCHEMA}, body string, reason string"


def quarantine_bad_lines(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Append invalid lines that are not yet quarantined, and return the full quarantine table."""
    table = PartitionedTable(
        parsed.sparkSession, f"{out_dir}/quarantine", QUARANTINE_SCHEMA, ["reason"]
    )
    new_lines = rejected_lines(parsed).join(table.read(), list(LINE_KEY), "left_anti")
    table.append(table.clustered(new_lines))
    quarantine = table.read()
    for reason, count in quarantine.groupBy("reason").count().collect():
        logger.info("%d lines are in quarantine as %s", count, reason)
    return quarantine


def validate_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the lines once, quarantine the invalid ones and return the rest as raw records."""
    with small_tasks(lines):
        parsed = checkpoint(parse_lines(lines))
        quarantine_bad_lines(parsed, out_dir)
    return accepted_records(parsed)


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load valid lines into the nested raw table, and return all rows of the affected partitions.

    The load is idempotent: each record stores its source line, so replayed lines are skipped.
    """
    schema = f"site string, {schemas.RAW_LOG_SCHEMA}, {ORIGIN_SCHEMA}"
    table = PartitionedTable(
        lines.sparkSession, f"{out_dir}/raw", schema, SCOPE_COLUMNS
    )
    records = validate_lines(lines, out_dir)
    partitions = [scope.key for scope in collect_scopes(records)]
    if existing_partitions := set(partitions) & set(table.partitions()):
        files = Lookup(records.select("file_path").distinct(), ["file_path"])
        loaded_keys = files.matching(table.read(existing_partitions).select(*LINE_KEY))
        records = Lookup(loaded_keys, LINE_KEY).missing(records)
    table.append(table.clustered(records))
    return table.read(partitions)


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Return the earliest delivered record for each request."""
    return top_n_per_group(records, REQUEST_KEY, ascending(DELIVERY_ORDER), 1)


def insert_new_requests(records: DataFrame, table: EnrichedTable) -> DataFrame:
    """Append and return the delivered requests not found in any partition of the enriched table.

    Existing files are never rewritten, and only their IDs are read. After an interruption, the next
    run skips the rows already appended and inserts the rest.
    """
    if incomplete := table.built.unfinished():
        site, date = min(incomplete)
        raise RuntimeError(
            f"rebuild the unfinished enriched log of {site} on {date} first"
        )
    existing = table.built.read().union(table.merged.read())
    # Enrich first to keep the headers and labels out of the deduplication sort.
    incoming = deduplicate_deliveries(enrich_requests(records, *DELIVERY_ORDER)).drop(
        *DELIVERY_ORDER
    )
    with small_tasks(records):
        new_rows = find_new_requests(checkpoint(incoming), existing)
        table.merged.append(table.merged.clustered(new_rows))
    return new_rows


def merge_deliveries(lines: DataFrame, table: EnrichedTable, out_dir: str) -> DataFrame:
    """Merge delivered lines into the enriched table, and return audit counts per site and day."""
    records = validate_lines(lines, out_dir)
    # This stays a pre-merge snapshot: its file listing is fixed now, and the merge only adds files.
    before = table.read()
    inserted = insert_new_requests(records, table)
    dfs = {
        "before": before,
        "inserted": inserted,
        "delivered": records,
        "after": table.read(),
    }
    tagged = [
        df.select(*SCOPE_COLUMNS, lit(name).alias("part")) for name, df in dfs.items()
    ]
    counts = {name: count_if(col("part") == name) for name in dfs}
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            counts["before"].alias("rows_before"),
            counts["inserted"].alias("rows_inserted"),
            (counts["delivered"] - counts["inserted"]).alias("lines_ignored"),
            counts["after"].alias("rows_after"),
        )
    )


def refresh_reports(store: ResultStore, sources: Sources) -> DataFrame:
    """Recompute the rate-limit results for stale days, and return their before and after totals."""
    scopes = find_stale_days(store)
    files = result_files(scopes, RATE_LIMIT_RESULTS)
    before = checkpoint(stored_totals(store, files)).toDF(
        *RESULT_KEY, "rows_before", "requests_before"
    )
    rate_limit_report(store.spark, sources, store.folder.root, scopes, force=True)
    after = stored_totals(store, files).toDF(
        *RESULT_KEY, "rows_after", "requests_after"
    )
    return (
        before.join(after, list(RESULT_KEY))
        .withColumn("day", date_to_day("day"))
        .select(
            *RESULT_KEY,
            "rows_before",
            "rows_after",
            "requests_before",
            "requests_after",
        )
    )
