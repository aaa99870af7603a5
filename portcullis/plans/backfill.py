"""Backfill or rebuild reports over a date range."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from portcullis.functions.times import date_to_day
from portcullis.plans import reports
from portcullis.plans.enriched import enriched_table
from portcullis.sources.frames import literal_frame
from portcullis.sources.logs import Sources, read_sites
from portcullis.sources.results import RESULT_KEY, ResultFile, ResultStore, result_files
from portcullis.sources.scopes import SCOPE_COLUMNS, scopes_between, collect_scopes


def backfill_report(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    start_date: dt.date,
    end_date: dt.date,
    force: bool = False,
) -> DataFrame:
    """Backfill every site's rate-limit results in the range, skipping complete ones unless forced.

    Returns one row per result with its outcome (``kept`` or ``computed``) and its file's totals.
    """
    scopes = scopes_between(sources, start_date, end_date)
    written = reports.rate_limit_report(spark, sources, out_dir, scopes, force).receipts
    files = result_files(scopes, reports.RATE_LIMIT_RESULTS)
    return _summarise_outcomes(ResultStore(spark, out_dir), files, written)


def rebuild_range(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Rebuild the enriched table and both reports for each day in the range that has requests.

    Returns one row per stored result, including those outside the range, with its outcome
    (``kept`` or ``computed``), its file's totals and the day's ``enriched_rows`` count.
    """
    table = enriched_table(spark, out_dir)
    store = ResultStore(spark, out_dir)
    requested_scopes = scopes_between(sources, start_date, end_date)
    raw_scopes = collect_scopes(read_sites(spark, sources, requested_scopes))
    scopes = sorted(
        {*raw_scopes, *table.merged.with_files().intersection(requested_scopes)}
    )

    written = reports.run_both_reports(spark, sources, out_dir, scopes, force=True)
    files = []
    for name, (_, results) in reports.REPORTS.items():
        files += store.receipts(
            result_files(store.stored_scopes(name, sources), results)
        )
    enriched_counts = (
        table.read().groupBy(*SCOPE_COLUMNS).agg(count("*").alias("enriched_rows"))
    )
    has_request_counts = col("result") != reports.SCRAPED_PRODUCTS.name
    return (
        _summarise_outcomes(store, files, written)
        .withColumn("day", date_to_day("day"))
        .withColumn("num_requests", when(has_request_counts, col("num_requests")))
        .join(enriched_counts, list(SCOPE_COLUMNS), "left")
        .fillna(0, "enriched_rows")
    )


def _summarise_outcomes(
    store: ResultStore, files: Sequence[ResultFile], written: Collection[ResultFile]
) -> DataFrame:
    outcomes = literal_frame(
        store.spark,
        [
            (*f.scope, f.result.name, "computed" if f in written else "kept")
            for f in files
        ],
        "site string, day date, result string, outcome string",
    )
    return outcomes.join(reports.stored_totals(store, files), list(RESULT_KEY))
