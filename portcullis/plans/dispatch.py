"""Entry point for report runs: validate arguments, apply defaults, then run or skip the report."""

import datetime as dt
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from portcullis import settings
from portcullis.functions.conditions import all_not_null
from portcullis.functions.times import as_date, date_number, strict_date
from portcullis.plans import reports
from portcullis.sources import schemas
from portcullis.sources.frames import literal_frame
from portcullis.sources.logs import Sources
from portcullis.sources.results import ResultStore, result_files
from portcullis.sources.scopes import Scope

# Maps each accepted alias to its canonical report name.
REPORT_NAMES = {
    reports.RATE_LIMIT_REPORT: reports.RATE_LIMIT_REPORT,
    "r": reports.RATE_LIMIT_REPORT,
    reports.SCRAPER_REPORT: reports.SCRAPER_REPORT,
}
_TARGET_KEY = ["report", "site", "day"]


def load_report(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    report: str,
    site: str | None = None,
    day: str | None = None,
    force: bool = False,
) -> int | None:
    """Run a report for one site and day (yyyy-MM-dd), defaulting to the main site and yesterday.

    Returns the number of rows stored, or None if the results were already complete. Raises
    ``ValueError`` for an invalid argument before reading any logs.
    """
    call = (0, dt.datetime.now(dt.UTC), report, site, day, force)
    calls = literal_frame(spark, [call], schemas.TABLE_SCHEMAS["load_calls"])
    result = dispatch_calls(calls, sources, out_dir).first()
    for name, argument in zip(_TARGET_KEY, (report, site, day)):
        if result[name] is None:
            raise ValueError(f"not a valid {name}: {argument!r}")
    return result.num_rows


def resolve_calls(calls: DataFrame, sources: Sources) -> DataFrame:
    """Add each call's resolved ``report``, ``site`` and ``day``, with null for invalid arguments."""

    def resolve_alias(argument: Column, aliases: dict[str, str]) -> Column:
        return coalesce(
            *(when(argument == alias, name) for alias, name in aliases.items())
        )

    site_aliases = {alias: site for site in sources for alias in (site, site.lower())}
    previous_day = as_date(date_number(unix_millis("called_at")) - 1)
    return calls.withColumns(
        {
            "report": resolve_alias(col("report_arg"), REPORT_NAMES),
            "site": resolve_alias(
                coalesce("site_arg", lit(settings.DEFAULT_SITE)), site_aliases
            ),
            "day": when(isnull("day_arg"), previous_day).otherwise(
                strict_date(col("day_arg"))
            ),
            "forced": coalesce("forced", lit(False)),
        }
    )


def dispatch_calls(calls: DataFrame, sources: Sources, out_dir: str) -> DataFrame:
    """Process a queue of calls and return whether each was computed, skipped or rejected.

    A call is computed if it is forced or is the first to request results that are not yet stored.
    The logs don't change within a queue, so calls are batched: one run covers multiple days, and
    all calls for the same report, site and day share one computation.
    """
    spark = calls.sparkSession
    resolved = resolve_calls(calls, sources)
    # Collect only one row per report, site and day, regardless of queue length.
    targets = (
        resolved.filter(all_not_null(*_TARGET_KEY))
        .groupBy(*_TARGET_KEY)
        .agg(
            bool_or("forced").alias("forced"),
            min_by("call_id", struct("called_at", "call_id")).alias("first_call"),
        )
        .collect()
    )
    row_counts = {}
    for report in reports.REPORTS:
        force_by_scope = {
            Scope(t.site, t.day): t.forced for t in targets if t.report == report
        }
        for scope, count in _run_pending_days(
            ResultStore(spark, out_dir), sources, report, force_by_scope
        ).items():
            row_counts[report, *scope] = count

    run_results = literal_frame(
        spark,
        [
            (*target[:3], target.first_call, row_counts.get(target[:3]))
            for target in targets
        ],
        "report string, site string, day date, first_call bigint, num_rows bigint",
    )
    is_computed = all_not_null("num_rows") & (
        col("forced") | (col("call_id") == col("first_call"))
    )
    outcome = (
        when(is_computed, "computed")
        .when(all_not_null(*_TARGET_KEY), "skipped")
        .otherwise("rejected")
    )
    return resolved.join(run_results, _TARGET_KEY, "left").select(
        "call_id",
        *_TARGET_KEY,
        outcome.alias("outcome"),
        when(is_computed, col("num_rows")).alias("num_rows"),
    )


def _run_pending_days(
    store: ResultStore,
    sources: Sources,
    report: str,
    force_by_scope: Mapping[Scope, bool],
) -> Counter[Scope]:
    """Run a report once for all forced or incomplete days, and return the row count per scope."""
    run_report, results = reports.REPORTS[report]
    forced = {scope for scope in force_by_scope if force_by_scope[scope]}
    incomplete = {
        file.scope for file in store.pending(result_files(force_by_scope, results))
    }
    row_counts = Counter()
    if scopes := sorted(forced | incomplete):
        run_report(store.spark, sources, store.folder.root, scopes, forced)
        for file, receipt in store.receipts(result_files(scopes, results)).items():
            row_counts[file.scope] += receipt.num_rows
    return row_counts
