"""Pipelines that build the two daily CSV reports from raw logs, plus the derived bot peak trend."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from portcullis.analyses import rates, scrapers, trends
from portcullis.functions.conditions import is_endpoint_request
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.operators.tasks import small_tasks
from portcullis.plans.enriched import enriched_table, materialize_days, read_enriched
from portcullis.sources.frames import literal_frame
from portcullis.sources.logs import Sources
from portcullis.sources.results import (
    CommitRecord,
    ResultSpec,
    ResultFile,
    ResultStore,
    read_result_history,
    result_files,
)
from portcullis.sources.scopes import Force, Scope, get_forced_scopes

RATE_LIMIT_REPORT = "rate-limit-report"
SCRAPER_REPORT = "scraper-report"

_ADDRESS_COLUMNS = "client_ip string, country string"
_AGENT_COLUMNS = "bot_name string, bot_category string, user_agent string"
_BLOCK_COLUMNS = "terminating_rule string, num_requests bigint"
_BURST_COLUMNS = "time_window timestamp, num_requests bigint"

# Output result specs. Downstream consumers depend on these result names.
BLOCKED_IPS = ResultSpec(
    RATE_LIMIT_REPORT,
    "ips-blocked-by-rate-limit",
    f"{_ADDRESS_COLUMNS}, {_BLOCK_COLUMNS}",
)
BLOCKED_AGENTS = ResultSpec(
    RATE_LIMIT_REPORT,
    "user-agents-blocked-by-rate-limit",
    f"{_AGENT_COLUMNS}, {_BLOCK_COLUMNS}",
)
FASTEST_IPS = ResultSpec(
    RATE_LIMIT_REPORT,
    "fastest-ips-not-black-or-whitelisted",
    f"{_ADDRESS_COLUMNS}, {_BURST_COLUMNS}",
)
FASTEST_BOTS = ResultSpec(
    RATE_LIMIT_REPORT,
    "fastest-bot-user-agents-not-black-or-whitelisted",
    f"{_AGENT_COLUMNS}, {_BURST_COLUMNS}",
)
SCRAPED_URLS = ResultSpec(
    SCRAPER_REPORT,
    "scraped-urls",
    """uri_c string, num_requests bigint, days array<string>, user_agents bigint,
    full_uris bigint, sessions bigint, first_hour bigint, last_hour bigint""",
)
SCRAPER_AGENTS = ResultSpec(
    SCRAPER_REPORT,
    "scraper-user-agents",
    """user_agent string, num_requests bigint, num_scraped bigint, diff bigint,
    window_in_hours bigint""",
)
SCRAPED_PRODUCTS = ResultSpec(SCRAPER_REPORT, "scraped-products", "product string")

RATE_LIMIT_RESULTS = (BLOCKED_IPS, BLOCKED_AGENTS, FASTEST_IPS, FASTEST_BOTS)
SCRAPER_RESULTS = (SCRAPED_URLS, SCRAPER_AGENTS, SCRAPED_PRODUCTS)

# Schema of each report's unioned results, following the site, day and result columns.
_RATE_LIMIT_COLUMNS = (
    f"{_ADDRESS_COLUMNS}, {_AGENT_COLUMNS}, terminating_rule string, {_BURST_COLUMNS}"
)
_SCRAPER_COLUMNS = """
    uri_c string, user_agent string, product string, num_requests bigint, days array<string>,
    user_agents bigint, full_uris bigint, sessions bigint, first_hour bigint, last_hour bigint,
    num_scraped bigint, diff bigint, window_in_hours bigint
"""


@dataclass(frozen=True)
class ReportRun:
    """The output of a report run.

    ``rows`` holds the unioned results for all requested days, whether computed or reused.
    ``receipts`` holds a commit record for each file the run wrote.
    ``enriched`` lists the days of the enriched table that the run materialized.
    """

    rows: DataFrame
    receipts: Mapping[ResultFile, CommitRecord]
    enriched: Sequence[Scope] = ()


def union_results(results: Mapping[ResultSpec, DataFrame]) -> DataFrame:
    """Union the results, tagging each row with its ``result`` name. Missing columns are null."""
    tagged_dfs = (
        df.withColumn("result", lit(result.name)) for result, df in results.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def rate_limit_results(log: DataFrame) -> DataFrame:
    """Compute and union the four rate-limit report results in a single scan."""
    rankings = {
        BLOCKED_IPS.name: rates.block_ranking(rates.ADDRESS_IDENTITY),
        BLOCKED_AGENTS.name: rates.block_ranking(rates.AGENT_IDENTITY),
        FASTEST_IPS.name: rates.address_burst_ranking(),
        FASTEST_BOTS.name: rates.bot_burst_ranking(),
    }
    keys = (
        *rates.ADDRESS_IDENTITY,
        *rates.AGENT_IDENTITY,
        "terminating_rule",
        "bucket",
    )
    return rates.compute_rankings(log, rankings, keys)


def scraper_results(log: DataFrame) -> DataFrame:
    """Compute and union the three scraper report results in two scans.

    The first detects scrapers and aggregates by user agent. The second counts scraper requests.
    """
    detection = scrapers.detect_scrapers(log)
    heavy_agents = Lookup(
        scrapers.heavy_agent_profiles(detection.activity), scrapers.AGENT_DAY
    )
    page_columns = ("uri_c", "uri", scrapers.fetched_product())
    hits = checkpoint(scrapers.scraper_hits(log, detection.sessions, *page_columns))
    endpoint_hits = hits.filter(is_endpoint_request())
    return union_results(
        {
            SCRAPED_URLS: scrapers.url_profiles(hits),
            SCRAPER_AGENTS: scrapers.top_agents_by_requests(heavy_agents.rows),
            SCRAPED_PRODUCTS: scrapers.heavy_agent_products(
                endpoint_hits, heavy_agents
            ),
        }
    )


def rate_limit_report(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    scopes: Sequence[Scope],
    force: Force = False,
    enriched: Collection[Scope] = (),
) -> ReportRun:
    """Write the rate-limit results for the given days, skipping completed days unless forced.

    The results cover both raw log requests and requests merged into the output directory. If all
    pending days were just ``enriched``, the enriched table is read to avoid reparsing the log.
    """

    def read_log(pending_scopes: Sequence[Scope]) -> DataFrame:
        table = enriched_table(spark, out_dir)
        if set(pending_scopes) <= set(enriched):
            return read_enriched(table, pending_scopes)
        return table.read_current(sources, pending_scopes)

    store = ResultStore(spark, out_dir)
    files = result_files(scopes, RATE_LIMIT_RESULTS)
    return _store_pending(
        store, files, read_log, rate_limit_results, force, _RATE_LIMIT_COLUMNS
    )


def scraper_report(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    scopes: Sequence[Scope],
    force: Force = False,
) -> ReportRun:
    """Write the enriched log and scraper results, skipping completed days unless forced."""
    table = enriched_table(spark, out_dir)
    enriched = materialize_days(table, sources, scopes, force)

    def read_log(pending_scopes: Sequence[Scope]) -> DataFrame:
        return read_enriched(table, pending_scopes)

    store = ResultStore(spark, out_dir)
    files = result_files(scopes, SCRAPER_RESULTS)
    run = _store_pending(
        store, files, read_log, scraper_results, force, _SCRAPER_COLUMNS
    )
    return ReportRun(run.rows, run.receipts, enriched)


def run_both_reports(
    spark: SparkSession,
    sources: Sources,
    out_dir: str,
    scopes: Sequence[Scope],
    force: Force = False,
) -> dict[ResultFile, CommitRecord]:
    """Run both reports, parsing the logs once, and return a commit record per file written."""
    scraper_run = scraper_report(spark, sources, out_dir, scopes, force)
    rate_limit_run = rate_limit_report(
        spark, sources, out_dir, scopes, force, scraper_run.enriched
    )
    return {**scraper_run.receipts, **rate_limit_run.receipts}


# Maps each report name to its entry point and the result specs it writes.
REPORTS = {
    RATE_LIMIT_REPORT: (rate_limit_report, RATE_LIMIT_RESULTS),
    SCRAPER_REPORT: (scraper_report, SCRAPER_RESULTS),
}


def _store_pending(
    store: ResultStore,
    files: Sequence[ResultFile],
    read_log: Callable[[Sequence[Scope]], DataFrame],
    analyse: Callable[[DataFrame], DataFrame],
    force: Force,
    schema: str,
) -> ReportRun:
    forced_scopes = get_forced_scopes((file.scope for file in files), force)
    existing_commits = store.receipts(
        [file for file in files if file.scope not in forced_scopes]
    )
    new_commits = {}
    if pending_files := [file for file in files if file not in existing_commits]:
        revisions = _merged_revisions(store)
        log = read_log(sorted({file.scope for file in pending_files}))
        with small_tasks(log):
            new_commits = store.write(analyse(log), pending_files, revisions)
    return ReportRun(
        store.exact_rows(existing_commits | new_commits, schema), new_commits
    )


def _merged_revisions(store: ResultStore) -> dict[Scope, str]:
    return enriched_table(store.spark, store.folder.root).merged.revisions()


def write_result(
    store: ResultStore, result: ResultSpec, df: DataFrame, scopes: Sequence[Scope]
) -> DataFrame:
    """Write a single result for the given days, overwriting existing output, and return its rows.

    ``df`` must account for any requests that were merged into the store's directory.
    """
    files = result_files(scopes, [result])
    commits = store.write(union_results({result: df}), files, _merged_revisions(store))
    return store.exact_rows(commits, result.schema).drop("result")


def find_stale_days(store: ResultStore) -> list[Scope]:
    """Return the days whose rate-limit results do not reflect their merged requests.

    This uses only persisted state, so it is correct even if a run stopped right after a merge.
    """
    revisions = _merged_revisions(store)
    files = result_files(revisions, RATE_LIMIT_RESULTS)
    commits = store.receipts(files)
    fresh_files = {
        file for file in commits if commits[file].revision == revisions[file.scope]
    }
    return sorted({file.scope for file in files if file not in fresh_files})


def stored_totals(store: ResultStore, files: Sequence[ResultFile]) -> DataFrame:
    """Read each file and return its ``num_rows`` and total ``num_requests``, or 0 if missing."""
    committed = set(files) - set(store.pending(files))
    result_dfs = {
        result: store.read(
            result, sorted(file.scope for file in committed if file.result == result)
        )
        for result in dict.fromkeys([BLOCKED_IPS, *(file.result for file in files)])
    }
    placeholder_df = literal_frame(
        store.spark,
        [(scope.site, scope.date.isoformat(), result.name) for scope, result in files],
        "site string, day string, result string",
    )
    return (
        union_results(result_dfs)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("site", col("day").cast("date").alias("day"), "result")
        .agg(
            (count("*") - 1).alias("num_rows"),
            zeroifnull(F.sum("num_requests")).alias("num_requests"),
        )
    )


def bot_peak_trend(store: ResultStore, sites: Iterable[str]) -> DataFrame:
    """Return each stored day's peak bot rate, raw and scaled for charting, in date order."""
    peaks = trends.daily_peak_bot_rate(read_result_history(store, FASTEST_BOTS, sites))
    return trends.sort_by_site_and_day(trends.scaled_peak_trend(peaks))
