"""Jobs that build, refresh and backfill the daily reports and their individual results."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from portcullis import settings
from portcullis.analyses import rates, scrapers
from portcullis.plans import backfill, dispatch, ingestion, reports
from portcullis.plans.enriched import enriched_table, materialize_days
from portcullis.queries.inputs import logged_days, resolve_output_folder
from portcullis.sources import results
from portcullis.sources.logs import read_table, sources_in
from portcullis.sources.results import ResultSpec, ResultStore
from portcullis.sources.scopes import Force, collect_scopes, spill_with_scopes


def _analyse_and_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    result: ResultSpec,
    analyse: Callable[[DataFrame], DataFrame],
    *parsed_once: Column | str,
) -> DataFrame:
    """Analyse the logs and write the result.

    If the analysis scans the logs twice, pass its columns as ``parsed_once`` to avoid reparsing.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    log = enriched_table(spark, out_dir).read_current(sources_in(data_dir))
    if parsed_once:
        log, scopes = spill_with_scopes(log.select(*parsed_once))
    else:
        scopes = collect_scopes(log)
    return reports.write_result(
        ResultStore(spark, out_dir), result, analyse(log), scopes
    )


def _merge_deliveries(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    valid_df = ingestion.validate_lines(
        read_table(spark, data_dir, "delivered_lines"), out_dir
    )
    ingestion.insert_new_requests(valid_df, enriched_table(spark, out_dir))


def rate_limit_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: Force = False
) -> DataFrame:
    """Write the four rate-limit results for every site and day, and return their union."""
    out_dir = resolve_output_folder(spark, out_dir)
    scopes = logged_days(spark, data_dir)
    return reports.rate_limit_report(
        spark, sources_in(data_dir), out_dir, scopes, force
    ).rows


def scraper_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: Force = False
) -> DataFrame:
    """Write the three scraper results for every site and day, and return their union."""
    out_dir = resolve_output_folder(spark, out_dir)
    scopes = logged_days(spark, data_dir)
    return reports.scraper_report(
        spark, sources_in(data_dir), out_dir, scopes, force
    ).rows


def blocked_ips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank IPs by rate-limit block count and write the result."""
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.BLOCKED_IPS, rates.blocked_ips
    )


def blocked_user_agents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank user agents and named bots by rate-limit block count and write the result."""
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.BLOCKED_AGENTS, rates.blocked_user_agents
    )


def fastest_ips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top five-minute bursts from IPs not on an allow or deny list."""
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.FASTEST_IPS, rates.fastest_ips
    )


def fastest_bot_agents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top five-minute bursts from self-declared bots not on an allow or deny list."""
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.FASTEST_BOTS, rates.fastest_bot_agents
    )


def scraped_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the canonical URLs most requested by scraper sessions and write the result."""

    def analyse(log: DataFrame) -> DataFrame:
        return scrapers.scraped_urls(log, scrapers.flagged_sessions(log))

    columns = (*scrapers.DETECTION_FIELDS, "uri_c", "uri")
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.SCRAPED_URLS, analyse, *columns
    )


def scraper_user_agents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write scraping and non-scraping request counts for each high-volume user agent."""

    def analyse(log: DataFrame) -> DataFrame:
        return scrapers.scraper_user_agents(scrapers.detect_scrapers(log).activity)

    return _analyse_and_store(spark, data_dir, out_dir, reports.SCRAPER_AGENTS, analyse)


def scraped_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the products fetched by high-volume user agents in scraper sessions."""

    def analyse(log: DataFrame) -> DataFrame:
        detection = scrapers.detect_scrapers(log)
        return scrapers.scraped_products(
            log, detection.sessions, scrapers.heavy_agents(detection)
        )

    columns = (*scrapers.DETECTION_FIELDS, "uri", "params")
    return _analyse_and_store(
        spark, data_dir, out_dir, reports.SCRAPED_PRODUCTS, analyse, *columns
    )


def read_result_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each day's blocked user agents as CSV and read back the full history."""
    out_dir = resolve_output_folder(spark, out_dir)
    blocked_user_agents(spark, data_dir, out_dir)
    store = ResultStore(spark, out_dir)
    return results.read_result_history(store, reports.BLOCKED_AGENTS, settings.SITES)


def bot_peak_trend_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each day's top bot bursts and compute the peak rate trend from those files."""
    out_dir = resolve_output_folder(spark, out_dir)
    fastest_bot_agents(spark, data_dir, out_dir)
    return reports.bot_peak_trend(ResultStore(spark, out_dir), settings.SITES)


def dispatch_load_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dispatch the requested report runs and return their status: computed, skipped or rejected."""
    load_calls = read_table(spark, data_dir, "load_calls")
    return dispatch.dispatch_calls(
        load_calls, sources_in(data_dir), resolve_output_folder(spark, out_dir)
    )


def refresh_stale_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the rate-limit report, merge the delivered lines, and recompute only the changed days."""
    out_dir = resolve_output_folder(spark, out_dir)
    sources = sources_in(data_dir)
    scopes = logged_days(spark, data_dir)
    reports.rate_limit_report(spark, sources, out_dir, scopes)
    materialize_days(enriched_table(spark, out_dir), sources, scopes)
    _merge_deliveries(spark, data_dir, out_dir)
    return ingestion.refresh_reports(ResultStore(spark, out_dir), sources)


def rebuild_report_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Run both reports, merge delivered lines, and backfill ``days`` days before the latest day."""
    out_dir = resolve_output_folder(spark, out_dir)
    sources = sources_in(data_dir)
    scopes = logged_days(spark, data_dir)
    reports.run_both_reports(spark, sources, out_dir, scopes)
    _merge_deliveries(spark, data_dir, out_dir)
    if not scopes:
        return backfill.rebuild_range(spark, sources, out_dir, dt.date.max, dt.date.min)
    latest_date = max(scope.date for scope in scopes)
    start_date, end_date = (
        latest_date - dt.timedelta(days=offset) for offset in (days, 1)
    )
    return backfill.rebuild_range(spark, sources, out_dir, start_date, end_date)
