"""Streaming jobs that process all available files in a data directory and then stop.

When rerun with the same ``out_dir``, each job processes only the files added since its last run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portcullis import settings
from portcullis.analyses.enrichment import enrich_requests
from portcullis.queries.inputs import resolve_output_folder
from portcullis.sources.logs import read_table, sources_in, table_path
from portcullis.streaming import alerts, deliveries, rates
from portcullis.streaming.streams import stream_lines, stream_sites

# Cap the micro-batch size so that little work is lost if a job stops during a large backlog.
_READ_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def _read_log_stream(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = (settings.DEFAULT_SITE,)
) -> DataFrame:
    return enrich_requests(
        stream_sites(spark, sources_in(data_dir), sites, **_READ_OPTIONS)
    )


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(spark, table_path(data_dir, "delivered_lines"), **_READ_OPTIONS)


def stream_enriched_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and enrich delivered lines, and write them to a table."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/enriched"
    return deliveries.EnrichedLog(_read_line_stream(spark, data_dir), root).catch_up()


def stream_delivery_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor delivery lag to determine when a day's data is sufficiently complete."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/delivery-lag"
    return deliveries.DeliveryLag(_read_line_stream(spark, data_dir), root).catch_up()


def stream_fastest_ips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on IPs not on an allow or deny list with over 400 requests in a five-minute bucket."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/fast-addresses"
    return rates.HighRateIpAlerts(_read_log_stream(spark, data_dir), root).catch_up()


def stream_bot_peaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily peak bot request rate for all sites."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/bot-peaks"
    return rates.BotPeaks(
        _read_log_stream(spark, data_dir, settings.SITES), root
    ).catch_up()


def stream_blocked_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of deduplicated blocked requests per IP and rule."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/blocked-totals"
    return (
        rates.BlockedTotals(_read_log_stream(spark, data_dir), root)
        .catch_up()
        .drop("site")
    )


def stream_block_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each IP's rate-limit blocks into incidents."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/block-episodes"
    return rates.BlockIncidents(_read_log_stream(spark, data_dir), root).catch_up()


def stream_scraper_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag a session as soon as it reaches ten distinct user agents in a day."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/scraper-sessions"
    return (
        alerts.ScraperSessionAlerts(_read_log_stream(spark, data_dir), root)
        .catch_up()
        .drop("site")
    )


def stream_captcha_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each CAPTCHA challenge to the same client's next allowed request."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/captcha-outcomes"
    return alerts.CaptchaOutcomes(_read_log_stream(spark, data_dir), root).catch_up()


def stream_deny_list_leaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on requests that were allowed while their IP was on the deny list."""
    root = f"{resolve_output_folder(spark, out_dir)}/live/deny-list-leaks"
    entries = read_table(spark, data_dir, "ip_list_entries")
    return (
        alerts.DenyListLeaks(_read_log_stream(spark, data_dir), root, entries)
        .catch_up()
        .drop("site")
    )
