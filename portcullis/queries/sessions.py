"""Jobs that analyse the behaviour of sessions and cookieless clients."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.analyses import funnel, scrapers, sessions, verdicts
from portcullis.queries.inputs import all_logs, main_log
from portcullis.sources.logs import read_table


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every browser-like session by its requests, IPs, user agents, URLs and days."""
    return sessions.session_profiles(main_log(spark, data_dir))


def session_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity of each session's request timing as a signal of automation."""
    return sessions.session_cadence(main_log(spark, data_dir))


def session_country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that change country within minutes, which indicates proxy use."""
    return sessions.session_country_hops(main_log(spark, data_dir))


def slow_rotating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that stay under the daily user agent threshold but exceed it within a week."""
    return sessions.slow_rotating_sessions(main_log(spark, data_dir))


def forged_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose Referer headers point to pages they had not requested."""
    return sessions.forged_referers(main_log(spark, data_dir))


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests into visits using an inactivity timeout."""
    return sessions.client_visits(main_log(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the page transitions of scraper and non-scraper sessions."""
    log = main_log(spark, data_dir)
    return sessions.page_transitions(log, scrapers.flagged_sessions(log))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample each day's flagged and unflagged sessions for manual review."""
    return verdicts.review_sample(main_log(spark, data_dir))


def agent_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate daily user agent thresholds for scraper detection against labelled sessions."""
    labels = read_table(spark, data_dir, "session_verdicts")
    return verdicts.agent_threshold_sweep(main_log(spark, data_dir), labels)


def shopper_friction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shoppers' checkout funnel progress by the first rule that interrupted them."""
    return funnel.shopper_friction_funnel(all_logs(spark, data_dir))
