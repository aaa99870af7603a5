"""Flatten the nested raw log into the enriched log that the other analyses read."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from portcullis import settings
from portcullis.functions.conditions import has_session
from portcullis.functions.http import canonical_uri, header_value, session_cookie
from portcullis.functions.labels import has_label, label_suffix
from portcullis.functions.times import event_time
from portcullis.operators.projections import select_once

REQUEST_KEY = ("site", "request_id")
BOT_FIELDS = (
    "bot_verified",
    "bot_category",
    "bot_name",
    "signal_automatedbrowser",
    "signal_nobrowser",
    "signal_botdatacenter",
)


def enrich_requests(
    raw_log: DataFrame,
    *extra_cols: Column | str,
    label_prefix: str = settings.LABEL_PREFIX
) -> DataFrame:
    """Flatten each raw record into one row, appending any ``extra_cols`` from the raw log.

    This is a single projection, so column pruning skips the fields that a query does not use.
    """
    return raw_log.select(*REQUEST_KEY, *_request_fields(label_prefix), *extra_cols)


def session_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``c_session`` and the given columns for requests that have a session."""
    return select_once(log, "c_session", *columns).filter(has_session())


@cache
def _request_fields(label_prefix: str) -> tuple[Column, ...]:
    request = col("httprequest")
    labels = col("labels")

    def label_flag(label: str) -> Column:
        return has_label(labels, label_prefix + label)

    return (
        event_time("timestamp").alias("timestamp"),
        col("timestamp").alias("unixtime"),
        col("day"),
        col("action"),
        col("terminatingruleid").alias("terminating_rule"),
        request["clientip"].alias("client_ip"),
        request["country"].alias("country"),
        request["httpmethod"].alias("method"),
        request["uri"].alias("uri"),
        canonical_uri(request["uri"], request["args"]).alias("uri_c"),
        request["args"].alias("params"),
        header_value(request["headers"], "user-agent").alias("user_agent"),
        header_value(request["headers"], "referer").alias("referer"),
        session_cookie(request["headers"]).alias("c_session"),
        label_flag(settings.VERIFIED_LABEL).alias("bot_verified"),
        label_suffix(labels, label_prefix + settings.CATEGORY_LABEL).alias(
            "bot_category"
        ),
        label_suffix(labels, label_prefix + settings.NAME_LABEL).alias("bot_name"),
        label_flag(settings.AUTOMATED_BROWSER_LABEL).alias("signal_automatedbrowser"),
        label_flag(settings.NON_BROWSER_LABEL).alias("signal_nobrowser"),
        label_flag(settings.BOT_DATA_CENTER_LABEL).alias("signal_botdatacenter"),
    )
