"""Request counts by parsed field, for inspecting how enrichment parses the raw values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if

from portcullis.analyses.enrichment import BOT_FIELDS
from portcullis.functions.aggregates import num_requests
from portcullis.functions.conditions import is_blocked, is_endpoint_request
from portcullis.functions.http import cookie_session, header_value, search_term


def session_cookies(raw_log: DataFrame) -> DataFrame:
    """Return each distinct Cookie header in the raw log with its session and request count."""
    cookie = header_value(col("httprequest.headers"), "cookie").alias("cookie")
    return (
        raw_log.groupBy(cookie)
        .agg(num_requests())
        .select(
            "cookie", cookie_session(col("cookie")).alias("c_session"), "num_requests"
        )
    )


def canonical_uris(log: DataFrame) -> DataFrame:
    """Count requests per path and the canonical URI that it maps to."""
    return log.groupBy("uri", "uri_c").agg(num_requests())


def bot_labels(log: DataFrame) -> DataFrame:
    """Count total and blocked requests per day and combination of bot labels."""
    return log.groupBy("day", *BOT_FIELDS).agg(
        num_requests(), count_if(is_blocked()).alias("num_blocked")
    )


def search_terms(log: DataFrame) -> DataFrame:
    """Count product page requests and distinct IPs per product."""
    return (
        log.filter(is_endpoint_request())
        .groupBy(search_term(col("params")).alias("product"))
        .agg(num_requests(), count_distinct("client_ip").alias("addresses"))
    )
