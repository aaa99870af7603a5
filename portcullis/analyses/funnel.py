"""Impact of firewall blocks and challenges on purchase conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from portcullis import settings
from portcullis.analyses.scrapers import (
    SESSION_DAY,
    flagged_sessions,
    scraper_candidates,
)
from portcullis.functions.conditions import (
    is_allowed,
    is_blocked,
    is_challenged,
    is_endpoint_request,
    all_not_null,
)
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup


def shopper_friction_funnel(log: DataFrame) -> DataFrame:
    """Compute the purchase funnel by site and the action and rule of the first interruption.

    A journey is a session's timestamped, browser-like requests on a day on which it is not flagged.
    The steps are ``viewed`` (product page), ``added`` (add to basket) and ``checked_out``, and they
    require allowed requests with strictly increasing timestamps. A journey counts as ``resumed`` if
    any request was allowed after its first block or challenge. Uninterrupted journeys have a null
    action and rule.
    """
    fields = (
        "site",
        "day",
        "unixtime",
        "request_id",
        "action",
        "terminating_rule",
        "uri",
        "uri_c",
    )
    requests = log.filter(all_not_null("unixtime"))
    request_time = col("unixtime")
    is_basket_add = col("uri_c") == settings.BASKET_ADDITION
    is_checkout = is_endpoint_request(settings.CHECKOUT_PAGE)

    def time_if_allowed(condition: Column) -> Column:
        return when(is_allowed() & condition, request_time)

    interruption = struct("unixtime", "request_id", "action", "terminating_rule")
    step_times = (
        scraper_candidates(requests, *fields)
        .groupBy(*SESSION_DAY)
        .agg(
            F.min(when(is_blocked() | is_challenged(), interruption)).alias(
                "interruption"
            ),
            F.min(time_if_allowed(is_endpoint_request())).alias("first_view"),
            F.max(time_if_allowed(is_basket_add)).alias("last_addition"),
            F.max(time_if_allowed(is_checkout)).alias("last_checkout"),
            F.max(time_if_allowed(lit(True))).alias("last_allowed"),
        )
    )
    journeys = checkpoint(
        flagged_sessions(log)
        .missing(step_times)
        .select(
            *SESSION_DAY,
            "interruption.action",
            "interruption.terminating_rule",
            "first_view",
            "last_checkout",
            (col("first_view") < col("last_addition")).alias("added"),
            (col("interruption.unixtime") < col("last_allowed")).alias("resumed"),
        )
    )

    # A journey converts if any basket add falls between its first view and its last checkout.
    group_keys = ("site", "action", "terminating_rule")
    checkout_lookup = Lookup(
        journeys.filter(col("added") & all_not_null("last_checkout")), SESSION_DAY
    )
    basket_adds = scraper_candidates(
        requests.filter(is_allowed() & is_basket_add), "site", "day", "unixtime"
    )
    in_funnel_order = (col("first_view") < request_time) & (
        request_time < col("last_checkout")
    )
    purchases = checkout_lookup.join(basket_adds, condition=in_funnel_order)
    converted = purchases.select(*group_keys, "day", "c_session").distinct()
    return (
        journeys.unionByName(
            converted.withColumn("complete", lit(True)), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            count_if(isnull("complete")).alias("journeys"),
            count("first_view").alias("viewed"),
            count_if("added").alias("added"),
            count("complete").alias("checked_out"),
            count_if("resumed").alias("resumed"),
        )
    )
