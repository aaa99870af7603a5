"""Detection of sessions that rotate user agents, and analysis of what they fetch.

A scraper session sends browser-like requests with more than nine distinct user agents on one site
and day. All of the session's requests on that day count as scraper requests, including those not
used for detection. Each site and day is evaluated independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, when

from portcullis import settings
from portcullis.analyses.enrichment import session_requests
from portcullis.functions.aggregates import (
    active_hours,
    activity_span,
    distinct_count,
    num_requests,
    scraped_share,
    total,
)
from portcullis.functions.conditions import (
    is_endpoint_request,
    has_session,
    is_browser_like,
)
from portcullis.functions.http import search_term
from portcullis.operators.intervals import span_bounds
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.operators.projections import select_once
from portcullis.operators.ranking import ascending, top_n_per_group, top_by_requests
from portcullis.sources.scopes import SCOPE_COLUMNS

SESSION_DAY = (*SCOPE_COLUMNS, "c_session")
AGENT_DAY = (*SCOPE_COLUMNS, "user_agent")

# Input columns required for scraper detection.
DETECTION_FIELDS = (
    *SESSION_DAY,
    "user_agent",
    "terminating_rule",
    "signal_nobrowser",
    "unixtime",
)


@dataclass(frozen=True)
class Detection:
    """Scraper detection results from a single scan of the log.

    ``sessions`` is a lookup of scraper sessions. ``activity`` aggregates the whole log:
    ``num_requests`` and their time range per site, day, session, user agent and any additional
    grouping keys, with the flags ``as_browser`` and ``scraper``.
    """

    sessions: Lookup
    activity: DataFrame


def scraper_candidates(
    log: DataFrame,
    *columns: Column | str,
    known_bot_rules: Sequence[str] = settings.KNOWN_BOT_RULES,
) -> DataFrame:
    """Select ``c_session`` and the given columns from browser-like requests with a session."""
    return session_requests(log.filter(is_browser_like(known_bot_rules)), *columns)


def scraper_sessions(
    log: DataFrame,
    min_agents: int = settings.SCRAPER_SESSION_AGENTS,
    known_bot_rules: Sequence[str] = settings.KNOWN_BOT_RULES,
) -> DataFrame:
    """The scraper sessions with their number of ``user_agents``. A missing agent counts as one."""
    candidates = scraper_candidates(log, *AGENT_DAY, known_bot_rules=known_bot_rules)
    return _agent_rotating_sessions(candidates, min_agents)


def _agent_rotating_sessions(candidates: DataFrame, min_agents: int) -> DataFrame:
    return (
        candidates.select(*SESSION_DAY, "user_agent")
        .distinct()
        .groupBy(*SESSION_DAY)
        .agg(count("*").alias("user_agents"))
        .filter(col("user_agents") > min_agents)
    )


def flagged_sessions(
    log: DataFrame, min_agents: int = settings.SCRAPER_SESSION_AGENTS
) -> Lookup:
    """Build a lookup of scraper sessions, keyed by site, day and session."""
    return Lookup(scraper_sessions(log, min_agents), SESSION_DAY)


def detect_scrapers(
    log: DataFrame,
    *extra_keys: Column | str,
    min_agents: int = settings.SCRAPER_SESSION_AGENTS,
    known_bot_rules: Sequence[str] = settings.KNOWN_BOT_RULES,
) -> Detection:
    """Detect scraper sessions and, in the same scan, count all requests by ``extra_keys``."""
    as_browser = is_browser_like(known_bot_rules).alias("as_browser")
    counts = checkpoint(
        log.groupBy(*SESSION_DAY, "user_agent", as_browser, *extra_keys).agg(
            num_requests(), *span_bounds("unixtime", "unixtime")
        )
    )
    candidates = counts.filter(col("as_browser") & has_session())
    sessions = Lookup(_agent_rotating_sessions(candidates, min_agents), SESSION_DAY)
    return Detection(sessions, tag_scraper_traffic(counts, sessions))


def scraper_traffic(
    log: DataFrame, sessions: Lookup, *columns: Column | str
) -> DataFrame:
    """Select the site, day, session and given columns from scraper requests."""
    return sessions.matching(select_once(log, *SESSION_DAY, *columns))


def tag_scraper_traffic(df: DataFrame, sessions: Lookup) -> DataFrame:
    """Add a ``scraper`` flag indicating whether each row belongs to a scraper session."""
    return sessions.mark(df, "scraper")


def ever_flagged(sessions: Lookup, *extra_keys: str) -> Lookup:
    """Build a lookup of sessions flagged on any day, keyed by ``extra_keys`` and session."""
    join_keys = [*extra_keys, "c_session"]
    return Lookup(sessions.rows.select(*join_keys).distinct(), join_keys)


def heavy_scraper_agents(
    activity: DataFrame, min_requests: int = settings.HEAVY_AGENT_REQUESTS
) -> DataFrame:
    """Return user agents, including null, with more than ``min_requests`` scraper requests."""
    return (
        activity.filter("scraper")
        .groupBy(*AGENT_DAY)
        .agg(total("num_requests"))
        .filter(col("num_requests") > min_requests)
    )


def heavy_agents(
    detection: Detection, min_requests: int = settings.HEAVY_AGENT_REQUESTS
) -> Lookup:
    """Build a lookup of heavy (high-volume) scraper agents, keyed by site, day and user agent."""
    return Lookup(heavy_scraper_agents(detection.activity, min_requests), AGENT_DAY)


def heavy_agent_traffic(requests: DataFrame, agents: Lookup) -> DataFrame:
    """The requests sent by a heavy agent of their day. A missing agent matches none."""
    return agents.matching(requests)


def product_fetches(
    log: DataFrame, sessions: Lookup, *columns: Column | str
) -> DataFrame:
    """Return scraper requests for the product page, with the requested ``product``."""
    return scraper_traffic(
        log.filter(is_endpoint_request()), sessions, fetched_product(), *columns
    )


def fetched_product() -> Column:
    """Extract ``product`` from a product page request's parameters; null for other pages."""
    return when(is_endpoint_request(), search_term(col("params"))).alias("product")


def scraper_hits(
    log: DataFrame, sessions: Lookup, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate scraper hits and time ranges by site, day, session, agent and ``extra_keys``."""
    requests = scraper_traffic(log, sessions, "user_agent", *extra_keys, "unixtime")
    group_keys = requests.drop("unixtime").columns
    return requests.groupBy(*group_keys).agg(
        num_requests(), *span_bounds("unixtime", "unixtime")
    )


def scraped_urls(
    log: DataFrame, sessions: Lookup, limit: int = settings.SCRAPED_URL_LIMIT
) -> DataFrame:
    """Profile the most scraped canonical URLs, per site and day."""
    return url_profiles(scraper_hits(log, sessions, "uri_c", "uri"), limit)


def url_profiles(hits: DataFrame, limit: int = settings.SCRAPED_URL_LIMIT) -> DataFrame:
    """Compute ``scraped_urls`` from ``scraper_hits`` grouped by ``uri_c`` and ``uri``."""
    profiles = hits.groupBy(*SCOPE_COLUMNS, "uri_c").agg(
        total("num_requests"),
        array("day").alias("days"),
        distinct_count("user_agent").alias("user_agents"),
        distinct_count("uri").alias("full_uris"),
        count_distinct("c_session").alias("sessions"),
        *active_hours(),
    )
    return top_by_requests(profiles, SCOPE_COLUMNS, ["uri_c"], limit)


def scraper_user_agents(
    activity: DataFrame,
    min_requests: int = settings.HEAVY_AGENT_REQUESTS,
    limit: int = settings.RANKING_LIMIT,
) -> DataFrame:
    """Profile the top heavy agents. ``diff`` counts non-scraper requests a block would affect."""
    return top_agents_by_requests(heavy_agent_profiles(activity, min_requests), limit)


def heavy_agent_profiles(
    activity: DataFrame, min_requests: int = settings.HEAVY_AGENT_REQUESTS
) -> DataFrame:
    """Compute the ``scraper_user_agents`` metrics for every non-null heavy agent."""
    return (
        activity.filter(col("user_agent").isNotNull())
        .groupBy(*AGENT_DAY)
        .agg(*scraped_share(), activity_span().alias("window_in_hours"))
        .filter(col("num_scraped") > min_requests)
        .withColumn("diff", col("num_requests") - col("num_scraped"))
        .select(*AGENT_DAY, "num_requests", "num_scraped", "diff", "window_in_hours")
    )


def top_agents_by_requests(
    profiles: DataFrame, limit: int = settings.RANKING_LIMIT
) -> DataFrame:
    """Return the top user agent profiles by request count, per site and day."""
    return top_by_requests(profiles, SCOPE_COLUMNS, ["user_agent"], limit)


def scraped_products(
    log: DataFrame,
    sessions: Lookup,
    agents: Lookup,
    limit: int = settings.SCRAPED_PRODUCT_LIMIT,
) -> DataFrame:
    """Return distinct products fetched by heavy agents in scraper sessions, per site and day."""
    return heavy_agent_products(
        product_fetches(log, sessions, "user_agent"), agents, limit
    )


def heavy_agent_products(
    requests: DataFrame, agents: Lookup, limit: int = settings.SCRAPED_PRODUCT_LIMIT
) -> DataFrame:
    """Compute ``scraped_products`` from scraper requests with ``user_agent`` and ``product``."""
    products = (
        heavy_agent_traffic(requests, agents)
        .select(*SCOPE_COLUMNS, "product")
        .distinct()
    )
    return top_n_per_group(products, SCOPE_COLUMNS, ascending(["product"]), limit)


def scraper_evidence(log: DataFrame, *columns: str) -> DataFrame:
    """Return all scraper requests with their user agent, ``columns`` and a ``heavy_agent`` flag."""
    detection = detect_scrapers(log)
    requests = scraper_traffic(log, detection.sessions, "user_agent", *columns)
    return heavy_agents(detection).mark(requests, "heavy_agent")
