"""Behavioural analyses of sessions and cookieless clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    median,
    sha2,
    stddev_pop,
    struct,
    try_divide,
    unhex,
    when,
)

from portcullis import settings
from portcullis.analyses.enrichment import REQUEST_KEY, session_requests
from portcullis.analyses.quality import deduplicate_requests
from portcullis.analyses.scrapers import (
    SESSION_DAY,
    scraper_candidates,
    tag_scraper_traffic,
)
from portcullis.functions.aggregates import active_days, num_requests, total, sum_if
from portcullis.functions.conditions import all_not_null, has_session
from portcullis.functions.http import referer_path
from portcullis.functions.times import (
    MINUTE_MS,
    bucket_number,
    date_to_day,
    day_to_date,
)
from portcullis.operators.intervals import span_bounds, with_episode_start
from portcullis.operators.lineage import checkpoint, materialize
from portcullis.operators.lookups import Lookup
from portcullis.operators.projections import unpivot_fields
from portcullis.operators.sequences import Sequences
from portcullis.operators.tasks import small_tasks
from portcullis.sources.scopes import SCOPE_COLUMNS

REQUEST_ORDER = ("unixtime", "request_id")


def session_profiles(log: DataFrame) -> DataFrame:
    """Profile each session's browser-like requests. Distinct counts treat null as a value."""
    fields = ("client_ip", "user_agent", "uri_c", "day")
    field = col("field")
    return (
        scraper_candidates(log, *fields)
        .select("c_session", unpivot_fields(fields))
        .groupBy("c_session", "field", "value")
        .agg(num_requests())
        .groupBy("c_session")
        .agg(
            sum_if(field == "day").alias("num_requests"),
            count_if(field == "client_ip").alias("ips"),
            count_if(field == "user_agent").alias("user_agents"),
            count_if(field == "uri_c").alias("uris"),
            active_days(when(field == "day", col("value"))).alias("days"),
        )
    )


def _deduplicated_session_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated requests that have a session and a timestamp."""
    requests = deduplicate_requests(
        log.select(*REQUEST_KEY, "day", "c_session", "unixtime", *columns)
    )
    return requests.filter(has_session() & all_not_null("unixtime")).drop("copies")


def session_cadence(log: DataFrame) -> DataFrame:
    """Compute inter-request gap statistics and count user agent and IP changes per session.

    The exact median keeps one counter per distinct gap. This state stays small because n distinct
    gaps span at least about n^2 / 2 milliseconds, so even a year allows only around 250,000.
    """
    requests = _deduplicated_session_requests(log, "user_agent", "client_ip").drop(
        "site", "day"
    )

    def count_changes(column: str) -> Column:
        return count_if(~col(column).eqNullSafe(col("previous")[column]))

    return (
        Sequences(requests, ["c_session"], REQUEST_ORDER)
        .with_previous("user_agent", "client_ip")
        .filter(all_not_null("previous"))
        .withColumn("gap", col("unixtime") - col("previous.unixtime"))
        .groupBy("c_session")
        .agg(
            (count("*") + 1).alias("num_requests"),
            median("gap").alias("median_gap_ms"),
            try_divide(stddev_pop("gap"), avg("gap")).alias("gap_variation"),
            count_changes("user_agent").alias("agent_switches"),
            count_changes("client_ip").alias("ip_switches"),
        )
    )


def session_country_hops(log: DataFrame, max_gap_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Detect impossible travel: sessions that change country within ``max_gap_ms``.

    This indicates a proxy pool even if the user agent never changes. A hop is a country change
    between consecutive requests, ignoring requests with a null country.
    """
    requests = (
        _deduplicated_session_requests(log, "country")
        .filter(all_not_null("country"))
        .drop("site", "day")
    )
    gap = col("unixtime") - col("previous.unixtime")
    hop_ms = when(
        (col("country") != col("previous.country")) & (gap <= max_gap_ms), gap
    )
    return (
        Sequences(requests, ["c_session"], REQUEST_ORDER)
        .with_previous("country")
        .groupBy("c_session")
        .agg(
            num_requests(),
            count_distinct("country").alias("countries"),
            count(hop_ms).alias("num_hops"),
            F.min(hop_ms).alias("fastest_hop_ms"),
        )
        .filter(col("num_hops") > 0)
    )


def page_transitions(log: DataFrame, sessions: Lookup) -> DataFrame:
    """Compute same-day page transition counts and probabilities for scrapers and non-scrapers."""
    page_views = _deduplicated_session_requests(log, "uri_c").filter(
        all_not_null("uri_c")
    )
    transitions = (
        Sequences(page_views, ["c_session", *SCOPE_COLUMNS], REQUEST_ORDER)
        .with_previous("uri_c")
        .filter(all_not_null("previous"))
        .select(*SESSION_DAY, "previous.uri_c", "uri_c")
        .toDF(*SESSION_DAY, "from_uri", "to_uri")
    )
    source_keys = ["scraper", "from_uri"]
    counts = checkpoint(
        tag_scraper_traffic(transitions, sessions)
        .groupBy(*source_keys, "to_uri")
        .agg(count("*").alias("num_transitions"))
    )
    source_totals = counts.groupBy(*source_keys).agg(
        F.sum("num_transitions").alias("departures")
    )
    return (
        Lookup(source_totals, source_keys)
        .join(counts)
        .withColumn("probability", col("num_transitions") / col("departures"))
        .drop("departures")
    )


def slow_rotating_sessions(
    log: DataFrame, min_agents: int = settings.SCRAPER_SESSION_AGENTS, days: int = 7
) -> DataFrame:
    """Find sessions exceeding ``min_agents`` agents over ``days`` days but on no single day."""
    daily_agents = scraper_candidates(log, "user_agent", "day").distinct()
    rolling_counts = (
        daily_agents.withColumn("age", explode(lit(list(range(days)))))
        .groupBy(
            "c_session", date_add(day_to_date("day"), "age").alias("date"), "user_agent"
        )
        .agg(F.min("age").alias("age"))
        .groupBy("c_session", "date")
        .agg(count("*").alias("recent"), count_if(col("age") == 0).alias("that_day"))
    )
    return (
        rolling_counts.filter((col("that_day") > 0) & (col("recent") > min_agents))
        .groupBy("c_session")
        .agg(
            date_to_day(F.min("date")).alias("first_day"),
            F.max("recent").alias("peak_agents"),
            F.max("that_day").alias("daily_peak"),
        )
        .filter(col("daily_peak") <= min_agents)
        .drop("daily_peak")
    )


def forged_referers(log: DataFrame, origin: str = settings.SHOP_ORIGIN) -> DataFrame:
    """Find sessions whose referers point to shop pages they had not previously requested."""
    referer_page = referer_path(col("referer"), origin).alias("page")
    requests = log.filter(all_not_null("unixtime"))
    first_visits = (
        session_requests(requests, "uri", "unixtime")
        .groupBy("c_session", col("uri").alias("page"))
        .agg(F.min("unixtime").alias("first_visit"))
    )
    referrals = session_requests(requests, referer_page, "unixtime").filter(
        all_not_null("page")
    )
    num_valid = count_if(col("first_visit") < col("unixtime"))
    return (
        Lookup(first_visits, ["c_session", "page"])
        .join(referrals, "left")
        .groupBy("c_session")
        .agg(
            count("*").alias("num_referred"),
            (count("*") - num_valid).alias("num_unbacked"),
        )
        .filter(col("num_unbacked") > 0)
        .withColumn("unbacked_share", col("num_unbacked") / col("num_referred"))
    )


def client_visits(log: DataFrame, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Sessionize traffic per IP and user agent, splitting visits at gaps longer than ``gap_ms``.

    Each client's window partition holds one row per time bucket. A client can have any number of
    sessions, so these are joined to their visits afterwards and counted by aggregation.
    """
    # Selecting the first request forces sort-based aggregation of all rows in each task,
    # including their user agent strings.
    with small_tasks(log):
        return materialize(_visits(log, gap_ms))


def _visits(log: DataFrame, gap_ms: int) -> DataFrame:
    # The user agent hash provides a null-safe join key.
    client_keys = ["client_ip", "agent_hash"]
    bucket = bucket_number("unixtime", gap_ms).alias("bucket")
    activity = checkpoint(
        log.filter(all_not_null("client_ip", "unixtime"))
        .groupBy("client_ip", "user_agent", "c_session", bucket)
        .agg(
            *span_bounds("unixtime", "unixtime"),
            num_requests(),
            F.min(struct(*REQUEST_ORDER, "day", "uri_c")).alias("entry"),
        )
        .withColumn("agent_hash", coalesce(unhex(sha2("user_agent", 224)), lit(b"")))
    )
    spans = activity.groupBy(*client_keys, "bucket").agg(*span_bounds())
    visits = with_episode_start(spans, client_keys, gap_ms).select(
        *client_keys, "bucket", "episode_start"
    )
    return (
        Lookup(visits, [*client_keys, "bucket"])
        .join(activity)
        .groupBy("client_ip", "user_agent", "episode_start")
        .agg(
            *span_bounds(),
            total("num_requests"),
            count_distinct(when(has_session(), col("c_session"))).alias("sessions"),
            F.min("entry")["uri_c"].alias("entry_uri"),
        )
        .drop("episode_start")
    )
