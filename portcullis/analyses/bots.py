"""Traffic volume, user agent spoofing and label history for bots identified by the firewall."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import is_allowed, all_not_null
from portcullis.functions.times import as_date, date_number
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.operators.projections import select_once
from portcullis.operators.ranking import top_by_requests

LABEL_STATE = ("bot_name", "bot_category", "bot_verified")


def bot_day_over_day(log: DataFrame) -> DataFrame:
    """Compare each named bot's request count per UTC date with the previous date's.

    A bot whose traffic stops gets a row for the next date with the status ``vanished``.
    """
    daily_counts = checkpoint(
        select_once(log, "bot_name", date_number("unixtime").alias("date"))
        .filter(all_not_null("bot_name", "date"))
        .groupBy("bot_name", "date")
        .count()
    )
    first_date, last_date = (
        daily_counts.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    current_count = col("num_requests")
    previous_count = col("previous_requests")
    return (
        daily_counts.withColumn("age", explode(lit([0, 1])))
        .groupBy("bot_name", (col("date") + col("age")).alias("judged"))
        .agg(
            F.sum(col("count") * (1 - col("age"))).alias("num_requests"),
            F.sum(col("count") * col("age")).alias("previous_requests"),
        )
        .filter((col("judged") > first_date) & (col("judged") <= last_date))
        .select(
            "bot_name",
            as_date("judged").alias("event_date"),
            current_count,
            previous_count,
            when(previous_count == 0, "appeared")
            .when(current_count == 0, "vanished")
            .otherwise("active")
            .alias("status"),
            try_divide(current_count, previous_count).alias("growth"),
        )
    )


def crawler_impostors(log: DataFrame) -> DataFrame:
    """Find IPs that use a verified crawler's user agent but were never verified themselves."""
    claimed_bot = when(col("bot_verified"), col("bot_name")).alias("claimed_bot")
    counts = checkpoint(
        log.groupBy("user_agent", "client_ip", "bot_verified", claimed_bot).agg(
            num_requests(), count_if(is_allowed()).alias("num_allowed")
        )
    )
    verified = counts.filter("bot_verified")
    sort_key = struct(isnull("claimed_bot"), -col("num_requests"), "claimed_bot")
    crawler_agents = (
        verified.groupBy("user_agent", "claimed_bot")
        .agg(total("num_requests"))
        .groupBy("user_agent")
        .agg(min_by("claimed_bot", sort_key).alias("claimed_bot"))
    )
    unverified = counts.filter(~col("bot_verified") & all_not_null("client_ip")).drop(
        "claimed_bot"
    )
    candidates = Lookup(crawler_agents, ["user_agent"]).join(unverified)
    return (
        Lookup(verified.select("client_ip").distinct(), ["client_ip"])
        .missing(candidates)
        .select("user_agent", "client_ip", "claimed_bot", "num_requests", "num_allowed")
    )


def agent_label_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bot user agent's labels.

    Each row is valid from ``from_day`` until ``to_day`` (exclusive). Each day uses the user agent's
    most frequent label combination. Days without requests do not close an interval.
    """
    counts = (
        select_once(
            log.filter(all_not_null("bot_name")), "user_agent", "day", *LABEL_STATE
        )
        .filter(all_not_null("user_agent"))
        .groupBy("user_agent", "day", *LABEL_STATE)
        .agg(num_requests())
    )
    # Each window partition has one row per day, regardless of the user agent's request volume.
    agent_window = Window.partitionBy("user_agent").orderBy("day")
    label_state = struct(*LABEL_STATE)
    return (
        top_by_requests(counts, ["user_agent", "day"], LABEL_STATE, 1)
        .withColumn(
            "changed", ~label_state.eqNullSafe(lag(label_state).over(agent_window))
        )
        .filter("changed")
        .select(
            "user_agent",
            col("day").alias("from_day"),
            lead("day").over(agent_window).alias("to_day"),
            *LABEL_STATE,
        )
    )
