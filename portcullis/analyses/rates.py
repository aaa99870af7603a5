"""Daily rankings of the most blocked clients and the highest request rates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer, lit, struct, when

from portcullis import settings
from portcullis.functions.aggregates import num_requests
from portcullis.functions.conditions import (
    is_blocked_by,
    is_declared_bot,
    is_unlisted_traffic,
)
from portcullis.functions.times import bucket_number, bucket_start
from portcullis.operators.ranking import top_by_requests
from portcullis.sources.scopes import SCOPE_COLUMNS

# Standard grouping keys for identifying a client.
ADDRESS_IDENTITY = ("client_ip", "country")
AGENT_IDENTITY = ("bot_name", "bot_category", "user_agent")


@dataclass(frozen=True)
class Ranking:
    """A ranking definition: filter condition, grouping keys and exclusive minimum request count.

    If the condition only matches certain terminating rules, list them in ``rules`` so that the
    scan can skip the rest.
    """

    condition: Column
    keys: tuple[str, ...]
    min_requests: int = 0
    rules: Sequence[str] | None = None


def block_ranking(
    identity: Sequence[str], rules: Sequence[str] = (settings.RATE_LIMIT_RULE,)
) -> Ranking:
    """Define a ranking of requests blocked by ``rules``, grouped by identity and rule."""
    return Ranking(is_blocked_by(rules), (*identity, "terminating_rule"), rules=rules)


def burst_ranking(
    identity: Sequence[str],
    condition: Column,
    min_rate: int,
    rules: Sequence[str] | None = None,
) -> Ranking:
    """Define a ranking of five-minute request counts per identity that exceed ``min_rate``."""
    return Ranking(condition, (*identity, "bucket"), min_rate, rules)


def address_burst_ranking(min_rate: int = settings.FAST_ADDRESS_RATE) -> Ranking:
    """Define a burst ranking for IP addresses that are not on an allow or deny list."""
    return burst_ranking(
        ADDRESS_IDENTITY, is_unlisted_traffic(), min_rate, settings.UNLISTED_RULES
    )


def bot_burst_ranking(min_rate: int = settings.FAST_BOT_RATE) -> Ranking:
    """Define a burst ranking for self-declared bots that are not on an allow or deny list."""
    condition = is_unlisted_traffic() & is_declared_bot()
    return burst_ranking(AGENT_IDENTITY, condition, min_rate, settings.UNLISTED_RULES)


def with_bucket(log: DataFrame) -> DataFrame:
    """Add the five-minute ``bucket`` number, which is null for requests without a timestamp."""
    return log.withColumn("bucket", bucket_number("unixtime"))


def with_time_window(counts: DataFrame) -> DataFrame:
    """Replace ``bucket``, if present, with a ``time_window`` column holding its start time."""
    if "bucket" not in counts.columns:
        return counts
    with_start_times = counts.withColumn("bucket", bucket_start("bucket"))
    return with_start_times.withColumnRenamed("bucket", "time_window")


def request_counts(log: DataFrame, ranking: Ranking) -> DataFrame:
    """Return all counts that qualify for a ranking, per site and day, including null-key groups."""
    return (
        with_bucket(log)
        .filter(ranking.condition)
        .groupBy(*SCOPE_COLUMNS, *ranking.keys)
        .agg(num_requests())
        .filter(col("num_requests") > ranking.min_requests)
    )


def rank(
    log: DataFrame, ranking: Ranking, limit: int = settings.RANKING_LIMIT
) -> DataFrame:
    """Return the top request counts per site and day, breaking ties by the ranking's keys."""
    counts = request_counts(log, ranking)
    return with_time_window(top_by_requests(counts, SCOPE_COLUMNS, ranking.keys, limit))


def compute_rankings(
    log: DataFrame,
    rankings: Mapping[str, Ranking],
    keys: Sequence[str],
    limit: int = settings.RANKING_LIMIT,
) -> DataFrame:
    """Compute several rankings in one scan and aggregation, labelled by the ``result`` column.

    ``keys`` lists the keys of all rankings in tie-breaking order. Keys that a ranking does not
    use are null in its rows.
    """
    ranking_structs = (
        when(
            ranking.condition,
            struct(
                lit(name).alias("result"),
                lit(ranking.min_requests).alias("min_requests"),
                *(
                    (col(key) if key in ranking.keys else lit(None)).alias(key)
                    for key in keys
                ),
            ),
        )
        for name, ranking in rankings.items()
    )
    if all(ranking.rules is not None for ranking in rankings.values()):
        rules = {rule for ranking in rankings.values() for rule in ranking.rules}
        log = log.filter(col("terminating_rule").isin(sorted(rules)))
    counts = (
        with_bucket(log)
        .select(*SCOPE_COLUMNS, array(*ranking_structs).alias("entries"))
        .select(*SCOPE_COLUMNS, inline_outer("entries"))
        .filter(col("result").isNotNull())
        .groupBy(*SCOPE_COLUMNS, "result", "min_requests", *keys)
        .agg(num_requests())
        .filter(col("num_requests") > col("min_requests"))
        .drop("min_requests")
    )
    return with_time_window(
        top_by_requests(counts, (*SCOPE_COLUMNS, "result"), keys, limit)
    )


def top_blocked_identities(
    log: DataFrame,
    identity: Sequence[str],
    rules: Sequence[str],
    limit: int = settings.RANKING_LIMIT,
) -> DataFrame:
    """Return the identities most often blocked by the given rules, per site and day."""
    return rank(log, block_ranking(identity, rules), limit)


def blocked_ips(log: DataFrame) -> DataFrame:
    """Return the most frequently rate-limited IP addresses, per site and day."""
    return rank(log, block_ranking(ADDRESS_IDENTITY))


def blocked_user_agents(log: DataFrame) -> DataFrame:
    """Return the most frequently rate-limited user agents and named bots, per site and day."""
    return rank(log, block_ranking(AGENT_IDENTITY))


def top_request_bursts(
    log: DataFrame,
    identity: Sequence[str],
    min_rate: int,
    where: Column | str = "true",
    limit: int = settings.RANKING_LIMIT,
) -> DataFrame:
    """Return the largest five-minute bursts of requests matching ``where``, per site and day.

    An identity appears once for every bucket in which it exceeded ``min_rate``.
    """
    condition = expr(where) if isinstance(where, str) else where
    return rank(log, burst_ranking(identity, condition, min_rate), limit)


def fastest_ips(
    log: DataFrame, min_rate: int = settings.FAST_ADDRESS_RATE
) -> DataFrame:
    """Return the largest bursts from unlisted IP addresses, per site and day."""
    return rank(log, address_burst_ranking(min_rate))


def fastest_bot_agents(
    log: DataFrame, min_rate: int = settings.FAST_BOT_RATE
) -> DataFrame:
    """Return the largest bursts from unlisted, self-declared bots, per site and day."""
    return rank(log, bot_burst_ranking(min_rate))
