"""Manual session verdicts: sample sessions for review and evaluate scraper detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from portcullis.analyses.enrichment import session_requests
from portcullis.analyses.scrapers import AGENT_DAY, SESSION_DAY, detect_scrapers
from portcullis.functions.aggregates import total, sum_if
from portcullis.functions.conditions import all_not_null, has_session, is_browser_like
from portcullis.operators.ranking import top_n_per_group

CANDIDATE_AGENT_THRESHOLDS = (1, 2, 3, 5, 9, 15, 25)


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the ``label`` and ``verdict_id`` of each session's latest non-null verdict."""
    latest = F.max(struct("reviewed_at", "verdict_id", "automated"))
    return (
        verdicts.filter(all_not_null("automated"))
        .groupBy("c_session")
        .agg(
            latest["automated"].alias("label"), latest["verdict_id"].alias("verdict_id")
        )
    )


def review_sample(log: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` flagged and ``size`` unflagged sessions per day.

    Sampling is hash-based, so it is deterministic for the same data and seed. ``weight`` is
    the number of sessions that each sampled session represents.
    """
    stratum_keys = ["day", "flagged"]
    population = (
        detect_scrapers(log)
        .activity.filter(has_session())
        .groupBy("day", "c_session")
        .agg(bool_or("scraper").alias("flagged"), total("num_requests"))
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), "day", "c_session")
    return (
        top_n_per_group(population, stratum_keys, [sample_hash, col("c_session")], size)
        .join(stratum_sizes, stratum_keys)
        .withColumn("weight", col("stratum_size") / least("stratum_size", lit(size)))
        .select("day", "c_session", "flagged", "stratum_size", "weight", "num_requests")
    )


def agent_threshold_sweep(
    log: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_AGENT_THRESHOLDS,
) -> DataFrame:
    """Evaluate each daily user agent threshold, flagging sessions that exceed it on any day.

    Among the log's labeled sessions, ``caught``, ``missed`` and ``false_alarms`` count true
    positives, false negatives and false positives. A bot with no browser-like requests is missed
    at every threshold. Precision and recall cover labeled sessions only.
    """
    peak_histogram = (
        session_requests(log, *AGENT_DAY, is_browser_like().alias("as_browser"))
        .distinct()
        .groupBy(*SESSION_DAY)
        .agg(count_if("as_browser").alias("user_agents"))
        .groupBy("c_session")
        .agg(F.max("user_agents").alias("peak"))
        .join(latest_verdicts(verdicts), "c_session", "left")
        .groupBy("peak", "label")
        .agg(count("*").alias("sessions"))
    )
    flagged = col("peak") > col("threshold")
    automated = col("label")
    caught = col("caught")
    return (
        peak_histogram.withColumn(
            "threshold", explode(lit(list(thresholds)).cast("array<bigint>"))
        )
        .groupBy("threshold")
        .agg(
            sum_if(flagged, "sessions").alias("flagged_sessions"),
            sum_if(flagged & automated, "sessions").alias("caught"),
            sum_if(flagged & ~automated, "sessions").alias("false_alarms"),
            sum_if(~flagged & automated, "sessions").alias("missed"),
        )
        .withColumn("precision", try_divide(caught, caught + col("false_alarms")))
        .withColumn("recall", try_divide(caught, caught + col("missed")))
    )
