"""Streaming session-level and request-level alerts. Each job consumes the enriched log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from portcullis import settings
from portcullis.analyses.rates import with_bucket
from portcullis.analyses.rules import captcha_outcomes, deny_history, deny_list_leaks
from portcullis.analyses.scrapers import SESSION_DAY, scraper_candidates
from portcullis.functions.conditions import is_allowed, is_challenged, all_not_null
from portcullis.functions.times import DAY_MS, date_number
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.operators.ranking import ascending, top_n_per_group
from portcullis.operators.tasks import small_tasks
from portcullis.sources.scopes import SCOPE_COLUMNS
from portcullis.streaming.live import (
    BatchExtent,
    CompactingTable,
    LiveTable,
    TimeBucketedTable,
    get_date_partitions,
    in_buckets,
    filter_new_requests,
    write_batch,
)


class ScraperSessionAlerts(CompactingTable):
    """One alert per scraper session, with the time it exceeded the user agent threshold."""

    schema = """
        site string, day string, c_session string, user_agents bigint, flagged_unixtime bigint
    """
    fact_schema = (
        "site string, day string, c_session string, user_agent string, unixtime bigint"
    )
    partition_by = SCOPE_COLUMNS
    key = SESSION_DAY

    def __init__(
        self,
        stream: DataFrame,
        root: str,
        min_agents: int = settings.SCRAPER_SESSION_AGENTS,
    ) -> None:
        super().__init__(stream, root)
        self._min_agents = min_agents

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the session, user agent and time of requests eligible for scraper detection."""
        return scraper_candidates(stream, *SCOPE_COLUMNS, "user_agent", "unixtime")

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch to the first-seen time per session and user agent."""
        return self.fold(batch)

    def fold(self, facts: DataFrame) -> DataFrame:
        """Keep the earliest time per session and user agent."""
        return facts.groupBy(*SESSION_DAY, "user_agent").agg(
            F.min("unixtime").alias("unixtime")
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Return the sessions that exceed the user agent threshold.

        ``flagged_unixtime`` is null until enough user agents have a non-null timestamp.
        """
        first_seen = self.fold(facts)
        flagged_sessions = (
            first_seen.groupBy(*SESSION_DAY)
            .agg(count("*").alias("user_agents"), count("unixtime").alias("timed"))
            .filter(col("user_agents") > self._min_agents)
        )
        threshold_times = (
            top_n_per_group(
                first_seen, SESSION_DAY, ascending(["unixtime"]), self._min_agents + 1
            )
            .groupBy(*SESSION_DAY)
            .agg(F.max("unixtime").alias("crossed"))
        )
        return flagged_sessions.join(threshold_times, list(SESSION_DAY)).withColumn(
            "flagged_unixtime", when(col("timed") > self._min_agents, col("crossed"))
        )


class CaptchaOutcomes(TimeBucketedTable):
    """One row per CAPTCHA challenge, recording whether the client was allowed soon after.

    A challenge may arrive after the allowed request that follows it, so the ledger also stores
    the times of each client's allowed requests.
    """

    schema = """
        request_id bigint, day string, client_ip string, passed boolean, wait_ms bigint,
        bucket bigint, date bigint
    """
    fact_schema = """
        client_ip string, user_agent string, unixtime bigint, action string,
        request_id bigint, day string, bucket bigint, date bigint
    """
    partition_by = ("date",)
    facts_in_log_order = True

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select challenged and allowed requests. Only challenges keep their request ID and day."""
        requests = stream.filter(
            (is_challenged() | is_allowed()) & all_not_null("client_ip", "unixtime")
        )
        id_cols = (
            when(is_challenged(), col(name)).alias(name)
            for name in ("request_id", "day")
        )
        return _with_bucket_and_date(
            requests.select("client_ip", "user_agent", "unixtime", "action", *id_cols)
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Compute the outcomes, with the bucket and date of each challenge."""
        return _with_bucket_and_date(captcha_outcomes(facts))

    def update(self, extent: BatchExtent) -> None:
        """Recompute the outcomes for each of the batch's buckets and the bucket before it."""
        buckets_per_day = DAY_MS // settings.RATE_WINDOW_MS
        target_buckets = extent.buckets | {bucket - 1 for bucket in extent.buckets}
        dates = {bucket // buckets_per_day for bucket in target_buckets}
        if self.may_keep_rows(extent.batch_id):
            unchanged_df = self.table.read(get_date_partitions(dates)).filter(
                ~in_buckets(target_buckets)
            )
        else:
            unchanged_df = self.table.read([])
            target_buckets = {
                date * buckets_per_day + bucket
                for date in dates
                for bucket in range(buckets_per_day)
            }
        input_buckets = target_buckets | {bucket + 1 for bucket in target_buckets}
        facts = self.ledger.read(
            get_date_partitions(bucket // buckets_per_day for bucket in input_buckets)
        )
        with small_tasks(facts):
            outcomes = self.conclude(facts.filter(in_buckets(input_buckets))).filter(
                in_buckets(target_buckets)
            )
            self.table.replace(
                self.table.clustered(
                    unchanged_df.union(outcomes.select(*unchanged_df.columns))
                )
            )


def _with_bucket_and_date(df: DataFrame) -> DataFrame:
    return with_bucket(df).withColumn("date", date_number("unixtime"))


class DenyListLeaks(LiveTable):
    """Append-only alerts, one per request that was allowed while its IP was on the deny list.

    Requests are checked by event time against a snapshot of ``entries`` taken at job creation.
    """

    schema = """
        site string, request_id bigint, day string, client_ip string, unixtime bigint,
        entry_id bigint, bucket bigint, batch bigint
    """
    partition_by = (*SCOPE_COLUMNS, "batch")

    def __init__(self, stream: DataFrame, root: str, entries: DataFrame) -> None:
        super().__init__(stream, root)
        self._history = checkpoint(deny_history(entries))

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the allowed requests."""
        columns = (*SCOPE_COLUMNS, "request_id", "client_ip", "unixtime", "action")
        return stream.filter(is_allowed()).select(*columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's leaks, deduplicated against earlier batches."""
        # The deny list history can be much larger than a batch, so filter it to the batch's IPs.
        ip_lookup = Lookup(batch.select("client_ip").distinct(), ["client_ip"])
        leaks = with_bucket(deny_list_leaks(batch, ip_lookup.matching(self._history)))
        write_batch(
            self.table, filter_new_requests(leaks, self.table, batch_id), batch_id
        )
