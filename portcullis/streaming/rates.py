"""Streaming request rates and block counts. Each job consumes the enriched log stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from portcullis import settings
from portcullis.analyses.rates import (
    ADDRESS_IDENTITY,
    AGENT_IDENTITY,
    address_burst_ranking,
    bot_burst_ranking,
    with_bucket,
)
from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import is_blocked, is_blocked_by, all_not_null
from portcullis.functions.times import DAY_MS, bucket_number, bucket_start, date_number
from portcullis.operators.intervals import span_bounds, with_episode_start
from portcullis.operators.lineage import checkpoint_measuring
from portcullis.sources.scopes import SCOPE_COLUMNS
from portcullis.streaming.live import (
    BatchExtent,
    CompactingTable,
    TimeBucketedTable,
    get_batch_partitions,
    get_date_partitions,
    in_buckets,
    filter_new_requests,
    write_batch,
)


class HighRateIpAlerts(TimeBucketedTable):
    """One alert per five-minute bucket in which an unlisted IP exceeds the rate threshold."""

    schema = """
        client_ip string, country string, time_window timestamp, num_requests bigint,
        bucket bigint, date bigint
    """
    fact_schema = """
        client_ip string, country string, num_requests bigint, bucket bigint, date bigint
    """
    partition_by = ("date",)
    key = (*ADDRESS_IDENTITY, "bucket")

    def __init__(
        self, stream: DataFrame, root: str, min_rate: int = settings.FAST_ADDRESS_RATE
    ) -> None:
        super().__init__(stream, root)
        self._ranking = address_burst_ranking(min_rate)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the IP, bucket and date of each request subject to the rate limit."""
        return (
            with_bucket(stream)
            .filter(self._ranking.condition & all_not_null("unixtime"))
            .select(*self.key, date_number("unixtime").alias("date"))
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Count requests per IP and bucket."""
        return batch.groupBy("date", *self.key).agg(num_requests())

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Sum the counts per IP and bucket, keeping totals above the rate threshold."""
        return (
            facts.groupBy("date", *self.key)
            .agg(total("num_requests"))
            .filter(col("num_requests") > self._ranking.min_requests)
            .withColumn("time_window", bucket_start("bucket"))
        )


class BotPeaks(TimeBucketedTable):
    """Peak rate of declared bots and their number of over-threshold buckets, per site and day."""

    schema = "site string, day string, peak bigint, fast_buckets bigint"
    fact_schema = """
        site string, day string, bucket bigint, num_requests bigint,
        bot struct<bot_name: string, bot_category: string, user_agent: string>
    """
    partition_by = SCOPE_COLUMNS

    def __init__(
        self, stream: DataFrame, root: str, min_rate: int = settings.FAST_BOT_RATE
    ) -> None:
        super().__init__(stream, root)
        self._ranking = bot_burst_ranking(min_rate)
        self._readings = self.batch_table("readings", f"{self.schema}, bucket bigint")

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select each request's bucket and bot.

        Non-bot requests are kept with a null ``bot`` so that their day still gets a row.
        """
        bot = when(self._ranking.condition, struct(*AGENT_IDENTITY))
        return with_bucket(stream).select(*SCOPE_COLUMNS, "bucket", bot.alias("bot"))

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Count requests per bot and bucket."""
        return batch.groupBy(*SCOPE_COLUMNS, "bucket", "bot").agg(num_requests())

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Count the bots above the threshold per bucket and find their peak rate (0 if none)."""
        rate = col("num_requests")
        burst_rate = when(
            all_not_null("bot") & (rate > self._ranking.min_requests), rate
        )
        return (
            facts.groupBy(*SCOPE_COLUMNS, "bucket", "bot")
            .agg(total("num_requests"))
            .groupBy(*SCOPE_COLUMNS, "bucket")
            .agg(
                zeroifnull(F.max(burst_rate)).alias("peak"),
                count(burst_rate).alias("fast_buckets"),
            )
        )

    def update(self, extent: BatchExtent) -> None:
        """Recompute the metrics of the affected buckets and roll them up per site and day.

        Counts never decrease, so a bucket's maximum across batches is its current value.
        """
        facts = self.ledger.read(extent.partitions).filter(in_buckets(extent.buckets))
        write_batch(self._readings, self.conclude(facts), extent.batch_id)
        peak = F.max("peak").alias("peak")
        self.table.replace(
            self._readings.read(extent.partitions)
            .groupBy(*SCOPE_COLUMNS, "bucket")
            .agg(peak, F.max("fast_buckets").alias("fast_buckets"))
            .groupBy(*SCOPE_COLUMNS)
            .agg(peak, total("fast_buckets"))
        )


class BlockedTotals(CompactingTable):
    """Blocked request counts per site, day, IP and rule. Redelivered records are deduplicated."""

    schema = fact_schema = """
        site string, day string, client_ip string, country string, terminating_rule string,
        num_requests bigint, first_unixtime bigint, last_unixtime bigint
    """
    partition_by = SCOPE_COLUMNS
    key = (*SCOPE_COLUMNS, *ADDRESS_IDENTITY, "terminating_rule")

    def __init__(self, stream: DataFrame, root: str) -> None:
        super().__init__(stream, root)
        key_schema = ", ".join(f"{name} string" for name in self.key)
        self._requests = self.batch_table(
            "requests",
            f"{key_schema}, request_id bigint, unixtime bigint, bucket bigint",
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the blocked requests, keeping their IDs for deduplication."""
        return with_bucket(
            stream.filter(is_blocked()).select(*self.key, "request_id", "unixtime")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate requests before updating the totals, so no distinct count is needed."""
        new_requests = filter_new_requests(batch.distinct(), self._requests, batch_id)
        if day_partitions := write_batch(self._requests, new_requests, batch_id):
            super().apply(
                self._requests.read(get_batch_partitions(day_partitions, batch_id)),
                batch_id,
            )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the count and time range of the new requests per key."""
        time_cols = dict.fromkeys(("first_unixtime", "last_unixtime"), col("unixtime"))
        return self.fold(batch.withColumns({"num_requests": lit(1), **time_cols}))

    def fold(self, facts: DataFrame) -> DataFrame:
        """Sum the counts and take the earliest and latest timestamps per key."""
        return facts.groupBy(*self.key).agg(
            total("num_requests"),
            F.min("first_unixtime").alias("first_unixtime"),
            F.max("last_unixtime").alias("last_unixtime"),
        )


class BlockIncidents(CompactingTable):
    """Rate-limit blocks per IP, merged into incidents and partitioned by start date.

    An incident can span several days, and a late row can merge two incidents, so per-date incidents
    are stored as well. Only those near midnight are merged across dates, and additional dates are
    read only while such an incident may extend into them.
    """

    schema = fact_schema = """
        client_ip string, start_unixtime bigint, end_unixtime bigint, num_blocked bigint,
        date bigint
    """
    partition_by = ("date",)

    def __init__(
        self, stream: DataFrame, root: str, gap_ms: int = settings.RATE_WINDOW_MS
    ) -> None:
        super().__init__(stream, root)
        self._gap_ms = gap_ms
        self._daily = self.side_table("daily", self.schema, ["date"])
        self._starts_early = pmod("start_unixtime", DAY_MS) < gap_ms
        self._ends_late = pmod("end_unixtime", DAY_MS) >= DAY_MS - gap_ms
        self._near_midnight = self._starts_early | self._ends_late

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the IP, time and date of each request blocked by the rate limit."""
        blocks = stream.filter(is_blocked_by() & all_not_null("client_ip", "unixtime"))
        return blocks.select(
            "client_ip", "unixtime", date_number("unixtime").alias("date")
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate blocks into one interval per IP and time bucket of width ``gap_ms``."""
        bucket = bucket_number("unixtime", self._gap_ms).alias("bucket")
        return batch.groupBy("client_ip", "date", bucket).agg(
            *span_bounds("unixtime", "unixtime"), count("*").alias("num_blocked")
        )

    def fold(self, facts: DataFrame) -> DataFrame:
        """Merge intervals into incidents within each date."""
        return self._merged(facts, ["client_ip", "date"])

    def update(self, facts: DataFrame, extent: BatchExtent) -> None:
        """Rewrite the partitions for the old and new start dates of every changed incident."""
        self._daily.replace(self._daily.clustered(self.fold(facts)))
        boundary_incidents, dates = self._across_midnight(
            {int(date) for (date,) in extent.partitions}
        )
        intraday_incidents = self._daily.read(get_date_partitions(dates)).filter(
            ~self._near_midnight
        )
        output_df = intraday_incidents.unionByName(
            boundary_incidents.filter(col("date").isin(dates))
        )
        self.table.replace(self.table.clustered(output_df), get_date_partitions(dates))

    def _across_midnight(self, batch_dates: set[int]) -> tuple[DataFrame, set[int]]:
        """Merge near-midnight incidents across dates and return them with the dates to rewrite."""
        last_date = date_number("end_unixtime")
        date_range = struct("date", last_date, self._starts_early, self._ends_late)
        input_dates = {date + offset for date in batch_dates for offset in (-1, 0, 1)}
        while True:
            daily_incidents = self._daily.read(get_date_partitions(input_dates)).filter(
                self._near_midnight
            )
            incidents, date_ranges = checkpoint_measuring(
                self._merged(daily_incidents, ["client_ip"]), collect_set(date_range)
            )
            target_dates = {date + offset for date in batch_dates for offset in (0, 1)}
            target_dates |= {
                first
                for first, last, *_ in date_ranges
                if batch_dates & {*range(first, last + 1)}
            }
            # If an incident may continue, extend the scan by its current length. Doubling keeps the
            # number of iterations low for long incidents.
            extra_dates = set()
            for first, last, starts_early, ends_late in date_ranges:
                num_days = last - first + 1
                if target_dates.isdisjoint(range(first, last + 1)):
                    continue
                if starts_early and first - 1 not in input_dates:
                    extra_dates.update(range(first - num_days, first))
                if ends_late and last + 1 not in input_dates:
                    extra_dates.update(range(last + 1, last + 1 + num_days))
            if not extra_dates:
                return incidents, target_dates
            input_dates |= extra_dates

    def _merged(self, intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            with_episode_start(intervals, keys, self._gap_ms)
            .groupBy(*keys, "episode_start")
            .agg(*span_bounds(), total("num_blocked"))
            .withColumn("date", date_number("episode_start"))
            .drop("episode_start")
        )
