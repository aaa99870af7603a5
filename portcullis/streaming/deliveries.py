"""Streaming jobs that consume delivered log lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    first,
    isnull,
    try_subtract,
    unix_millis,
    when,
)

from portcullis.analyses.enrichment import REQUEST_KEY, enrich_requests
from portcullis.functions.aggregates import total
from portcullis.functions.times import HOUR_MS, time_bucket
from portcullis.operators.lineage import checkpoint, checkpoint_measuring
from portcullis.operators.lookups import Lookup
from portcullis.operators.projections import select_once
from portcullis.plans.ingestion import (
    ORIGIN_SCHEMA,
    QUARANTINE_SCHEMA,
    deduplicate_deliveries,
)
from portcullis.sources import schemas
from portcullis.sources.deliveries import (
    DELIVERY_ORDER,
    accepted_records,
    parse_lines,
    rejected_lines,
)
from portcullis.sources.scopes import SCOPE_COLUMNS, collect_scopes
from portcullis.sources.tables import Partition
from portcullis.streaming.live import (
    CompactingTable,
    LiveTable,
    get_batch_partitions,
    write_batch,
)


class DeliveryLag(CompactingTable):
    """Valid line count, late line count and maximum lag per site, day and delivery hour."""

    schema = fact_schema = """
        site string, day string, delivery_hour timestamp,
        num_lines bigint, late_lines bigint, max_lag_ms bigint
    """
    partition_by = SCOPE_COLUMNS

    def __init__(
        self, stream: DataFrame, root: str, late_after_ms: int = HOUR_MS
    ) -> None:
        super().__init__(stream, root)
        self._late_after_ms = late_after_ms

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the delivery hour and lag of each valid line."""
        delivered_ms = unix_millis("delivered_at")
        lines = select_once(
            parse_lines(stream),
            *SCOPE_COLUMNS,
            "reason",
            time_bucket(delivered_ms, HOUR_MS).alias("delivery_hour"),
            try_subtract(delivered_ms, col("record.timestamp")).alias("lag"),
        )
        return lines.filter(isnull("reason"))

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the lag metrics for one batch."""
        return batch.groupBy(*SCOPE_COLUMNS, "delivery_hour").agg(
            count("*").alias("num_lines"),
            count_if(col("lag") > self._late_after_ms).alias("late_lines"),
            F.max("lag").alias("max_lag_ms"),
        )

    def fold(self, facts: DataFrame) -> DataFrame:
        """Merge the lag metrics of multiple batches."""
        return facts.groupBy(*SCOPE_COLUMNS, "delivery_hour").agg(
            total("num_lines"),
            total("late_lines"),
            F.max("max_lag_ms").alias("max_lag_ms"),
        )


class EnrichedLog(LiveTable):
    """The enriched log, deduplicated to the earliest delivery of each request.

    Invalid lines go to ``quarantine``. The table is partitioned by site, day and batch, and a batch
    normally only adds its own partitions. If an earlier delivery arrives out of order, the
    partition with the superseded row is rewritten from the ledger of valid lines.

    Each day's request ID range is also stored for partition pruning. When IDs increase over time,
    a batch is only compared with the last few days.
    """

    schema = f"{schemas.ENRICHED_LOG_SCHEMA}, batch bigint"
    partition_by = (*SCOPE_COLUMNS, "batch")

    def __init__(self, stream: DataFrame, root: str) -> None:
        super().__init__(stream, root)
        self.quarantine = self.side_table(
            "quarantine", f"{QUARANTINE_SCHEMA}, batch bigint", ["reason", "batch"]
        )
        self._ledger = self.side_table(
            "ledger", f"{self.schema}, {ORIGIN_SCHEMA}", self.partition_by
        )
        self._id_ranges = self.side_table(
            "id-ranges",
            "site string, day string, first_id bigint, last_id bigint",
            SCOPE_COLUMNS,
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Parse and validate every line."""
        return parse_lines(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Record the batch's lines, then write its partitions and any with superseded rows."""
        parsed = checkpoint(batch)
        write_batch(self.quarantine, rejected_lines(parsed), batch_id)
        lines = enrich_requests(
            deduplicate_deliveries(accepted_records(parsed)), *DELIVERY_ORDER
        )
        day_partitions = write_batch(self._ledger, lines, batch_id)
        self._id_ranges.replace(
            self._ledger.read(day_partitions)
            .groupBy(*SCOPE_COLUMNS)
            .agg(*_request_id_range_aggs())
        )

        batch_partitions = set(get_batch_partitions(day_partitions, batch_id))
        output_df = self._ledger.read(batch_partitions)
        stale_partitions = set()
        if batch_id > 0:
            output_df, stale_partitions = self._firsts_among(output_df, batch_id)
        if stale_partitions:
            output_df, _ = self._firsts_among(
                self._ledger.read(batch_partitions | stale_partitions), batch_id
            )
        self.table.replace(self.table.clustered(output_df), stale_partitions)

    def _firsts_among(
        self, lines: DataFrame, batch_id: int
    ) -> tuple[DataFrame, set[Partition]]:
        """Deduplicate ``lines`` against the ledger, keeping only earliest deliveries.

        Returns the remaining lines and the partitions with rows that this batch supersedes.
        """
        request_lookup = Lookup(lines.select(*REQUEST_KEY).distinct(), REQUEST_KEY)
        ledger_df = self._ledger.read(
            self._days_that_may_hold(request_lookup.rows)
        ).select(*REQUEST_KEY, "day", "batch", *DELIVERY_ORDER)
        # The ledger has at most one line per request and batch.
        first_batch = first("batch").over(
            Window.partitionBy(*REQUEST_KEY).orderBy(*DELIVERY_ORDER, "batch")
        )
        partition_values = array(
            *(col(name).cast("string") for name in self.partition_by)
        )
        duplicates, stale_partitions = checkpoint_measuring(
            request_lookup.matching(ledger_df)
            .withColumn("first_batch", first_batch)
            .filter(col("batch") != col("first_batch")),
            collect_set(when(col("first_batch") == batch_id, partition_values)),
        )
        join_keys = [*REQUEST_KEY, "batch"]
        return Lookup(duplicates.select(*join_keys), join_keys).missing(lines), set(
            map(tuple, stale_partitions)
        )

    def _days_that_may_hold(self, requests: DataFrame) -> list[Partition]:
        request_ranges = (
            requests.groupBy("site")
            .agg(*_request_id_range_aggs())
            .toDF("site", "least", "greatest")
        )
        overlaps = (col("first_id") <= col("greatest")) & (
            col("last_id") >= col("least")
        )
        candidate_days = (
            self._id_ranges.read().join(request_ranges, "site").filter(overlaps)
        )
        return [scope.key for scope in collect_scopes(candidate_days)]


def _request_id_range_aggs() -> tuple[Column, Column]:
    return F.min("request_id").alias("first_id"), F.max("request_id").alias("last_id")
