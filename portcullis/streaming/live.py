"""Base classes and helpers shared by the streaming jobs."""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, collect_set, expr, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from portcullis.operators.lineage import checkpoint_measuring
from portcullis.operators.lookups import Lookup, find_new_rows
from portcullis.sources.folders import Folder, map_concurrently
from portcullis.sources.scopes import SCOPE_COLUMNS
from portcullis.sources.tables import SUCCESS_MARKER, Partition, PartitionedTable


class BatchExtent(NamedTuple):
    """The partitions and, if applicable, five-minute buckets that a micro-batch wrote facts to."""

    batch_id: int
    partitions: list[Partition]
    buckets: set[int | None]


class _LedgerFolders(NamedTuple):
    """The summary and batch folders that cover a partition's facts exactly once, oldest first."""

    summaries: list[Partition]
    batches: list[Partition]


class LiveTable(ABC):
    """A materialised table that is updated incrementally from a stream.

    On restart Spark replays the uncommitted micro-batch with the same ID, so ``apply`` must be
    idempotent.
    """

    schema: str
    partition_by: Sequence[str]

    def __init__(self, stream: DataFrame, root: str) -> None:
        self._stream = stream
        self._folder = Folder(stream.sparkSession, root)
        self.table = self.side_table("table", self.schema, self.partition_by)

    @abstractmethod
    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs.

        Spark plans a micro-batch before it knows what ``apply`` does with it, so only filters and
        projections applied here are pushed down to skip reading and parsing.
        """

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table with one micro-batch of the stream returned by ``narrow``."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is e.g. ``processingTime="1 minute"``."""
        writer = self.narrow(self._stream).writeStream.foreachBatch(self.apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=self._folder.path("progress"))

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current table, dropping the columns used only for storage layout."""
        return self.table.read().drop("date", "bucket", "batch")

    def side_table(
        self, name: str, schema: str, partition_by: Sequence[str]
    ) -> PartitionedTable:
        """Return a table stored under this job's root folder."""
        spark = self._stream.sparkSession
        return PartitionedTable(spark, self._folder.path(name), schema, partition_by)


class LedgerTable(LiveTable):
    """A live table derived from a ledger of per-batch intermediate results, called facts.

    Each micro-batch is reduced to facts that can be merged in any order, such as counts and
    minimum timestamps, which are appended to the ledger. Table partitions with new facts are then
    rewritten.

    Jobs with many facts can set ``key``, the columns that an output row shares with all its source
    facts. Only the keys present in a batch are then recomputed, and the other rows are reused.

    Scanning a partition's full ledger for every batch would make the daily cost quadratic in the
    number of batches. ``TimeBucketedTable`` avoids that for time-bucketed facts, and
    ``CompactingTable`` for all others.
    """

    fact_schema: str
    key: Sequence[str] = ()

    def __init__(self, stream: DataFrame, root: str) -> None:
        super().__init__(stream, root)
        self.ledger = self.batch_table("ledger", self.fact_schema)

    def batch_table(self, name: str, schema: str) -> PartitionedTable:
        """Return a side table partitioned by the main table's partition columns and ``batch``."""
        return self.side_table(
            name, f"{schema}, batch bigint", [*self.partition_by, "batch"]
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Reduce one micro-batch to facts. By default the batch is returned unchanged."""
        return batch

    @abstractmethod
    def conclude(self, facts: DataFrame) -> DataFrame:
        """Compute the output rows from all facts for a set of partitions or keys."""

    def derive(
        self, facts: DataFrame, extent: BatchExtent, is_affected: Column
    ) -> None:
        """Rewrite the batch's partitions, given all their facts.

        ``is_affected`` is a predicate matching the rows that may have changed.
        """
        if not (self.key and self.may_keep_rows(extent.batch_id)):
            output_df = self.conclude(facts)
        else:
            # Joining on a hash is null-safe, and a collision only recomputes one extra key.
            key_hash = xxhash64(*self.key).alias("key")
            new_facts = self.ledger.read(
                get_batch_partitions(extent.partitions, extent.batch_id)
            )
            changed_keys = Lookup(new_facts.select(key_hash).distinct(), ["key"])
            facts = facts.filter(is_affected)
            existing_df = self.table.read(extent.partitions)
            # Filtering by a large key set would shuffle all these facts anyway.
            if changed_keys.is_small():
                facts = changed_keys.matching(facts.select("*", key_hash))
                unchanged_df = changed_keys.missing(
                    existing_df.select("*", key_hash)
                ).drop("key")
            else:
                unchanged_df = existing_df.filter(~is_affected)
            output_df = unchanged_df.unionByName(
                self.conclude(facts).select(*self.table.columns)
            )
        self.table.replace(self.table.clustered(output_df), extent.partitions)

    def may_keep_rows(self, batch_id: int) -> bool:
        """Record a write attempt for the batch and return whether existing rows can be reused.

        An interrupted attempt may have left a partial write, so a retry reuses no rows.
        """
        marker = f"attempts/{batch_id}"
        if batch_id == 0 or self._folder.exists(marker):
            return False
        self._folder.write_text(marker)
        return True


class TimeBucketedTable(LedgerTable):
    """A ledger table whose facts belong to a five-minute ``bucket``.

    A batch reads only its own buckets, using Parquet statistics to skip all other files.
    """

    # Facts that are still in log order (never shuffled) can be written without repartitioning.
    facts_in_log_order = False

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's facts to the ledger and update the affected buckets."""
        observation = Observation()
        facts = self.summarise(batch).observe(
            observation, collect_set(array("bucket")).alias("all")
        )
        if partitions := write_batch(
            self.ledger, facts, batch_id, not self.facts_in_log_order
        ):
            self.update(
                BatchExtent(
                    batch_id,
                    partitions,
                    {bucket for (bucket,) in observation.get["all"]},
                )
            )

    def update(self, extent: BatchExtent) -> None:
        """Recompute the rows of the buckets with new facts."""
        self.derive(
            self.ledger.read(extent.partitions), extent, in_buckets(extent.buckets)
        )


class CompactingTable(LedgerTable):
    """A ledger table whose facts can be merged into one per key.

    A partition's batches are compacted into a summary whenever their total size reaches that of the
    latest summary. A batch therefore reads at most about twice the compacted size, regardless of
    the number of earlier batches, and the summaries total at most twice the size of the ledger.
    """

    def __init__(self, stream: DataFrame, root: str) -> None:
        super().__init__(stream, root)
        self._summaries = self.batch_table("summaries", self.fact_schema)

    @abstractmethod
    def fold(self, facts: DataFrame) -> DataFrame:
        """Merge facts into a smaller, equivalent set."""

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Compute the output rows, which default to the merged facts."""
        return self.fold(facts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's facts, update the affected partitions and compact them as needed."""
        partitions = write_batch(self.ledger, self.summarise(batch), batch_id)
        if not partitions:
            return
        ledger_folders = map_concurrently(
            lambda partition: self._holding(partition, batch_id), partitions
        )
        self.update(
            self._read(ledger_folders), BatchExtent(batch_id, partitions, set())
        )
        if to_compact := list(
            itertools.compress(
                ledger_folders, map_concurrently(self._is_due, ledger_folders)
            )
        ):
            compacted = write_batch(
                self._summaries, self.fold(self._read(to_compact)), batch_id
            )
            folders = map(
                self._summaries.folder_of, get_batch_partitions(compacted, batch_id)
            )
            markers = [f"{folder}/{SUCCESS_MARKER}" for folder in folders]
            map_concurrently(self._summaries.folder.write_text, markers)

    def update(self, facts: DataFrame, extent: BatchExtent) -> None:
        """Recompute the affected partitions, given all their facts."""
        self.derive(facts, extent, lit(True))

    def _holding(self, partition: Partition, batch_id: int) -> _LedgerFolders:
        """List the partition's last committed summary before this batch and all batches since."""
        committed = self._summaries.partitions(SUCCESS_MARKER, below=partition)
        last_summary_id = max(
            (n for *_, id_str in committed if (n := int(id_str)) < batch_id), default=-1
        )
        batch_ids = sorted(
            int(folder[-1]) for folder in self.ledger.partitions(below=partition)
        )
        return _LedgerFolders(
            summaries=(
                get_batch_partitions([partition], last_summary_id)
                if last_summary_id >= 0
                else []
            ),
            batches=[
                (*partition, str(number))
                for number in batch_ids
                if number > last_summary_id
            ],
        )

    def _is_due(self, folders: _LedgerFolders) -> bool:
        oldest_size, *newer_sizes = (
            table.folder.size(table.folder_of(partition))
            for table, partitions in zip((self._summaries, self.ledger), folders)
            for partition in partitions
        )
        return sum(newer_sizes) >= oldest_size

    def _read(self, ledger_folders: Sequence[_LedgerFolders]) -> DataFrame:
        summaries, batches = map(itertools.chain.from_iterable, zip(*ledger_folders))
        return self.ledger.read(batches).union(self._summaries.read(summaries))


def get_batch_partitions(
    partitions: Iterable[Partition], batch_id: int
) -> list[Partition]:
    """Return the batch's subpartition within each of the given partitions."""
    return [(*partition, str(batch_id)) for partition in partitions]


def write_batch(
    table: PartitionedTable, df: DataFrame, batch_id: int, repartition: bool = True
) -> list[Partition]:
    """Write one micro-batch's rows to a table whose last partition column is ``batch``.

    ``repartition`` shuffles the rows first to produce fewer files. A retried batch overwrites its
    own subpartitions. Returns the partitions written, without the ``batch`` level.
    """
    df = df.withColumn("batch", lit(batch_id))
    if repartition:
        df = table.clustered(df)
    observation = Observation()
    partition_values = array(
        *(col(name).cast("string") for name in table.partition_by[:-1])
    )
    table.replace(
        df.observe(observation, collect_set(partition_values).alias("partitions"))
    )
    return sorted(map(tuple, observation.get["partitions"]))


def in_buckets(buckets: Collection[int | None]) -> Column:
    """Build a predicate matching the given buckets, expressed as ranges for Parquet pushdown."""
    conditions = ["bucket IS NULL" if None in buckets else "false"]
    indexed_buckets = enumerate(
        sorted(bucket for bucket in buckets if bucket is not None)
    )
    for _, run in itertools.groupby(
        indexed_buckets, key=lambda pair: pair[1] - pair[0]
    ):
        consecutive = [bucket for _, bucket in run]
        conditions.append(
            f"(bucket >= {consecutive[0]}L AND bucket <= {consecutive[-1]}L)"
        )
    return expr(" OR ".join(conditions))


def get_date_partitions(dates: Iterable[int]) -> list[Partition]:
    """Return the sorted, distinct partitions for the given date numbers."""
    return [(str(date),) for date in sorted(set(dates))]


def filter_new_requests(
    requests: DataFrame, table: PartitionedTable, batch_id: int
) -> DataFrame:
    """Drop requests that an earlier batch wrote to a table partitioned by site, day and batch.

    Duplicates of a request share its timestamp, so only the requests' own buckets are scanned.
    """
    if batch_id == 0:
        return requests
    requests, bucket_keys = checkpoint_measuring(
        requests, collect_set(struct(*SCOPE_COLUMNS, "bucket"))
    )
    existing_df = table.read((key.site, key.day) for key in bucket_keys).filter(
        (col("batch") < batch_id) & in_buckets({key.bucket for key in bucket_keys})
    )
    return find_new_rows(requests, existing_df, [*SCOPE_COLUMNS, "request_id"])
