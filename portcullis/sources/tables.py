"""Partitioned Parquet tables that jobs write and read back, compatible with any Spark reader."""

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from portcullis.operators.tasks import overridden
from portcullis.sources.folders import Folder, map_concurrently
from portcullis.sources.frames import literal_frame
from portcullis.sources.scopes import SCOPE_COLUMNS, Scope, parse_day

SUCCESS_MARKER = "_SUCCESS"

# By default, a task sorts all its rows by partition before writing. With one open writer per
# partition, it buffers only compressed row groups and falls back to sorting above this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}
_ROW_GROUP_BYTES = 16 * 2**20

Partition = tuple[str, ...]


class PartitionedTable:
    """A Hive-style partitioned table. Each partition is identified by a tuple of string values."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.partition_by = list(partition_by)
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema

    def partitions(
        self, file_glob: str | None = None, below: Partition = ()
    ) -> list[Partition]:
        """List partitions with the prefix ``below``, optionally requiring a ``file_glob`` match."""
        levels = self.folder_of(below).split("/") if below else []
        levels += [f"{column}=*" for column in self.partition_by[len(below) :]]
        paths = self.folder.glob(
            "/".join([*levels, file_glob] if file_glob else levels)
        )
        return [
            tuple(
                unquote(level.partition("=")[2])
                for level in path.split("/")[: len(levels)]
            )
            for path in paths
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others.

        A partition prefix selects all partitions under it.
        """
        subdirs = {""} if partitions is None else set(map(self.folder_of, partitions))
        paths = [
            self.folder.path(name)
            for name in sorted(subdirs)
            if self.folder.exists(name)
        ]
        if not paths:
            return literal_frame(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", self.folder.root
        )
        return reader.parquet(*paths).select(*self.columns)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files and split large partitions."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self._write(df, "append")

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Any partition listed in ``partitions`` that has no rows in ``df`` is truncated.
        """
        previous_files = {
            partition: self.files_of(partition) for partition in partitions
        }
        self._write(df, "overwrite")
        for key, files in previous_files.items():
            if files and files == self.files_of(key):
                empty_df = self.read([]).drop(*self.partition_by[: len(key)])
                empty_df.write.mode("overwrite").parquet(
                    self.folder.path(self.folder_of(key))
                )

    def folder_of(self, partition: Partition) -> str:
        """Return the partition directory, relative to the table root."""
        levels = zip(self.partition_by, partition)
        return "/".join(f"{column}={quote(value, safe='')}" for column, value in levels)

    def files_of(self, partition: Partition) -> list[str]:
        """List the partition's data files. Spark never reuses a file name."""
        return self.folder.glob(f"{self.folder_of(partition)}/*.parquet")

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.block.size": str(_ROW_GROUP_BYTES),
            # Hadoop commits all completed tasks under this attempt ID. With the default ID, an
            # append would also commit task output left by an earlier job that was killed.
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31),
        }
        writer = df.select(*self.columns).write.options(**options)
        with overridden(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            writer.parquet(
                self.folder.root, mode, self.partition_by, compression="snappy"
            )


class DailyTable(PartitionedTable):
    """A table partitioned by site and day, with a success marker in each completed partition."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        super().__init__(spark, root, schema, SCOPE_COLUMNS)

    def finished(self) -> set[Scope]:
        """Return the scopes that have a success marker."""
        return self._days(SUCCESS_MARKER)

    def unfinished(self) -> set[Scope]:
        """Return the scopes left without a success marker by an interrupted write."""
        return self._days() - self.finished()

    def with_files(self) -> set[Scope]:
        """Return the scopes that have at least one data file."""
        return self._days("*.parquet")

    def mark_finished(self, scopes: Iterable[Scope]) -> None:
        """Mark the scopes as complete, whether or not they have rows."""
        unmarked = set(scopes) - self.finished()
        markers = [
            f"{self.folder_of(scope.key)}/{SUCCESS_MARKER}" for scope in unmarked
        ]
        map_concurrently(self.folder.write_text, markers)

    def rebuild(self, df: DataFrame, scopes: Sequence[Scope]) -> None:
        """Overwrite the given scopes with ``df`` and mark them as complete."""
        self.replace(df, [scope.key for scope in scopes])
        self.mark_finished(scopes)

    def revisions(self) -> dict[Scope, str]:
        """Map each scope with files to a hash of their names, which changes when its data does."""
        scopes = sorted(self.with_files())
        listings = map_concurrently(self.files_of, [scope.key for scope in scopes])
        digests = (
            hashlib.sha256("\n".join(files).encode()).hexdigest() for files in listings
        )
        return dict(zip(scopes, digests))

    def _days(self, file_glob: str | None = None) -> set[Scope]:
        return {Scope(site, parse_day(day)) for site, day in self.partitions(file_glob)}
