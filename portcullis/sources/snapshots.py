"""Versioned snapshots of full-refresh outputs, such as a profile table, a list or a model."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from portcullis.sources.folders import Folder

_PUBLISHED_MARKER = "_PUBLISHED"
_METADATA_FILE = "_NOTES"


class SnapshotStore:
    """A store for numbered snapshot versions under one root directory.

    Each version is written to a new subdirectory and becomes visible only once marked as published,
    so an interrupted write leaves the previous version readable. Old versions are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def is_empty(self) -> bool:
        """Return ``True`` if no version has been published."""
        return not self._published()

    def latest_path(self) -> str:
        """Return the directory of the latest published version."""
        return self._folder.path(self._latest())

    def notes(self) -> list[str]:
        """Return the latest version's metadata notes, or an empty list if nothing is published."""
        if self.is_empty():
            return []
        return self._folder.read_text(f"{self._latest()}/{_METADATA_FILE}").splitlines()

    def add_note(self, note: str) -> None:
        """Append a metadata note to the latest version after it has been published."""
        self._folder.write_text(
            f"{self._latest()}/{_METADATA_FILE}", "\n".join([*self.notes(), note])
        )

    def read(self) -> DataFrame:
        """Read the latest published version as a Parquet table."""
        return self._spark.read.parquet(self.latest_path())

    def publish(
        self, write_fn: Callable[[str], None], notes: Iterable[str] = ()
    ) -> str:
        """Call ``write_fn`` with the next version's directory, publish it and return its path."""
        existing_versions = [
            int(name[1:]) for name in self._folder.glob("v" + "[0-9]" * 8)
        ]
        version = f"v{max(existing_versions, default=0) + 1:08d}"
        write_fn(self._folder.path(version))
        self._folder.write_text(f"{version}/{_METADATA_FILE}", "\n".join(notes))
        self._folder.write_text(f"{version}/{_PUBLISHED_MARKER}")
        return self._folder.path(version)

    def store(self, df: DataFrame, notes: Iterable[str] = ()) -> DataFrame:
        """Publish the DataFrame as the next version of a Parquet table and read it back."""
        return self._spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet, notes)
        )

    def _published(self) -> list[str]:
        return [
            path.partition("/")[0]
            for path in self._folder.glob(f"v*/{_PUBLISHED_MARKER}")
        ]

    def _latest(self) -> str:
        versions = self._published()
        if not versions:
            raise FileNotFoundError(f"no version is published in {self._folder.root}")
        return versions[-1]
