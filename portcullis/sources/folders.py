"""Listing, marker and rename operations on any Hadoop file system. No row data is handled here."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

Item = TypeVar("Item")
Answer = TypeVar("Answer")

_CONCURRENT_CALLS = 16


def map_concurrently(
    func: Callable[[Item], Answer], items: Iterable[Item]
) -> list[Answer]:
    """Run I/O-bound file system calls in a thread pool, propagating the first exception."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.root).getFileSystem(self._configuration)

    def path(self, rel_path: str) -> str:
        """Return the full path for a path relative to the root."""
        return f"{self.root}/{rel_path}"

    def uri_path(self) -> str:
        """Return the root's absolute path within its file system, without scheme or host."""
        return (
            self._files.makeQualified(self._resolve("")).toUri().getPath().rstrip("/")
        )

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists. Checks the root by default."""
        return self._files.exists(self._resolve(rel_path))

    def is_file(self) -> bool:
        """Return whether the root is a single file rather than a directory."""
        return self._files.isFile(self._resolve(""))

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._resolve(rel_path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.root)
        matches = (
            self._files.globStatus(self._new_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, rel_path: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        stream = self._files.create(self._resolve(rel_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staged_path: str, final_path: str) -> None:
        """Rename a fully written file to its final path, overwriting any existing file."""
        source = self._resolve(staged_path)
        target = self._resolve(final_path)
        if self._files.exists(target):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._configuration
            )
            context.rename(source, target, options)
            return
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(
                f"could not rename {self.path(staged_path)} to {self.path(final_path)}"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory, yield its relative path and delete it on exit."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._resolve(staging_dir))
        try:
            yield staging_dir
        finally:
            self._files.delete(self._resolve(staging_dir), True)

    def _resolve(self, rel_path: str):
        return self._new_path(self.path(rel_path))
