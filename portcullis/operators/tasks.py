"""Spark configuration helpers that bound task size regardless of input size."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.portcullis.taskBytes"
_DEFAULT_TASK_BYTES = 16 * 2**20

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit.

    The overrides are visible to other threads using the session, so results must not depend on them.
    """
    original = {name: spark.conf.get(name, None) for name in settings}
    changed = [name for name in settings if original[name] != str(settings[name])]
    try:
        for name in changed:
            spark.conf.set(name, str(settings[name]))
        yield
    finally:
        for name in changed:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap task size within the context, so that the task count scales with the input.

    Spark sizes tasks by compressed bytes, but log data takes about 20 times as much memory in a sort
    or hash table. Each task reads at most ``spark.portcullis.taskBytes``, and shuffles start with at
    least as many partitions as ``rows``, which should be a scan or a checkpoint.
    """
    conf = rows.sparkSession.conf
    max_bytes = _parse_byte_size(conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    size_conf = {
        name: max_bytes
        for name in _SIZE_SETTINGS
        if _parse_byte_size(conf.get(name)) > max_bytes
    }
    with overridden(rows.sparkSession, size_conf):
        configured = int(
            conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(_PARTITIONS_SETTING)
        )
        required = rows.rdd.getNumPartitions()
        partition_conf = (
            {_INITIAL_PARTITIONS_SETTING: required} if required > configured else {}
        )
        with overridden(rows.sparkSession, partition_conf):
            yield


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as 64m, 64MB or 1024, into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )
