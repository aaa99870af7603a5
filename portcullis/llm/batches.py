"""Helpers for vectorized text processing in size-bounded batches within Spark tasks."""

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Slices of this size keep the working arrays in the CPU cache.
SLICE_BYTES = 2**18

# Per-row overhead added to the text size, which also caps the number of rows per slice.
_ROW_BYTES = 1024
_MAX_RETAINED_BYTES = 16 * 2**20

# Spark defaults to batches of up to 64 MB, and the JVM and Python each hold several copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

ArrayStream = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size for Python workers, unless the session already sets a limit.

    Also add the library to the workers' PYTHONPATH so it can run from a source checkout.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def release_memory() -> None:
    """Release freed memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``. Oversized items are yielded alone."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``max_bytes`` each, without splitting any text."""
    # Allocating and freeing a large block makes the C allocator reuse the working arrays' memory
    # across slices instead of requesting new pages from the OS each time.
    np.empty(_MAX_RETAINED_BYTES, np.uint8)
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(sizes.astype(np.int64) + _ROW_BYTES, max_bytes)


def apply_stream_udf(
    transform: ArrayStream, result_type: str, column: Column | str
) -> Column:
    """Apply ``transform`` to a column as an iterator Arrow UDF over each task's batches."""
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(batches)
        release_memory()

    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``compute`` to slices of the ``text`` column, producing one value per row."""
    return apply_stream_udf(
        partial(map_slices, compute), result_type, col("text").cast("string")
    )


def with_fields(
    documents: DataFrame,
    compute: Callable[[pa.Array], pa.Array],
    fields: dict[str, str],
) -> DataFrame:
    """Add the struct fields returned by ``compute`` as columns. ``fields`` maps names to types."""
    result = map_text_batches(
        compute, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    return with_struct_fields(documents, result, list(fields))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once without a temporary column name."""
    struct_df = df.withColumn(field_names[0], struct_col)
    return struct_df.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def map_slices(
    compute: Callable[[pa.Array], pa.Array],
    batches: Iterator[pa.Array],
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.Array]:
    """Split each batch of texts into size-bounded slices and apply ``compute`` to each slice."""
    for texts in batches:
        for row_slice in text_slices(texts, max_bytes):
            yield compute(texts[row_slice])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)
