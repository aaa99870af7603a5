"""Operators on time spans defined by the ``start_unixtime`` and ``end_unixtime`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    lit,
    try_subtract,
    when,
)

from portcullis.operators.lineage import checkpoint_measuring
from portcullis.operators.lookups import Lookup
from portcullis.operators.sequences import Sequences


def span_bounds(
    start_col: str = "start_unixtime", end_col: str = "end_unixtime"
) -> tuple[Column, Column]:
    """Return aggregate expressions for a group's earliest start and latest end."""
    return F.min(start_col).alias("start_unixtime"), F.max(end_col).alias(
        "end_unixtime"
    )


def with_episode_start(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Sessionize spans by key, adding an ``episode_start`` that resets after gaps over ``gap_ms``.

    Callers first aggregate their rows into spans within time buckets no wider than the gap. This is
    lossless, since such a bucket cannot contain an episode boundary, and it bounds the window size
    by the time range regardless of how many rows a key has.
    """
    window = Window.partitionBy(*keys).orderBy("start_unixtime")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    idle_ms = try_subtract(
        "start_unixtime", F.max("end_unixtime").over(preceding_window)
    )
    episode_start = when(idle_ms.isNull() | (idle_ms > gap_ms), col("start_unixtime"))
    return spans.withColumn("episode_start", episode_start).withColumn(
        "episode_start", F.max("episode_start").over(window)
    )


def min_active_value_history(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Flatten overlapping half-open spans into a change history suitable for an as-of join.

    Returns one row per key and ``unixtime`` at which a span starts or ends, with the minimum of
    each of ``value_cols`` over the spans active from that time, or null if none are active.

    Joining every change to every span would be quadratic in the spans per key. Instead, changes are
    numbered and joined to spans on aligned blocks of size 1, 2, 4, ...: a span is covered by at
    most two blocks of each size, and a change falls in exactly one block of each size.
    """
    spans = spans.filter(col("start_unixtime") < col("end_unixtime"))
    boundaries = spans.select(
        *keys, explode(array("start_unixtime", "end_unixtime")).alias("unixtime")
    ).distinct()
    changes, max_changes = checkpoint_measuring(
        Sequences(boundaries.withColumn("number", lit(1)), keys, ["unixtime"])
        .accumulate(number=F.sum)
        .select(*keys, "unixtime", "number"),
        F.max("number"),
    )
    for side in ("start", "end"):
        boundary_numbers = changes.toDF(*keys, f"{side}_unixtime", f"{side}_number")
        spans = Lookup(boundary_numbers, [*keys, f"{side}_unixtime"]).join(spans)

    block_sizes = explode(
        lit([2**level for level in range((max_changes or 1).bit_length())])
    )
    first_block = ceil(col("start_number") / col("size"))
    last_block = floor(col("end_number") / col("size")) - 1
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    blocks = (
        spans.withColumn("size", block_sizes)
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(*keys, "size", "block")
        .agg(*min_exprs)
    )
    probes = changes.withColumn("size", block_sizes).withColumn(
        "block", floor(col("number") / col("size"))
    )
    joined = Lookup(blocks, [*keys, "size", "block"]).join(probes, "left")
    return joined.groupBy(*keys, "unixtime").agg(*min_exprs)
