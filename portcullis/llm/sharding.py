"""Bin-pack indivisible document groups into shards using best-fit decreasing (Johnson, 1973).

Groups are assigned largest first, each to the shard with the least free space that still fits it.
The algorithm is sequential but depends only on sizes, so it runs on the histogram of group sizes,
which has at most sqrt(2 * total bytes) entries. It produces assignments such as "the next 900
groups go to shard 7", which Spark joins to the ranked groups. The result is identical to assigning
groups one at a time, without collecting groups or documents into a single process.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from portcullis.llm.search_tree import SearchTree
from portcullis.operators.lineage import materialize
from portcullis.operators.sequences import Sequences
from portcullis.sources.frames import literal_frame

# (group size, group count) pairs, sorted by size descending.
Histogram = Sequence[tuple[int, int]]

_INITIAL_SLACK = 1e-4
_RANKS_PER_ROW = 10_000


class ShardAssignment(NamedTuple):
    """Maps group ranks ``first`` to ``last`` (inclusive) to a shard. Rank 1 is the largest."""

    first: int
    last: int
    shard: int


def document_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def shard_documents(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Pass either ``capacity`` in bytes, to use as few shards of that size as the heuristic allows, or
    ``n_shards``, to balance the bytes across at most that many shards. Documents with the same
    ``group_by`` value get adjacent slots in one shard; null is treated as the empty string. A group
    that exceeds the capacity is not split and gets its own shard. Equal-sized groups are ordered
    by hash, and ties between equally full shards go to the lower shard id.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_hash = unhex(sha2(coalesce(col(group_by).cast("string"), lit("")), 256))
    member_key = struct(substring(group_hash, 1, 16).alias("group"), "doc_id")
    keyed_docs = documents.select(
        member_key.alias("member"),
        document_size().alias("size"),
        struct(*(documents[f"`{name}`"] for name in _payload_columns(documents))).alias(
            "row"
        ),
    )
    members = materialize(
        keyed_docs.groupBy("member").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("size")
        )
    )
    groups = materialize(
        members.groupBy("member.group").agg(F.sum("size").alias("size"))
    )

    sizes = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    histogram = list(
        zip(sizes["size"].to_pylist(), sizes["count"].to_pylist(), strict=True)
    )
    assignments = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_shards(histogram, n_shards)
    )

    # Both sides are reshuffled here, so adaptive query execution can split a skewed group.
    assigned = members.withColumn("group", col("member.group")).join(
        _assign_shards(groups, assignments), "group"
    )
    row_counts = assigned.select("shard", "member", col("n_rows").alias("end"))
    end_offsets = Sequences(row_counts, ["shard"], ["member"]).accumulate(end=F.sum)
    row_num = row_number().over(Window.partitionBy("member").orderBy("member"))
    return keyed_docs.join(end_offsets, "member").select(
        "row.*", "shard", (col("end") - row_num).alias("slot")
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write ``shard_documents`` output to a new directory, partitioned by shard, in slot order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardAssignment]:
    """Assign all groups to shards, opening a new shard only when no open shard has space."""
    open_shards = SearchTree()
    assignments: list[ShardAssignment] = []
    n_shards = n_assigned = 0
    for size, n_remaining in histogram:
        while n_remaining:
            free_bytes, shard = open_shards.take_at_least((size,)) or (
                capacity,
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            # Assign in bulk: this shard stays the best fit until no more groups of this size fit.
            n_groups = min(n_remaining, max(1, free_bytes // size))
            first_rank = (
                assignments.pop().first
                if assignments and assignments[-1].shard == shard
                else n_assigned + 1
            )
            n_assigned += n_groups
            n_remaining -= n_groups
            assignments.append(ShardAssignment(first_rank, n_assigned, shard))
            if free_bytes > n_groups * size:
                open_shards.add((free_bytes - n_groups * size, shard))
    return assignments


def pack_into_shards(histogram: Histogram, n_shards: int) -> list[ShardAssignment]:
    """Pack to an even target size plus slack, doubling the slack until ``n_shards`` suffice."""
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = n_shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count
    target_size = max(1.0, remaining_bytes / max(1, remaining_shards))
    slack = _INITIAL_SLACK
    while True:
        assignments = best_fit_decreasing(
            histogram, math.ceil(target_size * (1 + slack))
        )
        if all(assignment.shard < n_shards for assignment in assignments):
            return assignments
        slack *= 2


def _payload_columns(documents: DataFrame) -> list[str]:
    return documents.drop("shard", "slot").columns


def _assign_shards(groups: DataFrame, assignments: list[ShardAssignment]) -> DataFrame:
    """Rank groups by descending size and return each ``group`` with its assigned ``shard``."""
    rank_input = groups.select(
        "group", (-col("size")).alias("order"), lit(1).alias("rank")
    )
    ranked = Sequences(rank_input, [], ["order", "group"]).accumulate(rank=F.sum)
    last_rank = least(col("first") + _RANKS_PER_ROW - 1, "last")
    rank_to_shard = (
        literal_frame(
            groups.sparkSession, assignments, "first long, last long, shard int"
        )
        .withColumn("first", explode(sequence("first", "last", lit(_RANKS_PER_ROW))))
        .repartition(groups.sparkSession.sparkContext.defaultParallelism)
        .select("shard", explode(sequence("first", last_rank)).alias("rank"))
    )
    return ranked.join(rank_to_shard.hint("merge"), "rank").select("group", "shard")
