"""Algorithms on bipartite membership graphs, stored as distinct (``member``, ``hub``) pairs.

Members that share a hub are connected, but those edges are never materialized, because a hub with n
members would produce O(n^2) of them. Values are propagated between members and hubs by aggregation,
so each step is linear in the number of memberships.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from portcullis.operators.lineage import (
    checkpoint,
    checkpoint_measuring,
    materialize_with_metric,
)
from portcullis.operators.lookups import Lookup

# Past this limit, older BFS levels are compacted into one checkpoint to keep the query plan small.
_MAX_UNION_BRANCHES = 12


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` that has at least one neighbour with its connected ``component``.

    Each member first gets an edge to the minimum member of each of its hubs. Randomised contraction
    (Bögeholz, Brand and Todor, 2020) then repeatedly merges every member into the vertex with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    hub_representatives = Lookup(
        memberships.groupBy("hub").agg(F.min("member").alias("other")), ["hub"]
    )
    edges = hub_representatives.join(memberships)
    merges = []
    for seed in itertools.count():
        endpoints = (least("member", "other"), greatest("member", "other"))
        edges, num_edges = materialize_with_metric(
            edges.filter("member != other")
            .select(*endpoints)
            .toDF("member", "other")
            .distinct(),
            count("*"),
        )
        if not num_edges:
            return (
                _resolve_merges(merges) if merges else edges.toDF("member", "component")
            )
        priorities = (
            expr(f"(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS owner)")
            for endpoint in edges.columns
        )
        merge = Lookup(
            edges.withColumn("lowest", least(*priorities))
            .select(explode(array(*edges.columns)).alias("member"), "lowest")
            .groupBy("member")
            .agg(F.min("lowest")["owner"].alias("component")),
            ["member"],
        )
        merges.append(merge)
        for _ in endpoints:
            edges = (
                merge.join(edges).select("other", "component").toDF("member", "other")
            )


def _resolve_merges(merges: Sequence[Lookup]) -> DataFrame:
    """Map the first merge's members to their final components, precomposing large later merges."""
    first, *remaining = merges
    if len(remaining) > 1 and not remaining[0].is_small():
        remaining = [Lookup(_resolve_merges(remaining), ["member"])]
    assignments = first.rows.toDF("origin", "member")
    for merge in remaining:
        representative = coalesce("component", "member").alias("member")
        assignments = merge.join(assignments, "left").select("origin", representative)
    return assignments.toDF("member", "component")


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search until the frontier is empty, breaking ties by minimum
    source. Single-member hubs are dropped first. Visited members' memberships are pruned whenever
    they make up half of the table, so a hop never scans more than twice the unprocessed rows.
    """
    shared_hubs = Lookup(
        memberships.groupBy("hub").count().filter(col("count") > 1), ["hub"]
    )
    memberships, num_memberships = checkpoint_measuring(
        shared_hubs.matching(memberships), count("*")
    )
    frontier = Lookup(
        sources.select("member", col("member").alias("source")), ["member"]
    )
    levels, num_processed = [], 0
    for hops in itertools.count():
        levels.append(frontier.rows.withColumn("hops", lit(hops).cast("long")))
        if frontier.is_empty():
            return reduce(DataFrame.unionByName, levels)
        if len(levels) > _MAX_UNION_BRANCHES:
            levels[:-2] = [
                checkpoint(reduce(DataFrame.unionByName, levels[:-2]).hint("rebalance"))
            ]
        frontier_by_hub = frontier.join(memberships).groupBy("hub")
        hub_sources = frontier_by_hub.agg(
            F.min("source").alias("source"), count("*").alias("used")
        )
        hubs = Lookup(hub_sources, ["hub"], weight=col("used"))
        # The graph is undirected, so any visited neighbour must be in the last two levels.
        frontier = Lookup(
            _unvisited_members(hubs.join(memberships), _union_members(levels[-2:])),
            ["member"],
        )
        num_processed += hubs.total
        if 2 * num_processed >= num_memberships and not frontier.is_empty():
            unprocessed = Lookup(_union_members(levels), ["member"]).missing(
                memberships
            )
            memberships, num_memberships = checkpoint_measuring(unprocessed, count("*"))
            num_processed = 0


def _union_members(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).select("member")


def _unvisited_members(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return each unvisited member with its minimum candidate source."""
    return (
        candidates.select("member", "source")
        .unionByName(visited, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            F.min("source").alias("source"),
            every(col("source").isNotNull()).alias("new"),
        )
        .filter("new")
        .drop("new")
    )


def propagate_values(memberships: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return each ``hub`` with its number of ``members`` and the ``value`` propagated from seeds.

    Members whose ``seed`` column is true are fixed at 1, and the others start at 0. Each step sets
    every hub to the mean of its members, then every non-seed member to ``damping`` times the mean
    of its hubs.
    """
    memberships = checkpoint(memberships)

    def compute_hub_means(member_values: DataFrame) -> DataFrame:
        value = when(col("seed"), 1.0).otherwise(coalesce("value", lit(0.0)))
        return member_values.groupBy("hub").agg(
            count("*").alias("members"), avg(value).alias("value")
        )

    hubs = compute_hub_means(memberships.withColumn("value", lit(0.0)))
    for _ in range(steps - 1):
        members = (
            Lookup(hubs.drop("members"), ["hub"])
            .join(memberships.filter(~col("seed")))
            .groupBy("member")
            .agg((damping * avg("value")).alias("value"))
            .filter(col("value") > 0)
        )
        hubs = compute_hub_means(Lookup(members, ["member"]).join(memberships, "left"))
    return hubs
