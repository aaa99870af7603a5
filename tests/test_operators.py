"""Tests for the generic operators against brute-force Python implementations."""

import itertools
import random
from collections import Counter, defaultdict
from statistics import mean
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id

from portcullis.operators import graphs, similarity
from portcullis.operators.intervals import min_active_value_history
from portcullis.operators.lineage import checkpoint_measuring, get_shared_folder
from portcullis.operators.lookups import Lookup, find_new_rows
from portcullis.operators.ranking import ascending, top_n_per_group
from portcullis.operators.sequences import SLICE, Sequences, as_of_join
from portcullis.operators.similarity import similar_sets
from portcullis.sources.frames import literal_frame
from tests.builders import configured


def count_row_occurrences(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_lookup_join_matches_dataframe_join(spark, either_size):
    keys = ["hot"] * 200 + [None] * 100 + ["missing"] * 50 + list("abcdef")
    facts_df = literal_frame(spark, [(key,) for key in keys], "key string")
    lookup_df = literal_frame(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, n int"
    )
    lookup = Lookup(lookup_df, ["key"])
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert count_row_occurrences(
            lookup.join(facts_df, how)
        ) == count_row_occurrences(facts_df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_when_measured_size_is_small(spark):
    lookup_df = spark.range(100).select("id", repeat(lit("x"), 1000).alias("text"))
    lookup = Lookup(lookup_df, ["id"])
    assert lookup.size_bytes > 100 * 1000
    assert "BroadcastHashJoin" in get_executed_plan(lookup.join(spark.range(10**12)))


def test_lookup_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="nested column 'items'"):
        Lookup(spark.range(1).withColumn("items", array("id")), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("split_by_spark", [False, True])
def test_large_lookup_distributes_skewed_key_across_partitions(
    spark, as_if_large, split_by_spark, how
):
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": str(split_by_spark).lower(),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    facts_df = spark.range(0, 3200, numPartitions=32).select(
        (col("id") % 1).alias("key")
    )
    lookup = Lookup(
        spark.range(50).groupBy((col("id") % 5).alias("key")).count(), ["key"]
    )
    with configured(spark, settings):
        joined_df = lookup.join(facts_df, how)
        partition_sizes = count_row_occurrences(
            joined_df.select(spark_partition_id())
        ).values()
        assert ("_salt" in get_executed_plan(joined_df)) != split_by_spark
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 3200 / 3


def test_find_new_rows_matches_anti_join(spark, either_size):
    incoming_df = literal_frame(spark, [(1,), (1,), (2,), (2,), (None,)], "key int")
    existing_df = literal_frame(spark, [(1,)] * 100 + [(3,), (None,)], "key int")
    assert count_row_occurrences(find_new_rows(incoming_df, existing_df, ["key"])) == {
        (2,): 2,
        (None,): 1,
    }


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_sorts_nulls_last(spark, limit):
    rows = [("big", n) for n in [None, *range(3000)]] + [("small", None), ("small", 1)]
    df = literal_frame(spark, rows, "g string, n int")
    expected = {*(("big", n) for n in range(limit)), ("small", None), ("small", 1)}
    assert (
        set(count_row_occurrences(top_n_per_group(df, ["g"], ascending(["n"]), limit)))
        == expected
    )


def test_sequences_continue_across_slices(spark, as_if_large, chance):
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (chance.choice(keys), time, chance.choice([1, 5, None])) for time in range(400)
    ]
    events_df = literal_frame(spark, rows, "key string, time int, n int")
    sequences = Sequences(events_df, ["key"], ["time"])

    history = defaultdict(list)
    expected_previous = {}
    expected_totals = {}
    for key, time, n in rows:
        expected_previous[time] = history[key][-1] if history[key] else None
        history[key].append((time, n))
        expected_totals[time] = sum(n or 0 for _, n in history[key]) or None

    lagged_rows = sequences.with_previous("n").collect()
    assert len(lagged_rows) == len(rows)
    assert {row.time: row.previous for row in lagged_rows} == expected_previous
    assert {
        row.time: row.n for row in sequences.accumulate(n=F.sum).collect()
    } == expected_totals
    assert (
        max(Counter(row[SLICE] for row in lagged_rows).values())
        < len(history["hot"]) / 2
    )


def test_as_of_join_picks_latest_change_and_breaks_ties_by_max_value(
    spark, either_size, chance
):
    probes = [
        (chance.choice(["a", "b", None]), chance.randrange(20), n) for n in range(200)
    ]
    changes = [
        (chance.choice(["a", None]), chance.randrange(3, 20), n) for n in range(30)
    ]
    joined_df = as_of_join(
        literal_frame(spark, probes, "key string, time int, id int"),
        literal_frame(spark, changes, "key string, time int, version int"),
        ["key"],
        "time",
        ["id"],
    )
    assert count_row_occurrences(joined_df) == Counter(
        (
            key,
            time,
            n,
            max((c[1:] for c in changes if c[0] == key and c[1] <= time), default=None),
        )
        for key, time, n in probes
    )


def test_min_active_value_history(spark, chance):
    lengths = [-1, 0, 1, 5, 70]
    intervals = [
        (
            chance.choice("aab"),
            start,
            start + chance.choice(lengths),
            chance.randrange(999),
        )
        for start in chance.choices(range(300), k=120)
    ]
    schema = "key string, start_unixtime bigint, end_unixtime bigint, n bigint"
    boundaries = {
        (key, time)
        for key, start, end, _ in intervals
        if start < end
        for time in (start, end)
    }
    assert count_row_occurrences(
        min_active_value_history(
            literal_frame(spark, intervals, schema), ["key"], ["n"]
        )
    ) == Counter(
        (
            key,
            time,
            min(
                (n for k, a, b, n in intervals if k == key and a <= time < b),
                default=None,
            ),
        )
        for key, time in boundaries
    )


def compute_hop_distances(source: str, edges) -> dict[str, int]:
    hops = {source: 0}
    for distance in itertools.count(1):
        hubs = {hub for member, hub in edges if member in hops}
        frontier = {member for member, hub in edges if hub in hubs} - set(hops)
        if not frontier:
            return hops
        hops.update(dict.fromkeys(frontier, distance))


def generate_memberships(
    rng: random.Random, chain_length: int
) -> list[tuple[str, str]]:
    """Generate (member, hub) edges for a chain, one high-degree hub and some random links."""
    chain_edges = {
        (f"c{n}", f"link{n + step}") for n in range(chain_length) for step in (0, 1)
    }
    star_edges = {(f"m{n}", "crowded") for n in range(60)}
    random_edges = {
        (f"m{rng.randrange(50, 150)}", f"h{rng.randrange(80)}") for _ in range(80)
    }
    return sorted(chain_edges | star_edges | random_edges)


def test_connected_components_of_a_long_chain(spark, chance):
    edges = generate_memberships(chance, chain_length=300)
    members_by_component = defaultdict(set)
    edges_df = literal_frame(spark, edges, "member string, hub string")
    for member, component in graphs.connected_components(edges_df).collect():
        members_by_component[component].add(member)

    unvisited = {member for member, _ in edges}
    expected = set()
    while unvisited:
        component = frozenset(compute_hop_distances(min(unvisited), edges))
        unvisited -= component
        expected |= {component} if len(component) > 1 else set()
    assert set(map(frozenset, members_by_component.values())) == expected


def test_nearest_sources(spark, chance):
    edges = generate_memberships(chance, chain_length=22)
    sources = ["c0", "c6", "m1", "m2", "unlinked"]
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in compute_hop_distances(source, edges).items():
            candidates_by_member[member].append((hops, source))
    checkpoint_sizes = []

    def checkpoint_and_record_size(df, measure):
        checkpointed_df, size = checkpoint_measuring(df, measure)
        checkpoint_sizes.append(size)
        return checkpointed_df, size

    with mock.patch.object(graphs, "checkpoint_measuring", checkpoint_and_record_size):
        result_df = graphs.nearest_sources(
            literal_frame(spark, edges, "member string, hub string"),
            literal_frame(spark, [(source,) for source in sources], "member string"),
        )
    assert len(checkpoint_sizes) > 1
    assert all(
        2 * later <= earlier for earlier, later in itertools.pairwise(checkpoint_sizes)
    )
    expected = Counter(
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    )
    assert (
        count_row_occurrences(result_df.select("member", "hops", "source")) == expected
    )


def test_propagate_values(spark, either_size, chance):
    edges = generate_memberships(chance, chain_length=6)
    seeds = {"c0", "m1"}
    member_values = {member: float(member in seeds) for member, _ in edges}
    for _ in range(3):
        hub_values = {
            hub: mean(member_values[m] for m, h in edges if h == hub)
            for _, hub in edges
        }
        for member in set(member_values) - seeds:
            member_values[member] = 0.85 * mean(
                hub_values[h] for m, h in edges if m == member
            )
    rows = [(member, hub, member in seeds) for member, hub in edges]
    edges_df = literal_frame(spark, rows, "member string, hub string, seed boolean")
    result_df = graphs.propagate_values(edges_df, steps=3, damping=0.85)
    assert {row.hub: row.value for row in result_df.collect()} == pytest.approx(
        hub_values
    )


def test_similar_sets(spark, either_size, chance):
    base_samples = [chance.sample(range(60), 20) for _ in range(6)]
    sizes = [4, 15, 18, 20]
    sets = {
        f"s{n:02}": set(chance.choice(base_samples)[: chance.choice(sizes)])
        for n in range(50)
    }
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items] * 2
    result_df = similar_sets(
        literal_frame(spark, rows, "owner string, item string"), 5, 0.8
    )
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            sorted(o for o in sets if len(sets[o]) >= 5), 2
        )
    )
    assert count_row_occurrences(result_df) == Counter(
        pair for pair in scored_pairs if pair[3] >= 0.8
    )


def test_similar_sets_prunes_pairs_sharing_only_frequent_items(spark):
    frequent_items = [f"popular {n}" for n in range(40)]
    sets = {
        f"s{n:03}": [*frequent_items, *(f"own {n}.{m}" for m in range(6))]
        for n in range(300)
    }
    # Shares 37 of s007's 46 items, just above the similarity threshold. Only one of them is rare.
    sets["subset"] = [*frequent_items[4:], "own 7.5"]
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    items_df = literal_frame(spark, rows, "owner string, item string")
    verify = similarity._with_shared_items
    with mock.patch.object(
        similarity, "_with_shared_items", side_effect=verify
    ) as verify_spy:
        result_df = similar_sets(items_df, 5, 0.8)
    assert count_row_occurrences(result_df) == {("s007", "subset", 37, 37 / 46): 1}
    assert verify_spy.call_args.args[0].count() < len(sets)


def test_pairs_of_identical_sets_are_distributed_across_partitions(spark):
    items_df = spark.range(3000 * 10).selectExpr(
        "string(id div 10) AS owner", "id % 10 AS item"
    )
    counts_df = similar_sets(items_df, 10, 0.8).groupBy(spark_partition_id()).count()
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4
