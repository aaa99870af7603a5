"""Tests for sharding against a sequential best-fit decreasing bin-packing reference."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portcullis.llm import queries, sharding
from portcullis.llm.search_tree import SearchTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SIZES_STRATEGY = st.lists(st.integers(1, 40), max_size=80)


def assign_shards_sequentially(sizes, capacity: int) -> list[int]:
    remaining_capacities, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(remaining_capacities)
            if remaining >= size
        ]
        shard = min(candidates)[1] if candidates else len(remaining_capacities)
        remaining_capacities += [capacity] * (shard == len(remaining_capacities))
        remaining_capacities[shard] -= size
        shards.append(shard)
    return shards


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def expand_shard_runs(runs) -> list[int]:
    return [run.shard for run in runs for _ in range(run.first, run.last + 1)]


@given(SIZES_STRATEGY, st.integers(1, 60))
@settings(deadline=None)
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    runs = sharding.best_fit_decreasing(build_size_histogram(sizes), capacity)
    assert expand_shard_runs(runs) == assign_shards_sequentially(sizes, capacity)


@given(SIZES_STRATEGY, st.integers(1, 8))
@settings(deadline=None)
def test_all_groups_fit_within_requested_shard_count(sizes, n_shards):
    shards = expand_shard_runs(
        sharding.pack_into_shards(build_size_histogram(sizes), n_shards)
    )
    assert len(shards) == len(sizes) and set(shards) <= set(range(n_shards))


def test_isolates_oversized_group_and_balances_remaining_shards():
    sizes = [10**6, *range(2000, 0, -1)]
    shard_sizes = Counter()
    for shard, size in zip(
        expand_shard_runs(sharding.pack_into_shards(build_size_histogram(sizes), 16)),
        sizes,
    ):
        shard_sizes[shard] += size
    assert shard_sizes.pop(0) == 10**6 and len(shard_sizes) == 15
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_search_tree_stays_balanced_and_pops_ceiling_key(chance):
    tree, keys = SearchTree(), list(range(2000))
    for key in keys:
        tree.add((key,))
    for lower_bound in chance.choices(range(2100), k=1900):
        expected = next(((key,) for key in keys if key >= lower_bound), None)
        assert tree.take_at_least((lower_bound,)) == expected
        if expected:
            keys.remove(*expected)
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


def test_sharding_preserves_documents_and_assigns_contiguous_slots(
    spark, as_if_large, chance, out_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(chance, chance.randint(1, 60)) for _ in range(150)),
    ]
    rows = [*enumerate([*texts, *texts[::7], *["hot"] * 100, "long " * 50_000])]
    rows += [(1, "same id"), (None, "no id"), (None, "no id"), (0, None, None, None)]
    input_df = with_conflicting_columns(make_documents_df(spark, rows), "shard", "slot")
    sharding.write_shards(sharding.shard_documents(input_df, capacity=3000), out_dir)
    output_df = spark.read.parquet(out_dir)
    assert count_row_occurrences(
        output_df.drop("shard", "slot")
    ) == count_row_occurrences(input_df.drop("shard", "slot"))

    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    for row in output_df.collect():
        text = row.text or ""
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
        group_sizes[text] += len(text.encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    expected = zip(
        sorted(group_sizes.values(), reverse=True),
        assign_shards_sequentially(group_sizes.values(), 3000),
    )
    assert Counter(
        (group_sizes[text], *shards_by_text[text]) for text in group_sizes
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert (
        sharding.shard_documents(make_documents_df(spark, []), n_shards=4).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        sharding.shard_documents(make_documents_df(spark, []), capacity=1, n_shards=1)


def test_job_produces_sixteen_balanced_shards(spark, shop_dir):
    documents_df = queries.read_table(spark, shop_dir, "documents")
    texts_by_id = dict(documents_df.select("doc_id", "text").collect())
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, shop_dir).collect():
        text_bytes = texts_by_id.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row.size
    assert not texts_by_id and sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
