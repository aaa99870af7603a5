"""Tests for set similarity with many sets sharing one item pool, and at the filter boundaries."""

import itertools
import random
from unittest import mock

import pytest

from portcullis.operators import similarity
from portcullis.sources.frames import literal_frame
from tests.comparing import to_sorted_rows


def collect_similar_pairs(
    spark, sets: dict[str, set], min_similarity: float
) -> set[tuple]:
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    items_df = literal_frame(spark, rows, "owner string, item string")
    pairs = to_sorted_rows(similarity.similar_sets(items_df, 1, min_similarity))
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def brute_force_pairs(sets: dict[str, set], min_similarity: float) -> set[tuple]:
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    return {pair for pair in scored_pairs if pair[3] >= min_similarity}


def test_low_overlap_pairs_are_pruned_before_verification(spark):
    rng = random.Random(1)
    sets = {f"walk {n:03}": set(range(5 * n, 5 * n + 60)) for n in range(100)}
    sets |= {f"picks {n:03}": set(rng.sample(range(560), 60)) for n in range(200)}
    verify = similarity._with_shared_items
    with mock.patch.object(
        similarity, "_with_shared_items", side_effect=verify
    ) as verify_spy:
        actual_pairs = collect_similar_pairs(spark, sets, 0.8)
    assert actual_pairs == brute_force_pairs(sets, 0.8)
    assert verify_spy.call_args.args[0].count() <= 2 * len(actual_pairs)


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_similar_sets_matches_brute_force_across_set_sizes(spark, min_similarity):
    rng = random.Random(2)
    sets = {f"nested {n:03}": set(range(n)) for n in range(1, 110)}
    for size, sample_index in itertools.product(range(2, 100, 3), range(8)):
        pool = range(10 * size, 11 * size + size // 8 + 1)
        sets[f"drawn {size:03}.{sample_index}"] = set(
            rng.sample(pool, size - sample_index % 2)
        )
    with mock.patch.object(similarity, "_ITEMS_PER_CHUNK", 8):
        assert collect_similar_pairs(spark, sets, min_similarity) == brute_force_pairs(
            sets, min_similarity
        )
