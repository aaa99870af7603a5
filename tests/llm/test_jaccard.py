"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import re
from collections import Counter
from fractions import Fraction

import pytest

from portcullis.llm import queries, statements
from portcullis.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_results_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts: list, n: int, threshold: str) -> Counter:
    ngram_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - n + 1, min(len(words), 1)))
        ngram_sets.append({tuple(words[start : start + n]) for start in starts})
    component_ids, degrees = list(range(len(ngram_sets))), Counter()
    for a, b in itertools.combinations(range(len(ngram_sets)), 2):
        if ngram_sets[a] and len(ngram_sets[a] & ngram_sets[b]) >= Fraction(
            threshold
        ) * len(ngram_sets[a] | ngram_sets[b]):
            degrees.update([a, b])
            min_label, max_label = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return Counter(
        (i, len(ngram_sets[i]), component_ids[i], degrees[i], 1)
        for i in range(len(ngram_sets))
    )


def make_edge_case_corpus(rng) -> list:
    """Build a corpus with exact and near duplicates, transitive matches, shared passages and threshold ties."""
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_text(rng, 200).split()
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 40,
        *(replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)),
        *(f"{passage} {generate_text(rng, length)}" for length in range(1, 40)),
        *(" ".join(unique_words[:length]) for length in (11, 12, 43, 44, 54)),
        *(
            long_text,
            replace_random_words(rng, long_text, 100),
            replace_random_words(rng, long_text, 2000),
            long_text.upper(),
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "fragments"), [(3, "0.9", 3), (5, "0.8", 1)]
)
def test_clusters_and_degrees_match_brute_force(spark, chance, n, threshold, fragments):
    texts = make_edge_case_corpus(chance)
    config = JaccardJoinConfig(n, float(threshold), fragments, block_documents=16)
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts)), config
    )
    assert count_row_occurrences(groups_df) == brute_force_clusters(texts, n, threshold)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, as_if_large, chance):
    first_text, second_text, third_text = (generate_text(chance, 200) for _ in range(3))
    rows = [
        *[
            (4, first_text),
            (3, replace_random_words(chance, first_text, 1)),
            (5, first_text),
            (5, first_text),
        ],
        *[
            (6, second_text),
            (6, second_text),
            (7, third_text),
            (7, "another text under the same id"),
        ],
        *[(None, first_text), (None, first_text), (8, None, None, None), (9, None)],
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_rows = count_row_occurrences(drop_near_duplicates(input_df))
    assert deduplicated_rows <= count_row_occurrences(input_df)
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        [3, 6, 7, None, None, 8, 9]
    )


def test_threshold_of_one_matches_only_identical_ngram_sets(spark):
    texts = ["a b c d", "A b  c d", "a b c e"]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), JaccardJoinConfig(2, 1.0)
    )
    assert count_row_occurrences(groups_df) == brute_force_clusters(texts, 2, "1")


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoinConfig(threshold=0)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(statements.NGRAM_JACCARD_GROUPS, small_dir)
    assert_results_equal(queries.ngram_jaccard_groups(spark, small_dir), expected)
