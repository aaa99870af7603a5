"""Tests for toxicity scoring: index search against brute force, and held-out accuracy."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from portcullis.llm import queries, toxicity
from portcullis.llm.block_max import BlockMaxIndex, SparseRows
from portcullis.llm.training import calibrate
from portcullis.sources.frames import literal_frame
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, short enough to be unaffected by stemming.
INSULTS = ["zug", "qix", "vuk", "jyp", "kaz"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


def generate_toxic_text(rng, n_words: int = 80) -> str:
    return " ".join(
        [generate_text(rng, n_words), *rng.choices(INSULTS, k=4 + n_words // 50)]
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_top_k_matches_brute_force_with_tied_scores(k):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix), 30, block_rows=8)
    for query in matrix[:80]:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        top_rows, top_scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            top_rows.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = BlockMaxIndex(
        to_sparse_rows(np.linspace(0.1, 1, 8000)[:, None]), 1, block_rows=8
    )
    with mock.patch.object(index, "_score", side_effect=index._score) as score_spy:
        top_rows, _ = index.nearest(np.array([0]), np.array([1.0]), 3)
    assert top_rows.tolist() == [7999, 7998, 7997]
    assert sum(len(call.args[0]) for call in score_spy.call_args_list) < 10


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(3)
    raw_scores = rng.random((20_000, 1))
    true_probabilities = 1 / (1 + np.exp(3 - 5 * raw_scores[:, 0]))
    model = calibrate(
        raw_scores, rng.random(len(true_probabilities)) < true_probabilities
    )
    assert np.abs(model.probabilities(raw_scores) - true_probabilities).max() < 0.02


def test_evidence_lists_nearest_examples_by_exact_cosine_similarity(spark, chance):
    texts = [
        generate_toxic_text(chance) if doc_id < 40 else generate_text(chance, 80)
        for doc_id in range(200)
    ]
    labels = [(doc_id, None, int(doc_id < 40)) for doc_id in range(200)]
    labels += [(0, None, 1), (1, None, None), (None, None, 1), (999, None, 1)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(chance, 60_000) + " zug"])
    ]
    rows += [(None, generate_toxic_text(chance))] * 2 + [
        (500, generate_toxic_text(chance, 1000), None, None)
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "evidence", "fold", "min_hash"
    )
    model = toxicity.fit_toxicity(
        input_df, literal_frame(spark, labels, LABELS_SCHEMA), max_terms=5
    )
    assert (
        len(toxicity.term_frequencies(pa.array([" ".join(INSULTS)]), model.terms).terms)
        == 5
    )

    document_frequencies = Counter(
        word for _, text, *_ in rows for word in set((text or "").split())
    )

    def compute_tfidf(text):
        counts = Counter(text.split())
        idfs = (
            1 + math.log((1 + len(rows)) / (1 + document_frequencies[word]))
            for word in INSULTS
        )
        weights = [
            counts[word] and (1 + math.log(counts[word])) * idf
            for word, idf in zip(INSULTS, idfs)
        ]
        return np.array(weights) / np.linalg.norm(weights)

    is_toxic = "doc_id < 40 OR doc_id = 500 OR doc_id IS NULL"
    example_vectors = np.array([compute_tfidf(text) for text in texts[:40]])
    for row in toxicity.score_toxicity(input_df.filter(is_toxic), model).collect():
        similarities = example_vectors @ compute_tfidf(row.text)
        assert [neighbor.similarity for neighbor in row.evidence] == pytest.approx(
            np.sort(similarities)[:-4:-1]
        )
        assert all(
            neighbor.similarity == pytest.approx(similarities[neighbor.doc_id])
            for neighbor in row.evidence
        )
    assert count_row_occurrences(
        toxicity.drop_toxic(input_df, model)
    ) == count_row_occurrences(input_df.filter(f"NOT ({is_toxic})"))


def test_scores_are_zero_without_toxic_training_examples(spark, chance):
    input_df = make_documents_df(spark, [generate_toxic_text(chance), None])
    model = toxicity.fit_toxicity(
        input_df, literal_frame(spark, [(0, 1, 0), (1, 1, 0)], LABELS_SCHEMA)
    )
    scores_df = toxicity.score_toxicity(input_df, model).select("score", "evidence")
    assert scores_df.collect() == [(0, [])] * 2


def test_job_is_accurate_on_held_out_labels(spark, shop_dir):
    labels_df = queries.read_table(spark, shop_dir, "labels")
    scores_df = queries.nearest_example_toxicity(spark, shop_dir).filter("held_out")
    confusion_matrix = count_row_occurrences(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )
    assert (
        confusion_matrix[1, 1] + confusion_matrix[0, 0]
        >= 0.95 * confusion_matrix.total()
    )
