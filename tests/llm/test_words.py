"""Tests for vectorized word and n-gram operations against a pure-Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from portcullis.llm import words
from portcullis.llm.batches import bounded_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00é🕷", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    encoded = words.utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    spans = encoded.runs(~words.is_space(encoded.codes))
    words_per_text = [re.findall("[^ \n]+", text or "") for text in texts]
    assert np.diff(spans.bounds).tolist() == list(map(len, words_per_text))
    expected_words = sum(words_per_text, [])
    hashes = spans.hashes(encoded.codes).tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_ngram_profiles_are_independent_of_batching(texts):
    def compute_profiles(batch):
        return words.ngram_profiles(
            words.code_points(pa.array(batch, pa.string())), 3, 6
        )

    assert np.array_equal(
        compute_profiles(texts),
        np.concatenate([compute_profiles([text]) for text in texts]),
    )


def test_sorted_hash_set_finds_only_stored_hashes():
    query_hashes = np.array([2**64 - 1, 5, 6, 0, 5], np.uint64)
    query_indices, set_indices = words.SortedHashSet(
        np.array([5, 2**64 - 1, 5], np.uint64)
    ).find(query_hashes)
    assert (query_indices.tolist(), set_indices.tolist()) == ([0, 1, 4], [1, 0, 0])
    assert len(words.SortedHashSet(query_hashes[:0]).find(query_hashes)[0]) == 0


def test_slices_respect_size_limit_except_for_single_oversized_items():
    slices = list(bounded_slices(np.array([4, 6, 1, 50, 0, 3]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]
