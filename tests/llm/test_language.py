"""Tests for language identification: error-correcting codewords, decoding and held-out accuracy."""

import numpy as np
import pytest

from portcullis.llm import language, queries
from tests.llm.corpus import (
    count_row_occurrences,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Alphabets for nine synthetic test languages.
ALPHABETS = (
    "etaoin enisra éèaiou kltuäö szczyw аеинот αεινοτ 的一是不了人 ñaeol".split()
)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 7, 8, 9, 200])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(
    n_languages,
):
    codewords = language.codewords(n_languages)
    assert (codewords @ codewords.T)[~np.eye(n_languages, dtype=bool)].max() <= 0
    assert np.abs(codewords.sum(axis=0)).max() < n_languages


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = language.codewords(4)
    uniform_model = language.LanguageModel(
        list("abcd"), codewords, None, np.ones_like(codewords)
    )
    single_bit_errors = codewords[2] * (1 - 2 * np.eye(7))
    assert (uniform_model.distances(single_bit_errors).argmin(axis=1) == 2).all()

    corrupted_codeword = codewords[2].copy()
    flipped_bits = np.flatnonzero(codewords[2] != codewords[1])[:3]
    corrupted_codeword[flipped_bits] *= -1
    reliability = np.ones_like(codewords)
    reliability[2, flipped_bits] = 0.01
    weighted_model = language.LanguageModel(list("abcd"), codewords, None, reliability)
    assert [
        model.distances(corrupted_codeword).argmin()
        for model in (uniform_model, weighted_model)
    ] == [1, 2]


def test_classifies_unseen_texts_and_flags_ambiguous_predictions(spark, chance):
    examples = [
        (0, generate_text(chance, 30, lang), lang)
        for lang in ALPHABETS
        for _ in range(8)
    ]
    examples += [
        (0, generate_text(chance, 30, ALPHABETS[0]), ALPHABETS[0]) for _ in range(400)
    ]
    examples += [(None, None, ALPHABETS[0]), (1, "unlabelled", None)] * 2
    model = language.fit_languages(
        with_conflicting_columns(make_documents_df(spark, examples)), 2700
    )
    assert model.languages == sorted(ALPHABETS)

    unambiguous_cases = [(generate_text(chance, 12, lang), lang) for lang in ALPHABETS]
    unambiguous_cases.append(
        (generate_text(chance, 100_000, ALPHABETS[5]).upper(), ALPHABETS[5])
    )
    mixed_text = f"{generate_text(chance, 300, ALPHABETS[5])} {generate_text(chance, 300, ALPHABETS[6])}"
    texts = [
        *(text for text, _ in unambiguous_cases),
        mixed_text,
        "שלום",
        None,
        "",
        "42 ?! 🕷 ½",
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, texts), "lang_pred")
    rows = sorted(language.identify_languages(input_df, model).drop("text").collect())
    assert [(row.lang_pred, row.ambiguous) for row in rows[:10]] == [
        (lang, False) for _, lang in unambiguous_cases
    ]
    assert all(row.ambiguous and row.lang_pred in ALPHABETS for row in rows[10:12])
    assert [(row.lang_pred, row.score) for row in rows[12:]] == [("und", 0)] * 3
    assert (
        max(row.score for row in rows[10:]) < min(row.score for row in rows[:10]) <= 1
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), (["only one"], ("en", 1))]
)
def test_handles_empty_and_single_language_training_sets(spark, examples, expected):
    model = language.fit_languages(make_documents_df(spark, examples))
    predictions_df = language.identify_languages(
        make_documents_df(spark, ["word", None]), model
    )
    assert predictions_df.select("lang_pred", "score").collect() == [
        expected,
        ("und", 0),
    ]
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )


def test_job_is_accurate_on_held_out_documents(spark, shop_dir):
    documents_df = queries.read_table(spark, shop_dir, "documents")
    predictions_df = queries.language_identification(spark, shop_dir)
    held_out_df = predictions_df.filter("held_out").join(documents_df, "doc_id")
    match_counts = count_row_occurrences(held_out_df.selectExpr("lang = lang_pred"))
    assert match_counts[True,] >= 0.98 * match_counts.total() > 200
