"""Tests for quality rules: exact metrics and adaptive thresholds per language and source."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from portcullis.llm import quality_rules, queries, statements
from tests.comparing import assert_results_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text) -> tuple:
    word_pattern = r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def prefix_words_with_symbol(text: str) -> str:
    return " ".join(f"${word}" for word in text.split())


def test_metrics_and_base_rule_boundaries_match_brute_force(spark, chance):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a\na\n\n \n \na\r\nA\na",
        generate_text(chance, 150_000),
    ]
    texts += ["".join(chance.choices("aab  \n#é", k=200)) for _ in range(50)]
    rows = [*enumerate(texts), (None, "twice", None, None), (None, "twice", None, None)]
    evaluated_df = quality_rules.evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "kept")
    )
    actual = evaluated_df.select("doc_id", *METRIC_COLUMNS, "kept", "row").collect()
    assert Counter(row[:-2] for row in actual) == Counter(
        (doc_id, *brute_force_metrics(text)) for doc_id, text, *_ in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert {row.row for row in actual} == {"untouched"}


def test_outlier_thresholds_adapt_to_each_source(spark, as_if_large, chance):
    rows = [(0, generate_text(chance, 80), "en", "news") for _ in range(150)]
    rows += [
        (0, prefix_words_with_symbol(generate_text(chance, 80)), "en", None)
        for _ in range(30)
    ]
    group_keys = {
        1: ("en", "news"),
        2: ("en", None),
        3: ("en", "tiny"),
        4: (None, "news"),
    }
    rows += [
        (doc_id, prefix_words_with_symbol(generate_text(chance, 80)), *group_key)
        for doc_id, group_key in group_keys.items()
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    limits_df = quality_rules.fit_quality_limits(quality_rules.sketch_signals(input_df))
    evaluated_df = quality_rules.evaluate_quality(input_df, limits_df)
    assert count_row_occurrences(evaluated_df, "doc_id", "kept", "limits_of") == {
        (0, True, "source"): 180,
        (1, False, "source"): 1,
        (2, True, "source"): 1,
        (3, False, "language"): 1,
        (4, False, "corpus"): 1,
    }
    filtered_df = quality_rules.drop_low_quality(input_df, limits_df)
    assert count_row_occurrences(filtered_df) == count_row_occurrences(
        input_df.filter("doc_id IN (0, 2)")
    )


def test_merged_sketches_estimate_quartiles_within_error_bound(spark, chance):
    texts = [
        generate_text(chance, 60, ["ab" * chance.randint(1, 4), *"cdefgh"])
        for _ in range(200)
    ]
    batch_dfs = (make_documents_df(spark, batch) for batch in (texts[:70], texts[70:]))
    first_sketch_df, second_sketch_df = map(quality_rules.sketch_signals, batch_dfs)
    limits = quality_rules.fit_quality_limits(
        first_sketch_df.union(second_sketch_df), reach=0
    ).first()
    mean_word_lengths = [
        np.mean([len(word) for word in text.split()]) for text in texts
    ]
    quartiles = np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf")
    actual = [limits.word_length_min, limits.word_length_max]
    assert actual == pytest.approx(quartiles, rel=quality_rules.RELATIVE_ERROR)


def test_job_matches_reference_sql_and_labels(spark, shop_dir):
    evaluated_df = queries.adaptive_quality_rules(spark, shop_dir)
    assert_results_equal(
        evaluated_df.select("doc_id", *METRIC_COLUMNS),
        run_sql(statements.BASE_QUALITY_COUNTS, shop_dir),
    )
    labelled_df = evaluated_df.join(
        queries.read_table(spark, shop_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_row_occurrences(
        labelled_df.filter(~col("base_failed")), "quality", "kept"
    )
    assert set(confusion_matrix) == {(1, True), (0, False)}
