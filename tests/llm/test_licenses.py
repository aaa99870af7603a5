"""Tests for the license scanner against brute-force Dice scores for all passage-template pairs."""

import itertools
from collections import Counter

import pyarrow as pa
import pytest

from portcullis.llm import licenses, queries
from portcullis.llm.license_templates import PERMISSIVE, Template, standard_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scan():
    scanner = licenses.LicenseScanner(standard_templates(), 0.8)
    return lambda *texts: scanner.scan(pa.array(texts, pa.string())).to_pylist()


def dice_coefficient(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        Counter(itertools.pairwise(text.split())) for text in (left, right)
    )
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_matches_and_exact_scores(chance, min_dice):
    def generate_line(max_words):
        return " ".join(chance.choices("abcdefg", k=chance.randint(2, max_words)))

    templates = [Template(str(i), PERMISSIVE, generate_line(12)) for i in range(12)]
    corpus = [
        [generate_line(5) for _ in range(chance.randint(1, 5))] for _ in range(400)
    ]
    results = (
        licenses.LicenseScanner(templates, min_dice)
        .scan(pa.array(map("\n".join, corpus)))
        .to_pylist()
    )
    assert any(results)
    for lines, matches in zip(corpus, results):
        line_ranges = itertools.combinations(range(len(lines) + 1), 2)
        best_score = max(
            dice_coefficient(" ".join(lines[start:end]), t.text)
            for start, end in line_ranges
            for t in templates
        )
        assert bool(matches) == (best_score >= min_dice)
        for match in matches:
            passage = "\n".join(lines)[match["start"] : match["end"]]
            assert (
                match["dice"]
                == max(dice_coefficient(passage, t.text) for t in templates)
                >= min_dice
            )


def test_each_template_matches_its_own_license(scan):
    templates = standard_templates()
    for template, matches in zip(
        templates, scan(*(template.text for template in templates))
    ):
        assert [(match["license"], match["dice"]) for match in matches] == [
            (template.license, 1)
        ]


def test_locates_modified_license_in_long_text(scan, chance):
    license_text = next(
        t.text for t in standard_templates() if t.license == "BSD-3-Clause"
    )
    comment = replace_random_words(chance, license_text, 6).replace(", ", ",\n * ")
    prefix = f"é🕷 {generate_text(chance, 80_000)}\n/* "
    ((bsd_match, mit_match),) = scan(
        f"{prefix}{comment} */\nReleased under the MIT licence!"
    )
    assert (bsd_match["license"], bsd_match["start"]) == ("BSD-3-Clause", len(prefix))
    assert 0.9 < bsd_match["dice"] < 1
    assert (mit_match["license"], mit_match["dice"]) == ("MIT", 1)


def test_no_false_positives_for_license_like_or_edge_case_texts(scan):
    near_misses = [
        "This work is licensed under the Tea License.",
        "Made at MIT. All rights",
        "reserved",
    ]
    assert not any(scan(*near_misses, *EDGE_CASE_TEXTS))


def test_returns_all_matches_and_most_restrictive_match_per_row(spark):
    multi_license_text = (
        "Released under the MIT License. Copyright 2020 Example, all rights reserved."
    )
    rows = [
        (None, multi_license_text),
        (None, multi_license_text),
        (1, None, None, None),
    ]
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "licenses")
    )
    most_restrictive_df = scanned_df.select(
        licenses.most_restrictive_match(scanned_df.licenses)["terms"],
        "licenses.license",
    )
    assert [
        (terms, len(matches)) for terms, matches in most_restrictive_df.collect()
    ] == [
        *[("reserved", 2)] * 2,
        (None, 0),
    ]
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        licenses.scan_licenses(
            make_documents_df(spark, [multi_license_text]), templates=[]
        )
        .first()
        .licenses
        == []
    )


def test_job_finds_documents_with_license_notices(spark, shop_dir):
    documents_df = queries.read_table(spark, shop_dir, "documents")
    expected = (
        documents_df.filter("text RLIKE '[Ll]icense|All rights reserved'")
        .select("doc_id")
        .collect()
    )
    actual = (
        queries.license_scan(spark, shop_dir)
        .filter("n_notices > 0")
        .select("doc_id")
        .collect()
    )
    assert expected and sorted(actual) == sorted(expected)
