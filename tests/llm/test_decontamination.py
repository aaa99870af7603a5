"""Tests for benchmark decontamination: SimHash fingerprints, the Hamming index and match verification."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from portcullis.llm import decontamination, queries
from portcullis.llm.simhash import HammingIndex, with_fingerprint
from portcullis.operators.lineage import checkpoint
from portcullis.sources.frames import literal_frame
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_similarities(
    texts: list[str], items: list[str], min_similarity: float
) -> dict:
    """Scan all passages and return the best similarity per (text, item) pair reaching ``min_similarity``."""

    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    item_freqs = Counter(
        shingle for item in items for shingle in get_shingles(item.split())
    )
    max_similarities = {}
    for item_id, item in enumerate(map(str.split, items)):
        weights = {
            shingle: math.log1p(len(items) / item_freqs[shingle])
            for shingle in get_shingles(item)
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            if get_shingles(words).isdisjoint(weights):
                continue
            passages = (
                words[max(offset - 3, 0) : offset + len(item) + 3]
                for offset in range(len(words))
            )
            matched_weight = max(
                sum(weights.get(shingle, 0) for shingle in get_shingles(passage))
                for passage in passages
            )
            max_similarities[doc_id, item_id] = round(
                matched_weight / sum(weights.values()), 9
            )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= min_similarity
    }


def compute_similarities(
    spark, texts: list[str], items: list[str], min_similarity: float
) -> dict:
    benchmark = literal_frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(
        make_documents_df(spark, texts), benchmark, min_similarity
    )
    return {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}


@pytest.mark.parametrize("max_size", [1, 4, 39])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, chance, max_size):
    def compute_bitwise_majority(hashes):
        bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
        return to_signed_int64(
            sum(
                (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
            )
        )

    sizes = range(1, max_size + 1)
    windows = [
        [to_signed_int64(chance.getrandbits(64)) for _ in range(size)] for size in sizes
    ]
    windows += [[-1] * size for size in sizes]
    input_df = literal_frame(
        spark, enumerate(windows), "id long, window array<long>"
    ).repartition(1)
    actual = dict(with_fingerprint(input_df, max_size).collect())
    assert actual == {
        i: compute_bitwise_majority(hashes) for i, hashes in enumerate(windows)
    }


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 4), HammingIndex(11, 5)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(spark, chance, index):
    pairs = []
    for distance in list(range(index.radius + 2)) * 40:
        left = chance.getrandbits(64)
        right = left ^ sum(1 << bit for bit in chance.sample(range(64), distance))
        pairs.append((to_signed_int64(left), to_signed_int64(right), distance))
    left = col("one")
    right = col("other")
    table = lit(7)
    is_candidate = arrays_overlap(
        index.entries(left, table), index.probes(right, table)
    )
    input_df = literal_frame(spark, pairs, "one long, other long, distance int")
    matched_df = input_df.where(is_candidate & index.is_near(left, right))
    assert count_row_occurrences(matched_df, "distance") == {
        (distance,): 40 for distance in range(index.radius + 1)
    }


def test_finds_items_at_every_length_and_offset_without_false_positives(spark, chance):
    items = {length: generate_text(chance, length) for length in [*range(4, 60), 400]}
    insertions = [(length, offset) for length in items for offset in range(10)]
    texts = [
        f"{generate_text(chance, offset)} {items[length]}"
        for length, offset in insertions
    ]
    reformatted = items[30].upper().replace(" ", " ,\n")
    texts += [
        f"{generate_text(chance, 50_000)} {reformatted} {generate_text(chance, 9)}"
    ]
    insertions += [(30, 50_000)]
    shuffled = " ".join(chance.sample(items[26].split(), 26))
    texts += [
        *EDGE_CASE_TEXTS,
        shuffled,
        *(generate_text(chance, 300) for _ in range(20)),
    ]
    edge_case_items = [(30, items[30]), (0, None), (1, "")]
    benchmark = literal_frame(
        spark, [*items.items(), *edge_case_items], BENCHMARK_SCHEMA
    )

    leaks = decontamination.find_leaks(
        make_documents_df(spark, texts), with_conflicting_columns(benchmark)
    )
    expected = {
        (doc_id, *insertion, 1.0): 1 for doc_id, insertion in enumerate(insertions)
    }
    assert (
        count_row_occurrences(leaks, "doc_id", "item_id", "first_word", "similarity")
        == expected
    )


def test_verifies_edited_item_with_exact_idf_weights(spark, chance):
    preamble = "which of the following statements is true"
    items = [f"{preamble} {generate_text(chance, 45)}" for _ in range(3)]
    texts = [replace_random_words(chance, items[0], 1) for _ in range(40)]

    def compute_expected_similarity(text):
        def get_shingles(passage):
            return set(zip(*(passage.split()[start:] for start in range(3))))

        item_freqs = {
            shingle: sum(shingle in get_shingles(item) for item in items)
            for shingle in get_shingles(items[0])
        }
        weights = {
            shingle: math.log1p(len(items) / count)
            for shingle, count in item_freqs.items()
        }
        return sum(weights.get(shingle, 0) for shingle in get_shingles(text)) / sum(
            weights.values()
        )

    corpus = make_documents_df(
        spark, [*texts, f"{preamble} {generate_text(chance, 45)}"]
    )
    leaks = decontamination.find_leaks(
        corpus, literal_frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    assert actual == pytest.approx(
        {
            (doc_id, 0): compute_expected_similarity(texts[doc_id])
            for doc_id, _ in actual
        }
    )
    assert len(actual) == len(texts)


def test_finds_all_edited_or_truncated_items_meeting_similarity_threshold(
    spark, chance
):
    # The items and their corrupted variants are synthetic.
    items = [generate_text(chance, length) for length in range(15, 61)]
    variants = []
    for item in items:
        words = item.split()
        midpoint, excerpt_length = len(words) // 2, round(0.7 * len(words))
        variants += [
            replace_random_words(chance, item, n_edits) for n_edits in (1, 2, 3, 6)
        ]
        variants += map(
            " ".join,
            (
                words[:excerpt_length],
                words[-excerpt_length:],
                words[: midpoint + 1],
                words[:midpoint],
            ),
        )
        variants += [
            " ".join([*words[:midpoint], generate_text(chance, n), *words[midpoint:]])
            for n in (6, 20)
        ]
        variants += map(
            " ".join,
            (
                words[:midpoint] + words[midpoint + 2 :],
                words[midpoint:] + words[:midpoint],
            ),
        )
    texts = [
        f"{generate_text(chance, chance.randrange(90))} {variant} {generate_text(chance, 9)}"
        for variant in variants
    ]
    expected = brute_force_similarities(texts, items, 0.5)
    actual = compute_similarities(spark, texts, items, 0.5)
    assert len(actual) == len(expected) < len(texts)
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("least", [0.1, 0.5, 1.0])
def test_similarity_matches_brute_force_for_shared_and_repeated_shingles(
    spark, as_if_large, chance, least
):
    def generate_repetitive_text(n_words):
        return " ".join(chance.choices("abcd", k=n_words))

    preamble = generate_text(chance, 20)
    items = [generate_repetitive_text(chance.randint(5, 30)) for _ in range(12)] + [
        "a a a a a",
        preamble,
    ]
    items += [f"{preamble} {generate_text(chance, n_words)}" for n_words in (1, 5, 20)]
    texts = [
        *items,
        "a " * 200,
        *(generate_repetitive_text(chance.randrange(120)) for _ in range(30)),
    ]
    expected = brute_force_similarities(texts, items, least)
    assert compute_similarities(spark, texts, items, least) == pytest.approx(expected)


def test_partial_match_offset_aligns_with_start_of_full_item(spark):
    item, filler = ([f"{letter}{i}" for i in range(20)] for letter in "wx")
    texts = [filler + item[:14] + filler, filler + item[6:] + filler, item[6:] + filler]
    benchmark = literal_frame(spark, [(0, " ".join(item))], BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(
        make_documents_df(spark, map(" ".join, texts)), benchmark
    )
    assert count_row_occurrences(leaks, "doc_id", "first_word", "passage") == {
        (doc_id, offset, " ".join(texts[doc_id][max(offset - 3, 0) : offset + 23])): 1
        for doc_id, offset in enumerate((20, 14, 0))
    }


def test_items_under_five_words_require_full_match(spark):
    items = [
        "one",
        "Two words",
        "now three words",
        "and here four words",
        "a b c d e",
        "?!",
    ]
    texts = [
        *items,
        "x AND here, four\nwords y one",
        "and here four",
        "words two",
        "someone",
    ]
    texts += ["and here four x here four words", "a b c d"]
    full_matches = dict.fromkeys([*zip(range(5), range(5)), (6, 3), (6, 0)], 1.0)
    assert compute_similarities(spark, texts, items, 0.5) == pytest.approx(
        {**full_matches, (11, 4): 2 / 3}
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(
    spark, as_if_large, chance
):
    item = generate_text(chance, 9)
    clean_text = generate_text(chance, 50)
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, item),
        (None, clean_text),
        (2, None, None, None),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "item_id", "similarity"
    )
    benchmark = literal_frame(spark, [(8, item), (7, item)], BENCHMARK_SCHEMA)
    leaks = checkpoint(decontamination.find_leaks(input_df, benchmark))
    assert count_row_occurrences(
        decontamination.flag_contaminated(input_df, leaks)
    ) == {
        (1, True, 2, 7, 1.0): 2,
        (None, True, 2, 7, 1.0): 1,
        **{(doc_id, False, 0, None, 0.0): 1 for doc_id in (1, None, 2)},
    }
    clean_df = decontamination.drop_contaminated(input_df, leaks)
    assert count_row_occurrences(clean_df) == count_row_occurrences(
        input_df.where(~col("text").eqNullSafe(item))
    )


def test_job_flags_contaminated_documents_without_python_udfs(
    spark, shop_dir, plans_run
):
    flags = queries.benchmark_contamination(spark, shop_dir).collect()
    assert not any(
        operator in plans_run() for operator in ("Python", "Pandas", "Arrow")
    )
    documents = queries.read_table(spark, shop_dir, "documents")
    items = [
        row.text for row in queries.read_table(spark, shop_dir, "benchmark").collect()
    ]
    contaminated_ids = {
        row.doc_id
        for row in documents.collect()
        if any(item in row.text for item in items)
    }
    assert contaminated_ids and contaminated_ids == {
        row.doc_id for row in flags if row.contaminated
    }
