"""Lossless round-trip tests for the range coder and token files."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portcullis.llm import queries, range_coder, token_files
from portcullis.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from portcullis.llm.word_memory import HashedWordCache
from portcullis.llm.words import get_text_buffers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    texts, name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.data(), st.sampled_from([1, 2, 300, range_coder.MAX_VOCABULARY_SIZE]))
@settings(deadline=None, max_examples=60)
def test_token_ids_round_trip(data, vocabulary_size):
    ids = data.draw(st.lists(st.integers(0, vocabulary_size - 1), max_size=40)) * 3
    assert (
        decode_blocks(encode_blocks(np.array(ids, int), vocabulary_size)).tolist()
        == ids
    )


def test_each_context_order_compresses_and_blocks_decode_independently():
    rng = np.random.default_rng(1)
    token_pool = rng.choice(50_000, 64, replace=False)
    fibonacci = [0, 1]
    while len(fibonacci) < BLOCK_IDS:
        fibonacci.append(sum(fibonacci[-2:]) % 25)
    sequences_by_max_bits = {
        16.0: rng.integers(0, 50_000, BLOCK_IDS),
        6.3: rng.choice(token_pool, BLOCK_IDS),
        0.3: np.resize(token_pool, BLOCK_IDS),
        0.4: token_pool[fibonacci],
        40.0: token_pool[:10],
    }
    sequences = list(sequences_by_max_bits.values())
    blocks = encode_blocks(np.concatenate(sequences), 50_000)
    for block, (max_bits_per_token, sequence) in zip(
        blocks, sequences_by_max_bits.items(), strict=True
    ):
        assert 8 * len(block) < max_bits_per_token * len(sequence)
    assert np.array_equal(decode_blocks(blocks[::-1]), np.concatenate(sequences[::-1]))


def test_blocks_ending_near_frequency_updates_decode_individually_and_in_batch():
    rng = np.random.default_rng(2)
    sequences = [
        rng.zipf(1.3, length) % 500
        for length in (1, 15, 16, 17, 127, 128, 129, 257, 700)
    ]
    blocks = [block for sequence in sequences for block in encode_blocks(sequence, 500)]
    for sequence, block, decoded in zip(
        sequences, blocks, range_coder.decode_each(blocks), strict=True
    ):
        assert sequence.tolist() == decoded.tolist() == decode_blocks([block]).tolist()


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    (block,) = encode_blocks(np.arange(20), 100)
    # Simulate corruption by flipping one bit at each byte offset.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError, match="block 1"):
            decode_blocks([block, corrupt_block])
    with pytest.raises(ValueError, match="within a vocabulary"):
        encode_blocks(np.array([100]), 100)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_tokenizer_matches_reference_tokenizer(chance, name):
    alphabet = "at   s'\n\t0éя蜘🕷.  　 \x1f\x85"
    fuzz_texts = [
        "".join(chance.choices(alphabet, k=chance.randrange(40))) for _ in range(2000)
    ]
    fuzz_texts.append(" ".join(map(chr, range(0x3000))))
    tokenizer = token_files.BulkTokenizer(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for texts in (
        [*EDGE_CASE_TEXTS, *fuzz_texts, generate_text(chance, 20_000)],
        [None, ""],
        ["ÿÿq"],
        ["#?#"],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(texts, name)


@pytest.mark.parametrize(("slot_bits", "max_ids"), [(1, 10_000), (10, 5), (10, 10_000)])
def test_word_cache_handles_hash_collisions_and_overflow(chance, slot_bits, max_ids):
    def to_code_points(words):
        return [[*map(ord, word)] for word in words]

    def encode(words):
        return pa.array(to_code_points(words.tolist()), pa.list_(pa.int32()))

    vocabulary = ["", "a", "a\0", "\0" * 32, "я" * 16]
    vocabulary += ["b" * length + suffix for length in (30, 31, 32) for suffix in "cd"]
    cache = HashedWordCache(encode, slot_bits, max_ids)
    for _ in range(200):
        words = chance.choices(vocabulary, k=chance.randrange(12))
        ids, offsets = cache.ids_of(*get_text_buffers(pa.array(words, pa.string())))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == to_code_points(words)


def test_documents_round_trip_in_id_order_across_partitions(
    spark, as_if_large, chance, out_dir
):
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b")]
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(chance, 9000),
            *(generate_text(chance, 9) for _ in range(30)),
        ]
    )
    input_df = with_conflicting_columns(
        make_documents_df(spark, chance.sample(rows, len(rows))), "part"
    )
    token_files.write_token_files(input_df, out_dir, get_tokenizer_path())
    assert len(list(Path(out_dir).glob("*.parquet"))) > 1

    start, expected = 0, []
    for (doc_id, _), ids in zip(
        rows, encode_with_reference_tokenizer(text for _, text in rows)
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, np.array([*ids, 0], "<u4").tobytes())
        )
        start += len(ids) + 1
    actual = token_files.read_token_files(spark, out_dir).collect()
    assert sorted(actual, key=lambda row: row.start) == expected


def test_segments_round_trip_regardless_of_reader_batching(monkeypatch, chance):
    monkeypatch.setattr(range_coder, "_BLOCKS_IN_LOCKSTEP", 2)
    monkeypatch.setattr(token_files, "_TEXT_BYTES_PER_SEGMENT", 1)
    texts = [generate_text(chance, n_words) for n_words in (3, 5, 7, 9000, 2)]
    input_batches = (
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    )
    encoded_segments = token_files._encode_segments(
        input_batches, Path(get_tokenizer_path()).read_text(encoding="utf-8"), 0
    )
    decoded_batches = token_files._decode_segments(
        segment.drop_columns("n_ids") for segment in encoded_segments
    )
    expected = [
        np.array([*ids, 0], "<u4").tobytes()
        for ids in encode_with_reference_tokenizer(texts)
    ]
    assert pa.Table.from_batches(decoded_batches)["token_bytes"].to_pylist() == expected


def test_empty_input_produces_empty_token_files(spark, out_dir):
    token_files.write_token_files(
        make_documents_df(spark, []), out_dir, get_tokenizer_path()
    )
    assert token_files.read_token_files(spark, out_dir).collect() == []


def test_job_reports_token_offsets_counts_and_checksums(spark, small_dir):
    documents = sorted(queries.read_table(spark, small_dir, "documents").collect())
    sequences = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer(row.text for row in documents)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = list(
        zip(
            (row.doc_id for row in documents),
            offsets,
            map(len, sequences),
            map(zlib.crc32, sequences),
        )
    )
    assert sorted(queries.range_coded_tokens(spark, small_dir).collect()) == expected
