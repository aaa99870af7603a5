"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken

from portcullis.llm import bpe, queries
from portcullis.sources.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


def test_codec_matches_tiktoken_and_round_trips(vocabulary, expected_ids, chance):
    alphabet = "aet s'\n\t0é蜘🕷.  \x1f́"
    random_texts = [
        "".join(chance.choices(alphabet, k=chance.randrange(60))) for _ in range(300)
    ]
    long_words = [
        "a" * 100,
        "a" * 513,
        "=" * 5001,
        "".join(chance.choices("abc", k=20_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        generate_text(chance, 100_000),
    ]
    with bpe.Codec(vocabulary) as codec:
        # The second batch includes words that are already in the codec's cache.
        for batch in (texts[::2], texts[1::2], [None]):
            ids = codec.encode(pa.array(batch, pa.string()))
            assert ids.to_pylist() == list(map(expected_ids, batch))
            assert codec.decode(ids).to_pylist() == [
                (text or "").encode() for text in batch
            ]


def test_query_and_heap_merges_match_tiktoken_for_arbitrary_ranks(chance, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    tokens = {
        bytes(chance.choices(b"ab", k=chance.randint(2, 5))): None for _ in range(40)
    }
    ranks = BYTE_VOCAB | {token: rank for rank, token in enumerate(tokens, start=256)}
    encoding = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    with bpe.Codec(bpe.Vocabulary(ranks, ".+")) as codec:
        for _ in range(2):
            texts = [
                "".join(chance.choices("ab", k=chance.randint(1, 30)))
                for _ in range(200)
            ]
            expected = encoding.encode_ordinary_batch(texts)
            assert codec.encode(pa.array(texts)).to_pylist() == expected
    for text in (text for text in texts if len(text) > 5):
        assert bpe.merge_with_heap(text.encode(), ranks) == encoding.encode_ordinary(
            text
        )


def test_encodes_and_decodes_every_row(spark, vocabulary, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows, partitions=1), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )


def test_decode_returns_null_for_unknown_token_id(spark):
    rows = [([104, 105],), ([104, 999],), ([None],), ([],), (None,), ([0xC3],)]
    input_df = literal_frame(spark, rows, "token_ids array<int>").coalesce(1)
    decoded = [
        row.decoded
        for row in bpe.decode(input_df, bpe.Vocabulary(BYTE_VOCAB)).collect()
    ]
    assert decoded == [b"hi", None, None, b"", b"", b"\xc3"]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_job_returns_token_id_and_text_digests(spark, small_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        parts = (" ".join(map(str, ids)), text)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    documents = queries.read_table(spark, small_dir, "documents").collect()
    expected = [(row.doc_id, *compute_digests(row.text)) for row in documents]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
