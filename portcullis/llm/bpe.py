"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

Each text is pre-tokenized into words, and each word is split into one row per byte. A recursive
query joins adjacent tokens with the merge table and merges each word's leftmost lowest-rank pair
until no mergeable pairs remain. Decoding joins token IDs with the vocabulary and concatenates the
bytes in order. No shuffle is needed, and each task caches words to avoid re-encoding them.
"""

import base64
import heapq
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from portcullis.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    to_list_array,
    map_slices,
    offsets_to_segment_ids,
    apply_stream_udf,
    to_struct_array,
    text_slices,
    with_struct_fields,
)
from portcullis.llm.word_memory import WordCache
from portcullis.llm.words import get_text_buffers

# The pre-tokenization pattern used to train GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each row is a token spanning bytes [start, stop) of its word. A merge drops the left row,
# replaces the right row with the merged token, and updates next_token on the preceding row.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1::SMALLINT, token, next_token, false FROM single_bytes
    UNION ALL
    SELECT t.word,
           CASE WHEN t.start = best.stop THEN best.start ELSE t.start END,
           t.stop,
           CASE WHEN t.start = best.stop THEN best.rank ELSE t.token END,
           CASE WHEN t.stop = best.start THEN best.rank ELSE t.next_token END,
           best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word,
               (pair >> 32)::INTEGER AS rank,
               ((pair >> 16) & 65535)::SMALLINT AS start,
               (pair & 65535)::SMALLINT AS stop
        FROM (
            SELECT word, min((rank::BIGINT << 32) + (start::BIGINT << 16) + stop) AS pair
            FROM tokens JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) best ON t.word = best.word
    WHERE NOT t.done AND t.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

CONCATENATE_IN_ORDER = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM token_positions JOIN vocabulary USING (token)
GROUP BY sequence
"""

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words
# are rare and fall back to an equivalent heap-based merge.
_MAX_SQL_WORD_BYTES = 512

_TEXT_BYTES_PER_STEP = 3 * 2**20
_WORD_BYTES_PER_QUERY = 2**18
_TOKENS_PER_QUERY = 2**17
_REMEMBERED_BYTES = 2**24


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also used as IDs), plus a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. Only the driver needs access."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` (empty for null text). No special tokens are used."""
    return documents.withColumn(
        "token_ids", _apply_tokenizer_udf(vocabulary, Codec.encode, "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """

    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            yield from map(codec.decode, batches)

    return df.withColumn("decoded", apply_stream_udf(transform, "binary", "token_ids"))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker per task instead of two."""

    def round_trip(codec: Codec, texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=codec.decode(token_ids))

    result = _apply_tokenizer_udf(
        vocabulary, round_trip, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(documents, result, ["token_ids", "decoded"])


def _apply_tokenizer_udf(
    vocabulary: Vocabulary,
    compute: Callable[["Codec", pa.Array], pa.Array],
    result_type: str,
) -> Column:
    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            yield from map_slices(
                partial(compute, codec), batches, _TEXT_BYTES_PER_STEP
            )

    return apply_stream_udf(transform, result_type, col("text").cast("string"))


class Codec:
    """Per-task BPE codec backed by in-process DuckDB, with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._tokens = pa.array(ranks, pa.binary())
        self._token_ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._memory = WordCache(self._encode_words, _REMEMBERED_BYTES)

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._query(
            """
            CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex FROM ranks;
            CREATE TABLE merges AS
            SELECT head.token, tail.token AS next_token, whole.token AS rank
            FROM (SELECT *, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary head ON head.hex = whole.hex[:cut]
            JOIN vocabulary tail ON tail.hex = whole.hex[cut + 1:];
            SET disabled_optimizers = 'join_order,build_side_probe_side';
            """,
            ranks={"token": self._token_ids, "bytes": self._tokens},
        )

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        chunks, n_words = [], []
        for row_slice in text_slices(texts):
            word_lists = [
                self._split(text or "") for text in texts[row_slice].to_pylist()
            ]
            chunks.append(
                pa.array(list(itertools.chain.from_iterable(word_lists)), pa.string())
            )
            n_words += map(len, word_lists)
        token_ids, word_offsets = self._memory.ids_of(pa.concat_arrays(chunks))
        return to_list_array(
            token_ids, word_offsets[lengths_to_offsets(np.array(n_words))]
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if it contains an unknown ID."""
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        decoded = [None if length else b"" for length in lengths]
        for row_slice in bounded_slices(lengths, _TOKENS_PER_QUERY):
            tokens = sequences[row_slice].flatten()
            positions = {
                "sequence": (
                    offsets_to_segment_ids(lengths_to_offsets(lengths[row_slice]))
                    + row_slice.start
                ).astype(np.int32),
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            results = self._query(
                CONCATENATE_IN_ORDER, token_positions=positions
            ).fetchall()
            for sequence, data, n_known in results:
                if n_known == lengths[sequence]:
                    decoded[sequence] = data
        return pa.array(decoded, pa.binary())

    def _query(self, sql: str, **tables: dict) -> duckdb.DuckDBPyConnection:
        for name, columns in tables.items():
            self._database.register(name, pa.table(columns))
        return self._database.execute(sql)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token IDs. Words in the vocabulary map directly to a single token."""
        vocab_index = (
            pc.index_in(words.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        lengths = pc.binary_length(words).to_numpy()
        in_vocab_rows = np.flatnonzero(vocab_index >= 0)
        short_rows = np.flatnonzero(
            (vocab_index < 0) & (lengths <= _MAX_SQL_WORD_BYTES)
        )
        long_rows = np.flatnonzero((vocab_index < 0) & (lengths > _MAX_SQL_WORD_BYTES))

        chunks = [
            to_list_array(
                self._token_ids[vocab_index[in_vocab_rows]],
                np.arange(len(in_vocab_rows) + 1),
            )
        ]
        for row_slice in bounded_slices(lengths[short_rows], _WORD_BYTES_PER_QUERY):
            chunks.append(self._merge(words.take(short_rows[row_slice])))
        heap_encoded = [
            merge_with_heap(word.as_py().encode(), self._ranks)
            for word in words.take(long_rows)
        ]
        chunks.append(pa.array(heap_encoded, chunks[0].type))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([in_vocab_rows, short_rows, long_rows]))
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        word_ids = offsets_to_segment_ids(offsets)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        byte_table = {
            "word": word_ids.astype(np.int32),
            "start": (np.arange(len(data)) - offsets[word_ids]).astype(np.int16),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_UNTIL_FIXPOINT, single_bytes=byte_table).fetchnumpy()
        return to_list_array(
            merged["token"], np.searchsorted(merged["word"], np.arange(len(offsets)))
        )


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the leftmost lowest-rank pair, in O(n log n) time."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {start + 1: start for start in range(len(word))}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_stop and boundary in stop_by_start:
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
