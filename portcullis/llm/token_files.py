"""Write and read a corpus as range-coded token ids.

A folder contains numbered partitions, each covering a range of document ids. A partition is a
sequence of segments, and each segment stores the ids and lengths of a group of whole documents
plus the ``range_coder`` blocks that encode their tokens. Segments are stored as rows of
uncompressed Parquet files, so Spark can commit them safely on any file system and readers can
load the lengths without scanning the blocks.
"""

from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull
from tokenizers import Tokenizer, models, pre_tokenizers

from portcullis.llm import range_coder
from portcullis.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    to_list_array,
    prepare_workers,
    release_memory,
    text_slices,
)
from portcullis.llm.word_memory import HashedWordCache
from portcullis.llm.words import get_text_buffers, is_space
from portcullis.operators.lookups import Lookup

_SEGMENT_SCHEMA = "offset long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"

# Rows are megabytes in size, so the writer must check its buffer after every row, not every 100+.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}

_TEXT_BYTES_PER_SEGMENT = 20 * 2**20
_IDS_PER_BATCH = 2**20
_IDS_PER_TASK = 2**25

# Byte-level models map visible bytes to themselves and the rest to code points from U+0100 up.
_IS_INVISIBLE = np.array(
    [chr(byte) == " " or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_INVISIBLE, 255 + _IS_INVISIBLE.cumsum(), range(256)
).astype("<u2")

# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
_WORDS_PER_CALL = 64
_ID_LISTS = pa.list_(pa.int32())


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new folder in ``doc_id`` order.

    The sort is ascending with nulls first, and ties are broken by text. No special tokens are
    added, and any that appear in a text are encoded as ordinary text. ``tokenizer_file`` is a
    definition file for the tokenizers library; it only needs to be readable on the driver.
    """
    prepare_workers(documents.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    (
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_encode_segments, definition=definition, end_id=end_id),
            _SEGMENT_SCHEMA,
        )
        .withColumn("part", spark_partition_id())
        .write.options(**_FILE_OPTIONS)
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored ``doc_id`` with its ``start``, ``n_tokens`` and ``token_bytes``.

    ``start`` is the document's token offset in the corpus. ``token_bytes`` holds its token ids,
    including the end id, as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    prepare_workers(spark)
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(folder)
    token_count = F.sum("n_ids")
    part_start = F.sum(token_count).over(Window.orderBy("part")) - token_count
    part_offsets = Lookup(
        segments.groupBy("part").agg(part_start.alias("part_start")), ["part"]
    )
    start = (col("part_start") + col("offset")).alias("start")
    # A decoder step costs about the same for many blocks as for a few, so coalesce small files
    # into fewer tasks as long as no core is left idle.
    n_ids = segments.agg(zeroifnull(token_count)).first()[0]
    n_tasks = max(spark.sparkContext.defaultParallelism, n_ids // _IDS_PER_TASK)
    return (
        part_offsets.join(segments)
        .select(start, "doc_ids", "lengths", "blocks")
        .coalesce(n_tasks)
        .mapInArrow(
            _decode_segments,
            "doc_id long, start long, n_tokens long, token_bytes binary",
        )
    )


class BulkTokenizer:
    """Batch encoder that caches token ids per word and only tokenizes cache misses.

    The result is exact for a byte-level tokenizer, because texts are only split at its own
    pre-tokenization boundaries. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        splitter = tokenizer.pre_tokenizer
        separator = _bytes_to_unicode(np.array([_SEPARATOR]))
        self._is_byte_level = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and [token for token in tokenizer.get_vocab() if separator in token]
            == [separator]
            and _is_plain_bpe(tokenizer.model)
        )
        self._bare_model = Tokenizer(tokenizer.model)
        self._separator_id = tokenizer.token_to_id(separator)
        self._words = HashedWordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of one or more texts and the offsets of each text."""
        if not self._is_byte_level:
            return self._encode_each(texts.fill_null("").to_pylist())
        ids, offsets = zip(
            *(self._encode_slice(texts[rows]) for rows in text_slices(texts))
        )
        return np.concatenate(ids), lengths_to_offsets(
            np.concatenate([*map(np.diff, offsets)])
        )

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_text_buffers(texts)
        is_split_point = _find_safe_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        ids, word_offsets = self._words.ids_of(data, split_points)
        return ids, word_offsets[np.searchsorted(split_points, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping pre-tokenization for letters with an optional leading space."""
        strings = words.to_numpy(zero_copy_only=False)
        is_plain = np.fromiter(
            map(str.isalpha, map(str.removeprefix, strings, repeat(" "))), bool
        )
        plain = words.filter(is_plain)
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        other_ids = [
            [token.id for piece, _ in pre_tokenize(word) for token in tokenize(piece)]
            for word in strings[~is_plain]
        ]
        ids = pa.concat_arrays(
            [self._encode_plain(plain), pa.array(other_ids, _ID_LISTS)]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()
        )
        return ids.take(positions - 1)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per model call, delimited by a separator byte that is never merged."""
        data, offsets = get_text_buffers(words)
        joined = _bytes_to_unicode(np.insert(data, offsets[1:], _SEPARATOR))
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL]
        chunks = (
            joined[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(joined)])
        )
        encoded = (
            self._bare_model.encode_batch_fast([chunk])[0].ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_separator = ids == self._separator_id
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_list_array(ids[~is_separator], np.append(0, ends))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        encoded = [np.array(encode(text).ids, np.int32) for text in texts]
        return np.concatenate(encoded), lengths_to_offsets([*map(len, encoded)])


def _is_plain_bpe(model: models.Model) -> bool:
    """Return whether the model is BPE with no special handling of word edges or whole words."""
    return isinstance(model, models.BPE) and not (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or model.ignore_merges
    )


def _bytes_to_unicode(data: np.ndarray) -> str:
    return _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that cannot start a whitespace character."""
    return (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that are byte-level word boundaries in any context.

    These fall before the last whitespace preceding a visible character (and also after it, unless
    it is a space), and between an ASCII letter and an ASCII non-letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = is_space(data[:-1]) & _is_non_whitespace(data[1:])
    is_start[text_offsets - 1] = False
    is_start[1:] |= is_start[:-1] & (data != ord(" "))
    is_letter = (data | 0x20) - ord("a") < 26
    is_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_start


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch documents so that each batch holds roughly one segment of text."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for rows in text_slices(batch["text"]):
            buffered.append(batch[rows])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= _TEXT_BYTES_PER_SEGMENT:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> BulkTokenizer:
    """Return the Python worker's shared tokenizer, so its word cache is reused across tasks."""
    return BulkTokenizer(definition)


def _encode_segments(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = _get_worker_tokenizer(definition)
    segment_offset = 0
    for documents in _rebatch_by_segment(batches):
        ids, doc_offsets = tokenizer.encode(documents["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        release_memory()
        blocks = range_coder.encode_blocks(
            ids, max(tokenizer.vocabulary_size, end_id + 1)
        )
        yield pa.record_batch(
            {
                "offset": [segment_offset],
                "n_ids": [len(ids)],
                "doc_ids": to_list_array(documents["doc_id"], [0, len(documents)]),
                "lengths": [np.diff(doc_offsets) + 1],
                "blocks": [blocks],
            }
        )
        segment_offset += len(ids)
    release_memory()


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode segments into document rows. The decoder reads ahead across segment boundaries."""
    pending = deque()

    def iter_blocks() -> Iterator[bytes]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns, strict=True):
                if len(blocks) == 0:
                    raise range_coder.CorruptBlockError("a segment has lost its blocks")
                pending.append(
                    (start.as_py(), doc_ids.values, lengths.values, len(blocks))
                )
                yield from blocks.as_py()

    decoded = range_coder.decode_each(iter_blocks())
    for first_block in decoded:
        start, doc_ids, lengths, n_blocks = pending.popleft()
        ids = np.concatenate([first_block, *islice(decoded, n_blocks - 1)])
        offsets = lengths_to_offsets(lengths.to_numpy())
        if offsets[-1] != len(ids):
            raise range_coder.CorruptBlockError(
                "a segment's blocks do not match its lengths"
            )
        for rows in bounded_slices(lengths.to_numpy(), _IDS_PER_BATCH):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": start + offsets[rows],
                    "n_tokens": lengths[rows],
                    "token_bytes": _as_bytes(ids, offsets[rows.start : rows.stop + 1]),
                }
            )


def _as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the ids between consecutive offsets."""
    byte_offsets = pa.array(
        (offsets - offsets[0]) * ids.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(ids[offsets[0] : offsets[-1]])
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
