"""Vectorised extraction and hashing of words and n-grams.

A batch of texts is stored as one flat character array, with a newline terminating each text.
Words and n-grams are compared by 64-bit hashes.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portcullis.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(_INCREMENT)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Spans:
    """Ordered character spans. The spans of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash the characters of each span in eight-byte chunks."""
        starts = self.starts * codes.itemsize
        lengths = (self.ends - self.starts) * codes.itemsize
        padded = np.concatenate([codes.view(np.uint8), np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        chunk_offsets = lengths_to_offsets((lengths + 7) >> 3)
        span_ids = offsets_to_segment_ids(chunk_offsets)
        byte_offsets = (np.arange(len(span_ids)) - chunk_offsets[span_ids]) << 3
        remaining = lengths[span_ids] - byte_offsets
        chunks = byte_windows[starts[span_ids] + byte_offsets]
        chunks <<= (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        prefix_sums = np.zeros(len(span_ids) + 1, np.uint64)
        np.cumsum(mix64(mix64(chunks) + remaining.view(np.uint64)), out=prefix_sums[1:])
        return np.diff(prefix_sums[chunk_offsets])


@dataclass(frozen=True)
class Characters:
    """The bytes or code points of a batch of texts. Text i is ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs where ``mask`` is true. It must be false for newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(edges[::2], edges[1::2], np.searchsorted(edges[::2], self.bounds))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters in each text where ``mask`` is true."""
        return np.array(
            [np.count_nonzero(part) for part in np.split(mask, self.bounds[1:-1])]
        )


class SortedHashSet:
    """A sorted array of distinct hashes, with a prefilter to speed up lookups that mostly miss."""

    _FILTER_BITS = 18

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._may_hold = np.zeros(2**self._FILTER_BITS, bool)
        self._may_hold[self._filter_slots(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the matching hashes and their positions in the set."""
        candidates = np.flatnonzero(self._may_hold[self._filter_slots(hashes)])
        positions = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]

    def _filter_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._FILTER_BITS)).view(np.int64)


def utf8_bytes(texts: pa.Array) -> Characters:
    """Convert the texts to UTF-8 bytes."""
    return Characters(*get_text_buffers(_append_newlines(texts)))


def code_points(texts: pa.Array) -> Characters:
    """Convert the texts to Unicode code points."""
    texts = _append_newlines(texts)
    return Characters(
        _decode_code_points(texts), lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    )


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace characters."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def fold_case(codes: np.ndarray, digits: bool = True) -> np.ndarray:
    """Lowercase letters, keep digits if ``digits`` is set, and map all other code points to 0."""
    return _build_case_fold_table(digits).take(codes)


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word and a mask of the complete n-grams.

    Near the end of a text, the hash covers only the remaining words.
    """
    remaining = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(words))
    hashes = mix64(words)
    for step in range(1, n):
        hashes = mix64(hashes + np.roll(words, -step) * (remaining > step))
    return hashes, remaining >= n


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def ngram_profiles(text: Characters, max_order: int, bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed character n-gram frequencies.

    The vectors have ``2**bits`` entries and cover n-gram orders 1 to ``max_order``.
    """
    n_texts = len(text.bounds) - 1
    row_starts = offsets_to_segment_ids(text.bounds) << bits
    counts = np.zeros(n_texts << bits, np.float32)
    hashes = np.zeros(len(text.codes), np.uint32)
    for _ in range(max_order):
        hashes[text.bounds[1:] - 1] = 0
        hashes = (np.roll(hashes, 1) + text.codes + 1) * np.uint32(_INCREMENT >> 32)
        np.add.at(counts, row_starts + (hashes >> (32 - bits)), np.float32(1))
    counts = counts.reshape(n_texts, 1 << bits)
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def _append_newlines(texts: pa.Array) -> pa.Array:
    empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    return pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), empty, newline
    )


def _decode_code_points(texts: pa.Array) -> np.ndarray:
    data, _ = get_text_buffers(texts)
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


@cache
def _build_case_fold_table(digits: bool) -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_word_char = np.strings.isalnum if digits else np.strings.isalpha
    word_codes = np.flatnonzero(is_word_char(codes.view("U1")))
    table = np.zeros_like(codes)
    table[word_codes] = [ord(chr(code).lower()[0]) for code in word_codes.tolist()]
    return table
