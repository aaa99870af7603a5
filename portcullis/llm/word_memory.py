"""Cache token ids per word to avoid re-encoding frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portcullis.llm.batches import lengths_to_offsets, flatten_list_array, concat_ranges
from portcullis.llm.words import mix64

# Keys are words padded with a byte that never occurs in UTF-8. There is one mask per word length.
_KEY_BYTES = 32
_KEY = np.dtype(f"V{_KEY_BYTES}")
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_FACTORS = mix64(np.arange(1, 5, dtype=np.uint64)) | 1


class WordCache:
    """Token id cache that calls ``encode`` only on misses and resets above ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the offsets of each word."""
        if self._words.nbytes > self._max_bytes:
            self._forget()
        words = words.cast(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(uncached := words.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached)])
            self._words = pa.concat_arrays([self._words, uncached])
        return flatten_list_array(self._ids.take(cache_indices).take(words.indices))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


class HashedWordCache:
    """Like ``WordCache``, but lookup cost is independent of cache size, so small batches are cheap.

    Each word hashes to an odd-numbered primary slot out of ``2 ** slot_bits``. The preceding slot
    is a victim slot that holds the word last evicted from it. Words of 32 bytes or more are not
    cached, and the table resets once it holds over ``max_ids`` ids. Dropped words are re-encoded.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        slot_bits: int = 21,
        max_ids: int = 2**23,
    ) -> None:
        self._encode = encode
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._keys = np.zeros((2**slot_bits, _PADDING_MASKS.shape[1]), np.uint64)
        # A run packs the offset of a word's first id (high 32 bits) and its id count (low 32 bits).
        self._runs = np.zeros(2**slot_bits, np.int64)
        self._ids = np.empty(2 * max_ids, np.int32)
        self._n_ids = 0

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets for UTF-8 data split at ``offsets``."""
        if self._n_ids > self._max_ids:
            self._keys[:] = self._n_ids = 0
        lengths = np.diff(offsets)
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        byte_windows = np.ndarray(len(data) + 1, _KEY, padded, strides=(1,))
        keys = (
            byte_windows[offsets[:-1]]
            .view(np.uint64)
            .reshape(-1, _PADDING_MASKS.shape[1])
        )
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _HASH_FACTORS >> (64 - self._slot_bits)).view(np.int64) | 1
        runs = self._runs.take(slots)
        if len(
            misses := np.flatnonzero(
                self._differs(slots, keys) | (lengths >= _KEY_BYTES)
            )
        ):
            words = pa.LargeStringArray.from_buffers(
                len(keys), *map(pa.py_buffer, (offsets, data))
            )
            slots = slots[misses]
            keys = keys.take(misses, axis=0)
            is_long = lengths[misses] >= _KEY_BYTES
            runs[misses] = self._runs.take(slots - 1)
            if len(uncached := misses[self._differs(slots - 1, keys) | is_long]):
                runs[uncached] = self._add(words.take(uncached))
            self._file(
                slots[~is_long], keys.view(_KEY)[~is_long, 0], runs[misses[~is_long]]
            )
        n_ids = runs & 0xFFFF_FFFF
        return self._ids.take(concat_ranges(runs >> 32, n_ids)), lengths_to_offsets(
            n_ids
        )

    def _differs(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self._keys.take(slots, axis=0) != keys).view(np.uint32).ravel() != 0

    def _file(self, slots: np.ndarray, keys: np.ndarray, runs: np.ndarray) -> None:
        """Insert the first word for each slot, evicting the current entry to the victim slot."""
        slots, first_indices = np.unique(slots, return_index=True)
        for table, values in (
            (self._keys.view(_KEY).ravel(), keys),
            (self._runs, runs),
        ):
            table[slots - 1], table[slots] = table.take(slots), values.take(
                first_indices
            )

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode the distinct words, store their ids and return the packed run for each word."""
        words = words.dictionary_encode()
        ids, offsets = flatten_list_array(self._encode(words.dictionary))
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets)).take(
            words.indices.to_numpy()
        )
