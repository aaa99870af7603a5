"""An adaptive context-mixing range coder for token ids, in independent, checksummed blocks.

``context_model`` mixes order-0 to order-2 predictions into an interval for each id, and the coder
narrows its range to that interval (Martin, 1979). The model resets for every block, so blocks
decode independently and corruption is confined to one block. This also allows vectorizing across
blocks: each state array below has one entry per block.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np

from portcullis.llm.batches import lengths_to_offsets
from portcullis.llm.context_model import INTERVAL, StepwiseModel, fill_intervals

BLOCK_IDS = 8192

# Block layout: id count, CRC-32 of the ids as little-endian 32-bit integers, vocabulary size,
# encoded words, and a trailing CRC-32 of all preceding bytes.
_HEADER = struct.Struct("<III")
_TRAILER = struct.Struct("<I")

_BLOCKS_IN_LOCKSTEP = 1280

# Arrays are transposed in strips that fit in the CPU cache.
_STRIP = 16

# The range has up to 63 bits. Whenever fewer than 32 are left, a 32-bit word is shifted out.
_WORD_BITS = np.array(32, np.uint64)
_MIN_RANGE_BITS = 31
_MIN_RANGE = np.array(2**_MIN_RANGE_BITS, np.uint64)
_FULL_RANGE = np.array(2**63 - 1, np.uint64)

MAX_VOCABULARY_SIZE = 2**_MIN_RANGE_BITS // (BLOCK_IDS + 4)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_blocks(ids: np.ndarray, vocabulary_size: int) -> list[bytes]:
    """Encode token ids in blocks of up to ``BLOCK_IDS``. Empty input produces no blocks."""
    if vocabulary_size > MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary can have at most {MAX_VOCABULARY_SIZE} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
        raise ValueError(f"ids must lie within a vocabulary of {vocabulary_size}")
    ids = ids.astype("<u4", copy=False)
    chunks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    blocks = []
    for batch_start in range(0, len(chunks), _BLOCKS_IN_LOCKSTEP):
        batch = chunks[batch_start : batch_start + _BLOCKS_IN_LOCKSTEP]
        for chunk, words in zip(batch, _encode(batch, vocabulary_size), strict=True):
            body = _HEADER.pack(len(chunk), zlib.crc32(chunk), vocabulary_size) + words
            blocks.append(body + _TRAILER.pack(zlib.crc32(body)))
    return blocks


def decode_blocks(blocks: Iterable[bytes]) -> np.ndarray:
    """Decode the blocks and concatenate their ids. Raises ``CorruptBlockError`` on corruption."""
    return np.concatenate([np.empty(0, "<u4"), *decode_each(blocks)])


def decode_each(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield the ids of each block in a stream. Raises ``CorruptBlockError`` on corruption."""
    bodies = (
        (number, _verify_and_strip_trailer(number, block))
        for number, block in enumerate(blocks)
    )
    while batch := dict(islice(bodies, _BLOCKS_IN_LOCKSTEP)):
        headers = [_HEADER.unpack_from(body) for body in batch.values()]
        lengths, checksums, vocabulary_sizes = np.array(headers).T
        payloads = [body[_HEADER.size :] for body in batch.values()]
        decoded = _decode(payloads, lengths, vocabulary_sizes)
        for number, ids, checksum in zip(batch, decoded, checksums, strict=True):
            if zlib.crc32(ids) != checksum:
                raise CorruptBlockError(
                    f"the ids of block {number} fail their checksum"
                )
            yield ids


def _verify_and_strip_trailer(number: int, block: bytes) -> bytes:
    """Verify the trailing checksum and return the block without it."""
    body = block[: -_TRAILER.size]
    if len(body) < _HEADER.size or block[len(body) :] != _TRAILER.pack(
        zlib.crc32(body)
    ):
        raise CorruptBlockError(
            f"the bytes of block {number} do not match their checksum"
        )
    return body


def _encode(chunks: list[np.ndarray], vocabulary_size: int) -> list[bytes]:
    """Return the encoded payload of each chunk. No chunk may be longer than the first."""
    n_blocks, n_steps = len(chunks), len(chunks[0])
    intervals = np.empty((n_blocks, n_steps), INTERVAL)
    for row, ids in zip(intervals, chunks, strict=True):
        fill_intervals(ids, vocabulary_size, row[: len(ids)])
        # Pad shorter blocks with a no-op interval that spans the whole range.
        row[len(ids) :] = (0, 1, 1, 1, 0, 1)

    low, width = np.zeros(n_blocks, np.uint64), np.full(n_blocks, _FULL_RANGE)
    output = np.empty(n_steps * n_blocks, np.uint64)
    write_positions = np.arange(n_blocks)
    stride = np.array(n_blocks)
    # View as raw bytes for a bulk copy; NumPy copies structured records field by field.
    records = intervals.view(f"V{INTERVAL.itemsize}")
    for start in range(0, n_steps, _STRIP):
        strip = records[:, start : start + _STRIP].copy().view(INTERVAL).T
        fields = (strip[name].astype(np.uint64, order="C") for name in INTERVAL.names)
        for lower, upper, weight, length, offset, counts in zip(*fields, strict=True):
            unit = width // weight
            per_count = unit * (upper - lower) // counts
            low += unit * lower + per_count * offset
            width = per_count * length
            renorm_idx = (width < _MIN_RANGE).nonzero()[0]
            pos = write_positions[renorm_idx]
            output[pos] = pending = low[renorm_idx]
            write_positions[renorm_idx] = pos + stride
            low[renorm_idx] = (pending << _WORD_BITS) & _FULL_RANGE
            width[renorm_idx] <<= _WORD_BITS
    return [
        _propagate_carries(
            output[block:end:n_blocks] >> _MIN_RANGE_BITS, int(low[block])
        )
        for block, end in enumerate(write_positions)
    ]


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    """Serialize the emitted words and final ``low``, applying each word's 33rd bit as a carry."""
    digits, carries = (
        int.from_bytes(half.astype(">u4").tobytes())
        for half in (words, words >> _WORD_BITS)
    )
    return (((digits + (carries << int(_WORD_BITS))) << 63) + low).to_bytes(
        4 * len(words) + 8
    )


def _decode(
    payloads: list[bytes], lengths: np.ndarray, vocabulary_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    model = StepwiseModel(int(lengths.max()), vocabulary_sizes)
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
    read_positions = (
        lengths_to_offsets(np.array([len(data) // 4 for data in payloads]))[:-1] + 2
    )
    code = (words[read_positions - 2] << _WORD_BITS) | words[read_positions - 1]
    width = np.full(len(payloads), _FULL_RANGE)
    for start, stop in pairwise([0, *np.unique(lengths)]):
        finished_idx = np.flatnonzero(lengths <= start)
        for _ in range(start, stop):
            # Pin finished blocks to the start of their range while the others keep decoding.
            code[finished_idx] = 0
            code, width = model.advance(code, width)
            renorm_idx = (width < _MIN_RANGE).nonzero()[0]
            pos = read_positions[renorm_idx]
            code[renorm_idx] = (code[renorm_idx] << _WORD_BITS) | words.take(
                pos, mode="clip"
            )
            read_positions[renorm_idx] = pos + 1
            width[renorm_idx] <<= _WORD_BITS
    for block, length in enumerate(lengths):
        yield model.ids(block, length).astype("<u4", copy=False)
