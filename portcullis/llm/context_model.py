"""Adaptive context model that supplies next-token probabilities to the range coder.

The distribution is a mixture of four predictors:

- order 2: the id that last followed the same two ids;
- order 1: the id that last followed the same id;
- order 0: the frequencies of the ids seen so far in the block;
- a uniform distribution over the vocabulary, so that unseen ids can be encoded.

The mixing weights are learned online, separately for each mixer context: the confidence of the
order-2 and order-1 predictions, and whether they agree. The coder's range is divided by those
weights, and each id is encoded in the subrange of the highest order that predicts it.

The model resets for every block and maps its ids to symbols, numbered from 1 in order of first
occurrence. There are two implementations. The encoder has the whole block, so it vectorizes across
steps. The decoder recovers one id at a time, so it vectorizes across blocks instead.
"""

from itertools import pairwise

import numpy as np

from portcullis.llm.batches import lengths_to_offsets

ORDER_2, ORDER_1, ORDER_0, UNSEEN = range(4)

# An id's coding interval: its order spans ``lower`` to ``upper`` out of the total ``weight``.
# Within that subrange, the id starts at ``first`` and covers ``length`` out of ``counts``.
INTERVAL = np.dtype(
    [(name, np.uint16) for name in ("lower", "upper", "weight", "length")]
    + [(name, np.uint32) for name in ("first", "counts")]
)

_PAIR_HASH_BITS = 12
_NUM_MIXER_CONTEXTS = 32

# Order-0 frequencies are rebuilt whenever the step count doubles. Until then, new symbols count 1.
_FIRST_RECOUNT_STEP = 16
_PERIOD_STARTS = np.append(0, _FIRST_RECOUNT_STEP << np.arange(12))

# The constants below are arrays because NumPy would otherwise convert a Python scalar on every
# call, which costs as much as the arithmetic on a thousand values.

# The four weights are packed as cumulative sums into the 16-bit fields of one integer.
_UNIFORM_WEIGHTS = np.array(0x0004_0003_0002_0001, np.uint64)
_ONE_IN_EACH_FIELD = np.array(0x0001_0001_0001_0001, np.uint64)
_TOP_OF_THREE_FIELDS = np.array(0x8000_8000_8000, np.uint64)
_FIELD_MASK = np.array(0xFFFF, np.uint64)
_FIELD_BITS = np.array(16, np.uint64)
_LAST_FIELD_SHIFT = np.array(48, np.uint64)

# A context entry packs the predicted symbol into the high bits and its confidence into the low two.
_CONFIDENCE_MASK = np.array(3, np.uint16)
_CONFIDENCE_BITS = np.array(2, np.uint16)
_INITIAL_CONFIDENCE = np.array(1, np.uint16)

_PAIR_HASH_MULTIPLIERS = np.array(0x9E37, np.uint16), np.array(0x79B9, np.uint16)
_PAIR_HASH_SHIFT = np.array(16 - _PAIR_HASH_BITS, np.uint16)

# Pad rows to avoid the cache conflict misses caused by a power-of-two stride.
_PADDING = 34

# Buffer symbols for this many steps before flushing, so each block's row is accessed less often.
_STEPS_PER_FLUSH = 128

# Recount blocks in batches small enough for the working arrays to fit in the CPU cache.
_CELLS_PER_RECOUNT = 2**16


def fill_intervals(
    ids: np.ndarray, vocabulary_size: int, intervals: np.ndarray
) -> None:
    """Write the ``INTERVAL`` of each id in a block to ``intervals``."""
    ids = ids.astype(np.intp)
    positions = np.arange(len(ids), dtype=np.uint16)
    first_positions = np.empty(vocabulary_size, np.uint16)
    first_positions[ids[::-1]] = positions[::-1]
    first_position = first_positions.take(ids)
    is_new = first_position == positions
    n_seen = np.cumsum(is_new, dtype=np.uint16)
    symbols = n_seen.take(first_position)

    padded = np.concatenate([np.zeros(2, np.uint16), symbols])
    second_last, last = padded[:-2], padded[1:-1]
    entries = np.array(
        [_entries(_hash_pair(second_last, last), symbols), _entries(last, symbols)]
    )
    predictions = entries >> _CONFIDENCE_BITS
    is_miss = (predictions != symbols).view(np.uint8)
    order = is_miss[ORDER_2] * (1 + is_miss[ORDER_1] * (1 + is_new.view(np.uint8)))
    shift = (order * 16).astype(np.uint64)
    weights = _prior_weights(
        _mixer_context(predictions, entries & _CONFIDENCE_MASK), shift
    )

    cum_freq, freq, total_freq = _order_0_counts(symbols, n_seen - is_new)
    is_order_0 = order == ORDER_0
    intervals["lower"], intervals["upper"] = _weight_bounds(weights, shift)
    intervals["weight"] = weights >> _LAST_FIELD_SHIFT
    intervals["length"] = (freq - 1) * is_order_0 + 1
    intervals["first"] = cum_freq * is_order_0
    intervals["counts"] = (total_freq - 1) * is_order_0 + 1
    new_idx = is_new.nonzero()[0]
    intervals["first"][new_idx], intervals["counts"][new_idx] = (
        ids.take(new_idx),
        vocabulary_size,
    )


def _order_0_counts(
    symbols: np.ndarray, n_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol's cumulative frequency, its own frequency and the total at each step."""
    # All periods between recounts share one flat table, with a cell per period and known symbol.
    starts = _PERIOD_STARTS[_PERIOD_STARTS < len(symbols)]
    n_steps = np.append(starts[1:], len(symbols)) - starts
    bounds = lengths_to_offsets(n_known.take(starts + n_steps - 1) + 2)
    cells = bounds[:-1].repeat(n_steps) + symbols
    increments = np.bincount(cells, minlength=bounds[-1])
    freqs = np.zeros(bounds[-1], np.int64)
    for start, stop in pairwise(bounds[:-1].tolist()):
        np.add(
            freqs[start:stop], increments[start:stop], freqs[stop : 2 * stop - start]
        )
    freqs = np.maximum(freqs.astype(np.uint16), 1)
    ends = freqs.cumsum(dtype=np.uint16)
    freq = freqs.take(cells)
    cum_freq = ends.take(cells) - freq - ends.take(bounds[:-1]).repeat(n_steps)
    repeats = starts.astype(np.uint16) - n_known.take(starts)
    return cum_freq, freq, n_known + repeats.repeat(n_steps)


def _hash_pair(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash the two preceding symbols into an order-2 context."""
    return (
        second_last * _PAIR_HASH_MULTIPLIERS[0] + last * _PAIR_HASH_MULTIPLIERS[1]
    ) >> _PAIR_HASH_SHIFT


def _mixer_context(predictions: np.ndarray, confidences: np.ndarray) -> np.ndarray:
    """Pack both confidences and whether the predictions agree into a mixer context index."""
    packed = (confidences[ORDER_2] << _CONFIDENCE_BITS) + confidences[ORDER_1]
    return packed + packed + (predictions[ORDER_2] == predictions[ORDER_1])


def _weight_bounds(
    weights: np.ndarray, shift: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (weights << _FIELD_BITS >> shift) & _FIELD_MASK, (
        weights >> shift
    ) & _FIELD_MASK


def _entries(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the last symbol in each step's context, packed with its run length (capped at 3)."""
    sort_idx = contexts.argsort(kind="stable")
    contexts = contexts.take(sort_idx)
    symbols = symbols.take(sort_idx)
    same_context = contexts[1:] == contexts[:-1]
    repeats = same_context & (symbols[1:] == symbols[:-1])
    sorted_entries = np.zeros(len(symbols), np.uint16)
    sorted_entries[1:] = (symbols[:-1] << _CONFIDENCE_BITS) + _INITIAL_CONFIDENCE
    sorted_entries[2:] += repeats[:-1]
    sorted_entries[3:] += repeats[1:-1] & repeats[:-2]
    sorted_entries[1:] *= same_context
    entries = np.empty_like(symbols)
    entries[sort_idx] = sorted_entries
    return entries


def _prior_weights(mixer_contexts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Return each step's weights, accumulated over earlier steps with the same mixer context."""
    sort_idx = mixer_contexts.astype(np.uint8).argsort(kind="stable")
    cumulative = np.zeros(len(sort_idx) + 1, np.uint64)
    (_ONE_IN_EACH_FIELD << shifts.take(sort_idx)).cumsum(out=cumulative[1:])
    bounds = mixer_contexts.searchsorted(
        np.arange(_NUM_MIXER_CONTEXTS + 1, dtype=np.uint16), sorter=sort_idx
    )
    offsets = (_UNIFORM_WEIGHTS - cumulative.take(bounds[:-1])).repeat(
        bounds[1:] - bounds[:-1]
    )
    weights = np.empty_like(shifts)
    weights[sort_idx] = cumulative[:-1] + offsets
    return weights


def _row_starts(table: np.ndarray) -> np.ndarray:
    return np.arange(0, table.size, table.shape[1])


class StepwiseModel:
    """Decoder-side model that advances many blocks in lockstep. Tables have one row per block."""

    def __init__(self, n_steps: int, vocabulary_sizes: np.ndarray) -> None:
        n_blocks = len(vocabulary_sizes)
        n_symbols = n_steps + _PADDING
        self._step, self._n_steps = 0, n_steps
        self._symbols = np.zeros((n_blocks, n_symbols), np.uint16)
        self._unfiled: list[np.ndarray] = []
        self._previous = np.zeros(n_blocks, np.uint16)
        self._id_of_symbol, self._spans = np.zeros((2, n_blocks, n_symbols), np.uint32)
        self._first_symbol = _row_starts(self._symbols)

        self._entries = np.zeros(n_blocks * (n_symbols + 2**_PAIR_HASH_BITS), np.uint16)
        self._first_pair = self._symbols.size + np.arange(n_blocks) * 2**_PAIR_HASH_BITS
        self._contexts = np.array([self._first_pair, self._first_symbol])
        self._weights = np.full(n_blocks * _NUM_MIXER_CONTEXTS, _UNIFORM_WEIGHTS)
        self._first_situation = np.arange(n_blocks) * _NUM_MIXER_CONTEXTS

        # These two tables have one row per order: its candidate symbol and its total frequency.
        self._offers = np.ones((4, n_blocks), np.uint16)
        self._counts = np.ones((4, n_blocks), np.uint64)
        self._counts[UNSEEN] = vocabulary_sizes
        self._blocks, self._first_of_order = np.arange(n_blocks), _row_starts(
            self._offers
        )

        self._symbol_of_count = np.zeros((n_blocks, n_symbols), np.uint16)
        self._recount()

    def advance(
        self, code: np.ndarray, width: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode one id per block and return ``code`` and ``width`` narrowed to its interval."""
        candidates = self._offers
        entries = self._entries.take(self._contexts)
        predictions = np.right_shift(entries, _CONFIDENCE_BITS, candidates[:ORDER_0])
        confidences = entries & _CONFIDENCE_MASK
        mixer_idx = self._first_situation + _mixer_context(predictions, confidences)
        weights = self._weights.take(mixer_idx)
        unit = width // (weights >> _LAST_FIELD_SHIFT)
        # A field's top bit stays set if and only if the code is at or above that cumulative weight.
        comparisons = code // unit * _ONE_IN_EACH_FIELD + _TOP_OF_THREE_FIELDS - weights
        order = np.bitwise_count(comparisons & _TOP_OF_THREE_FIELDS)
        order_0_mask = np.negative(order == ORDER_0, dtype=np.int64)
        is_new = order == UNSEEN
        order = order.astype(np.int64)
        shift = (order << 4).view(np.uint64)
        candidate_idx = self._first_of_order.take(order) + self._blocks
        lower, upper = _weight_bounds(weights, shift)
        width_per_count = unit * (upper - lower) // self._counts.take(candidate_idx)
        code = code - unit * lower
        count = code // width_per_count

        # The mask maps other orders to index 0 of each table, which stays in the CPU cache.
        count_cells = (self._first_symbol + count.view(np.int64)) & order_0_mask
        candidates[ORDER_0] = self._symbol_of_count.take(count_cells)
        symbol = candidates.take(candidate_idx)
        symbol_cells = self._first_symbol + symbol
        span = self._spans.take(symbol_cells & order_0_mask).astype(np.uint64)
        cum_freq = span & _FIELD_MASK

        new_idx = is_new.nonzero()[0]
        cum_freq[new_idx] = self._id_of_symbol.ravel()[symbol_cells.take(new_idx)] = (
            count.take(new_idx)
        )
        candidates[UNSEEN] += is_new
        self._counts[ORDER_0] += is_new
        self._weights[mixer_idx] = weights + (_ONE_IN_EACH_FIELD << shift)
        self._remember(symbol, symbol_cells, confidences * (predictions == symbol))
        return code - width_per_count * cum_freq, width_per_count * (
            span >> _FIELD_BITS
        )

    def ids(self, block: int, length: int) -> np.ndarray:
        """Return the first ``length`` decoded ids of a block."""
        return self._id_of_symbol[block].take(self._symbols[block, :length])

    def _remember(
        self, symbol: np.ndarray, symbol_cells: np.ndarray, run_lengths: np.ndarray
    ) -> None:
        confidences = run_lengths + (run_lengths != _CONFIDENCE_MASK)
        self._entries[self._contexts] = (symbol << _CONFIDENCE_BITS) + confidences
        np.add(
            self._first_pair,
            _hash_pair(self._previous, symbol),
            self._contexts[ORDER_2],
        )
        self._contexts[ORDER_1] = symbol_cells
        self._previous = symbol
        self._unfiled.append(symbol)
        self._step += 1
        if len(self._unfiled) == _STEPS_PER_FLUSH or self._step == self._next_recount:
            steps = slice(self._step - len(self._unfiled), self._step)
            self._symbols[:, steps], self._unfiled = np.array(self._unfiled).T, []
        if self._step == self._next_recount < self._n_steps:
            self._recount()

    def _recount(self) -> None:
        step = self._step
        self._next_recount = stop = min(
            max(_FIRST_RECOUNT_STEP, 2 * step), self._n_steps
        )
        self._counts[ORDER_0] = step
        n_rows = max(1, _CELLS_PER_RECOUNT // stop)
        for start_row in range(0, len(self._blocks), n_rows):
            self._recount_rows(slice(start_row, start_row + n_rows), step, stop)
        self._spans[0, 0] = 2**16

    def _recount_rows(self, rows: slice, step: int, stop: int) -> None:
        """Rebuild the order-0 tables for ``rows``. Spans are packed as ``freq << 16 | cum_freq``."""
        next_symbol = self._offers[UNSEEN, rows, None]
        n_rows = len(next_symbol)
        n_known = int(next_symbol.max())
        cells = self._symbols[rows, :step] + np.arange(n_rows)[:, None] * n_known
        freqs = np.bincount(cells.ravel(), minlength=n_rows * n_known)
        known_symbols = np.tile(np.arange(n_known, dtype=np.uint16), n_rows)
        unseen_offsets = np.arange(stop - step, dtype=np.uint16)
        self._symbol_of_count[rows, :step] = known_symbols.repeat(freqs).reshape(
            n_rows, step
        )
        self._symbol_of_count[rows, step:stop] = next_symbol + unseen_offsets

        lengths = np.maximum(freqs.astype(np.uint32).reshape(n_rows, n_known)[:, 1:], 1)
        self._spans[rows, 1:n_known] = (
            lengths.cumsum(1, np.uint32) - lengths + (lengths << 16)
        )
        first_unseen_span = np.uint32(2**16 + step + n_known) - next_symbol
        self._spans[rows, n_known : n_known + len(unseen_offsets)] = (
            first_unseen_span + unseen_offsets
        )
