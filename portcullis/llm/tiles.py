"""Blockwise set similarity: compute partial overlaps per fragment, then sum them per pair."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, posexplode

from portcullis.llm.batches import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    offsets_to_segment_ids,
)

_TILE_KEY = ["left_block", "right_block"]
_MEMBER_COLUMNS = ["doc_id", "size", "copies", "on_left", "on_right"]
_PARTIAL_OVERLAPS_SCHEMA = """
    left_block long, right_block long,
    members array<struct<doc_id long, size long, copies long, on_left boolean, on_right boolean>>,
    overlaps array<int>
"""

# Maximum n-grams per matrix multiplication. Bounds memory use and keeps float32 counts exact.
_COLUMNS_PER_PRODUCT = 4096


def compare_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked ``doc_id`` per tile, with its local ``n_links`` and component ``root``.

    Each input row has a ``doc_id``, its ``block``, the tile's ``other`` block, and its set's
    ``size``, ``segments`` and number of ``copies``. A pair of sets is compared in at most one tile,
    so link counts can be summed across tiles. Members with the same root are connected.
    """
    return (
        members.select(
            least("block", "other").alias("left_block"),
            greatest("block", "other").alias("right_block"),
            "doc_id",
            "size",
            "copies",
            (col("block") <= col("other")).alias("on_left"),
            (col("block") >= col("other")).alias("on_right"),
            posexplode("segments").alias("fragment", "segment"),
        )
        .repartition(*_TILE_KEY, "fragment")
        .sortWithinPartitions(*_TILE_KEY, "fragment", "doc_id")
        .mapInArrow(_count_fragment_overlaps, _PARTIAL_OVERLAPS_SCHEMA)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(
            partial(_merge_fragment_overlaps, threshold),
            "doc_id long, root long, n_links long",
        )
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on group boundaries, yielding each batch with its group offsets.

    Most tiles are tiny, so the overhead of one Python call per tile would outweigh the comparison.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_changed = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
        starts = np.flatnonzero(np.append(True, key_changed))
        pending = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _count_fragment_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per tile and fragment, with the tile's members and their partial overlaps."""
    for batch, group_offsets in _align_batches_to_groups(
        batches, [*_TILE_KEY, "fragment"]
    ):
        ngrams, offsets = flatten_list_array(batch["segment"])
        left, right = (batch[side].to_numpy(False) for side in ("on_left", "on_right"))
        overlaps = [
            _count_shared_ngrams(
                ngrams, offsets[start : stop + 1], left[start:stop], right[start:stop]
            ).ravel()
            for start, stop in pairwise(group_offsets)
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(group_offsets[:-1]) for name in _TILE_KEY},
                "members": to_list_array(
                    batch.select(_MEMBER_COLUMNS).to_struct_array(), group_offsets
                ),
                "overlaps": to_list_array(
                    np.concatenate(overlaps), lengths_to_offsets([*map(len, overlaps)])
                ),
            }
        )


def _count_shared_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of left and right segments."""
    group_ngrams = ngrams[offsets[0] : offsets[-1]]
    _, ngram_ids, doc_freqs = np.unique(
        group_ngrams, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    posting_mask = is_shared[ngram_ids]
    rows = offsets_to_segment_ids(offsets)[posting_mask]
    columns = (is_shared.cumsum() - 1)[ngram_ids[posting_mask]]

    overlaps = np.zeros((left.sum(), right.sum()), np.int32)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_columns - start)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(left), width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _merge_fragment_overlaps(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum partial overlaps per tile and find links. A tile's fragments share one member list."""
    for batch, tile_offsets in _align_batches_to_groups(batches, _TILE_KEY):
        overlaps, offsets = flatten_list_array(batch["overlaps"])
        results = []
        for start, stop in pairwise(tile_offsets):
            totals = (
                overlaps[offsets[start] : offsets[stop]]
                .reshape(stop - start, -1)
                .sum(axis=0)
            )
            results.append(
                _find_links(batch["members"][start].values, totals, threshold)
            )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*results))], ["doc_id", "root", "n_links"]
        )


def _find_links(
    members: pa.StructArray, overlaps: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, component root and link count of each member with at least one link."""
    doc_ids, sizes, copies, left, right = (
        members.field(name).to_numpy(False) for name in _MEMBER_COLUMNS
    )
    overlaps = overlaps.reshape(left.sum(), right.sum())
    unions = sizes[left, None] + sizes[right] - overlaps
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left, right)] = (
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    n_links = adjacency @ copies
    has_links = n_links > 0
    return (
        doc_ids[has_links],
        doc_ids[_find_component_roots(adjacency)][has_links],
        n_links[has_links],
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
