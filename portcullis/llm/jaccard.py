"""An exact n-gram Jaccard self-join by vertical partitioning (Rong et al., FS-Join, 2017).

N-grams are globally ordered by hash. The hash space is range-partitioned into fragments, which
splits each document's shingle set into segments. The overlap of two documents is counted per
fragment, and the partial overlaps are summed per pair.

Three lossless filters reduce the number of candidate pairs:

1. Documents with identical shingle sets form an equivalence class with one representative.
2. A document is pruned if too many of its n-grams occur in no other document.
3. Similar documents must share one of their rarest n-grams (the prefix filter).

Candidate pairs are never materialized as rows. Documents are assigned to blocks of bounded size,
and each pair of blocks (a tile) is compared as a matrix. A tile emits only connectivity and link
counts per document, so a large cluster of near-duplicates is spread over many tiles and tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from portcullis.llm import tiles, words
from portcullis.llm.batches import (
    flatten_list_array,
    to_list_array,
    offsets_to_segment_ids,
    map_text_batches,
    to_struct_array,
    text_slices,
)
from portcullis.operators.graphs import connected_components
from portcullis.operators.lineage import materialize, materialize_with_metric
from portcullis.operators.lookups import Lookup

# Filter 2 samples this multiple of the maximum fraction of unshared n-grams in a linked document.
_SCREEN_MARGIN = 2.5
_SCREEN_SLICE_BYTES = 2**20
_NGRAMS_PER_RANGE = 2_000_000
_MIN_RANGES = 32

_PREFIX_HASH_BITS = 53
_NGRAMS_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings. Only ``n`` and ``threshold`` affect results."""

    n: int = 5
    threshold: float = 0.8
    fragments: int = 4
    block_documents: int = 384

    def __post_init__(self) -> None:
        if (
            min(self.n, self.fragments, self.block_documents) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold within (0, 1]: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases can use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of ``size`` n-grams needs to reach the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return call_function(
            "div", size.cast("long") * numerator + denominator - 1, lit(denominator)
        )


def near_duplicate_groups(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows`` for each ``doc_id``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
    its distinct word n-grams, or a single shingle if it has fewer than ``n`` words. Two documents
    are linked if their Jaccard similarity is at least the threshold; a text without words has no
    links. ``component_id`` is the smallest id in the document's connected component.

    Rows with the same id are treated as one document and counted in ``n_rows``. If their texts
    differ, the text with the smallest hash is used. Rows with a null id are excluded.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("version")
    )
    summaries = materialize(_summarise_shingle_sets(texts, config))
    classes, total_ngrams = materialize_with_metric(
        summaries.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min(struct("doc_id", "version", "n_rows")).alias("first"),
            _count("copies"),
        )
        .select("digest", "size", "copies", "first.*"),
        zeroifnull(F.sum("size")),
    )
    sets = materialize(
        _segmented_sets(
            texts,
            _filter_candidate_classes(texts, classes, total_ngrams, config),
            config,
        )
    )
    links = materialize(
        tiles.compare_tiles(
            _assign_block_pairs(sets, config).join(sets, "doc_id"), config.ratio
        )
    )

    class_components = classes.join(
        _connected_components(links), "doc_id", "left"
    ).select(
        "digest",
        coalesce("component_id", "doc_id").alias("component_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    # Both sides are reshuffled here, so AQE can split partitions skewed by many exact duplicates.
    return summaries.join(class_components, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, and all rows with a null id."""
    groups = near_duplicate_groups(documents, config)
    is_representative = col("doc_id") == col("component_id")
    duplicates = Lookup(
        groups.filter(~is_representative | (col("n_rows") > 1)).select(
            "doc_id", is_representative.alias("stays")
        ),
        ["doc_id"],
    )
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    result = duplicates.missing(rows).select("row")
    repeated_ids = Lookup(duplicates.rows.filter("stays"), ["doc_id"])
    if not repeated_ids.is_empty():
        deduplicated = (
            repeated_ids.matching(rows)
            .groupBy("doc_id")
            .agg(min_by("row", xxhash64("text")))
        )
        result = result.union(deduplicated.drop("doc_id"))
    return result.select("row.*")


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    text = words.utf8_bytes(texts)
    lowercased = text.codes | ((text.codes - ord("A") < 26).view(np.uint8) << 5)
    spans = text.runs(~words.is_space(text.codes))
    ngrams, is_shingle = words.ngram_hashes(spans.hashes(lowercased), spans.bounds, n)
    is_shingle[spans.bounds[:-1][np.diff(spans.bounds) > 0]] = True
    indices = np.flatnonzero(is_shingle)
    return words.distinct_per_segment(
        ngrams[indices], np.searchsorted(indices, spans.bounds)
    )


def _count(name: str) -> Column:
    return count("*").alias(name)


def _range_partition_ids(ngrams: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each n-gram to one of ``n_ranges`` equal-width hash ranges."""
    return ((ngrams >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)


def _summarise_shingle_sets(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return one row per id with the ``size`` and 128-bit ``digest`` of its shingle set."""

    def summarise(batch: pa.Array) -> pa.Array:
        ngrams, offsets = shingle_sets(batch, config.n)
        prefix_sums = np.zeros((len(ngrams) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = (
            ngrams.cumsum(),
            words.mix64(ngrams).cumsum(),
        )
        digests = [
            hash_sums.tobytes() for hash_sums in np.diff(prefix_sums[offsets], axis=0)
        ]
        return to_struct_array(
            size=np.diff(offsets), digest=pa.array(digests, pa.binary())
        )

    return (
        texts.withColumn("set", map_text_batches(summarise, "size long, digest binary"))
        .groupBy("doc_id")
        .agg(
            F.min(struct("version", "set.size", "set.digest")).alias("text"),
            _count("n_rows"),
        )
        .select("doc_id", "text.*", "n_rows")
    )


def _filter_candidate_classes(
    texts: DataFrame, classes: DataFrame, total_ngrams: int, config: JaccardJoinConfig
) -> DataFrame:
    """Prune equivalence classes with too many unshared n-grams to reach the threshold.

    The leading hash ranges are enough to rule out most documents, so only those are shuffled.
    Classes that cannot be ruled out remain candidates for the full comparison.
    """
    share = min(1.0, _SCREEN_MARGIN * (1 - config.threshold))
    if share == 0:
        return classes.limit(0)
    n_ranges = max(math.ceil(_MIN_RANGES / share), total_ngrams // _NGRAMS_PER_RANGE)
    emit_postings = partial(
        _leading_postings, n=config.n, n_ranges=n_ranges, share=share
    )
    unshared_counts = (
        texts.select("doc_id", col("text").cast("string"))
        .mapInArrow(emit_postings, "range long, grams array<int>, doc_ids array<long>")
        .groupBy("range")
        .applyInArrow(_count_unshared_ngrams, "doc_id long, lone long")
        .groupBy("doc_id")
        .agg(F.sum("lone").alias("lone"))
    )
    can_match = col("size") - zeroifnull("lone") >= config.least_overlap(col("size"))
    return classes.join(unshared_counts, "doc_id", "left").filter(
        can_match | (col("n_rows") > 1)
    )


def _leading_postings(
    batches: Iterator[pa.RecordBatch], n: int, n_ranges: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram postings for the leading hash ranges, packed into one row per slice and range.

    Hashes are truncated to 32 bits within a range. Collisions can only add extra candidates.
    """
    for batch in batches:
        for rows in text_slices(batch["text"], _SCREEN_SLICE_BYTES):
            ngrams, offsets = shingle_sets(batch["text"][rows], n)
            doc_ids = batch["doc_id"][rows].to_numpy()[offsets_to_segment_ids(offsets)]
            is_leading = _range_partition_ids(ngrams, n_ranges) < round(
                share * n_ranges
            )
            ngrams, doc_ids = _limit_postings_per_ngram(
                ngrams[is_leading], doc_ids[is_leading]
            )
            range_ids = _range_partition_ids(ngrams, n_ranges)
            order = np.argsort(range_ids, kind="stable")
            distinct_range_ids, starts = np.unique(range_ids[order], return_index=True)
            range_offsets = np.append(starts, len(order))
            packed = [
                to_list_array(values[order], range_offsets)
                for values in (ngrams.astype(np.int32), doc_ids)
            ]
            yield pa.record_batch(
                [distinct_range_ids, *packed], ["range", "grams", "doc_ids"]
            )


def _limit_postings_per_ngram(
    ngrams: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two postings per n-gram, which is enough to detect that it is shared."""
    order = np.argsort(ngrams)
    keep_mask = np.ones(len(ngrams), bool)
    keep_mask[order[2:]] = ngrams[order[2:]] != ngrams[order[:-2]]
    return ngrams[keep_mask], doc_ids[keep_mask]


def _count_unshared_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams unique to each document within one hash range."""
    chunks, n_uncompacted = [], 0
    for batch in batches:
        chunks.append(
            (
                flatten_list_array(batch["grams"])[0],
                flatten_list_array(batch["doc_ids"])[0],
            )
        )
        n_uncompacted += len(chunks[-1][0])
        if n_uncompacted > 2 * _NGRAMS_PER_RANGE:
            chunks = [_limit_postings_per_ngram(*map(np.concatenate, zip(*chunks)))]
            n_uncompacted = 0
    ngrams, doc_ids = map(np.concatenate, zip(*chunks))
    order = np.argsort(ngrams)
    is_boundary = np.ones(len(ngrams) + 1, bool)
    is_boundary[1:-1] = np.diff(ngrams[order]) != 0
    distinct_doc_ids, counts = np.unique(
        doc_ids[order[is_boundary[:-1] & is_boundary[1:]]], return_counts=True
    )
    yield pa.record_batch([distinct_doc_ids, counts], ["doc_id", "lone"])


def _segmented_sets(
    texts: DataFrame, classes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Split each class's shingle set into ``segments``, one per fragment of the hash space."""

    def split_into_segments(batch: pa.Array) -> pa.Array:
        ngrams, offsets = shingle_sets(batch, config.n)
        segment_ids = offsets_to_segment_ids(
            offsets
        ) * config.fragments + _range_partition_ids(ngrams, config.fragments)
        indices = np.arange(len(batch) * config.fragments + 1)
        segments = to_list_array(
            ngrams.view(np.int64), np.searchsorted(segment_ids, indices)
        )
        return to_list_array(segments, indices[:: config.fragments])

    representatives = Lookup(
        classes.select("doc_id", "version", "size", "copies"), ["doc_id", "version"]
    )
    return (
        representatives.join(texts)
        .select(
            "doc_id",
            "size",
            "copies",
            map_text_batches(split_into_segments, "array<array<long>>").alias(
                "segments"
            ),
        )
        .dropDuplicates(["doc_id"])
    )


def _prefixes(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each set's ``prefix`` of rarest shared n-grams. Prefixes of linked sets overlap.

    The blocking key ``anchor`` is the smallest shared hash, usually the same for near-duplicates.
    """
    # Pack the log-frequency bucket above the truncated hash so that one integer sorts by rarity.
    truncate_hash = lit(2**_PREFIX_HASH_BITS - 1).bitwiseAND
    rarity = shiftleft(floor(16 * log2("count")), _PREFIX_HASH_BITS) + col("gram")
    postings = sets.select("doc_id", "size", explode(flatten("segments")).alias("gram"))
    postings = postings.withColumn("gram", truncate_hash(col("gram")))
    shared_ngrams = (
        postings.groupBy("gram")
        .count()
        .filter("count > 1")
        .select(rarity.alias("rarity"))
    )
    prefix_length = (F.size("shared") - config.least_overlap(col("size")) + 1).cast(
        "int"
    )
    # Both sides are reshuffled here, so AQE can split partitions skewed by a frequent n-gram.
    return (
        postings.join(
            shared_ngrams.hint("merge"), col("gram") == truncate_hash(col("rarity"))
        )
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list("rarity")).alias("shared"),
            F.min("gram").alias("anchor"),
        )
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "size",
            "anchor",
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
    )


def _assign_block_pairs(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each ``doc_id`` a ``block``, with one row per candidate ``other`` block."""
    prefixes = materialize(_prefixes(sets, config))
    load_factor = greatest(
        count("*") / config.block_documents, F.sum("size") / _NGRAMS_PER_BLOCK
    )
    skewed_anchors = Lookup(
        prefixes.groupBy("anchor")
        .agg(ceil(load_factor).alias("ways"))
        .filter(col("ways") > 1),
        ["anchor"],
    )
    salted_block_id = xxhash64("anchor", pmod(xxhash64("doc_id"), "ways"))
    postings = skewed_anchors.join(prefixes, "left").select(
        "doc_id",
        "size",
        salted_block_id.alias("block"),
        explode("prefix").alias("gram"),
    )
    block_stats = postings.groupBy("gram", col("block").alias("other")).agg(
        _count("holders"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    return (
        postings.join(block_stats.hint("merge"), "gram")
        .filter((col("other") != col("block")) | (col("holders") > 1))
        .filter(col("largest") >= config.least_overlap(col("size")))
        .filter(col("size") >= config.least_overlap(col("smallest")))
        .select("doc_id", "block", "other")
        .distinct()
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component_id`` and ``n_links`` summed over tiles."""
    edges = links.select("doc_id", "root").toDF("member", "hub").distinct()
    components = materialize(connected_components(edges).toDF("doc_id", "component"))
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return (
        Lookup(component_ids, ["component"])
        .join(components)
        .join(link_counts, "doc_id")
    )
