"""Quality rules whose limits are learned per language and source from quantile sketches.

A word length or symbol ratio that is unusual for English news is normal for German or for a
programming forum. So instead of fixed thresholds, each signal uses Tukey's outer fences: three
interquartile ranges (IQR) beyond the quartiles of the document's language and source. Unlike a
fixed percentile cutoff, fences reject nothing from a source that has no outliers.

The sketches count values in logarithmic buckets (Masson, Rim and Lee, DDSketch, 2019). They merge
by adding counts, so results do not depend on partitioning, large sources are pre-aggregated before
the shuffle, and sketches from separate runs can be stored and unioned.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from portcullis.llm import words
from portcullis.llm.batches import (
    offsets_to_segment_ids,
    map_text_batches,
    to_struct_array,
)
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RELATIVE_ERROR = 0.01

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_REPEAT_WINDOW = 3
_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SMALLEST_VALUE = 1e-6

_REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNT_COLUMNS = (*_REPORTED_COLUMNS, "n_lines", "n_capitals", "n_non_letters")

# Grouping columns for each limit scope, from most to least specific.
_SCOPES = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts. ``least_spread`` is a floor on the IQR.

    Without the floor, a source whose documents mostly have no symbols would reject any that do.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.015),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "non_letters": Signal("n_non_letters", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


def evaluate_quality(
    documents: DataFrame, limits: DataFrame | None = None
) -> DataFrame:
    """Add quality metrics and pass/fail flags. By default, limits are fitted on ``documents``.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once;
    - ``base_failed``: fewer than 50 words (including null text), or more than half repeated;
    - ``kept``: the base rules pass and every signal is within its limits (inclusive);
    - ``outliers`` and ``limits_of``: the out-of-range signals and the scope of the limits applied.

    A null language or source is treated as a regular grouping value.
    """
    evaluated = _apply_quality_limits(documents, limits)
    added_cols = evaluated.drop("row").columns
    input_cols = [
        evaluated["row"][name].alias(name)
        for name in documents.drop(*added_cols).columns
    ]
    return evaluated.select(*input_cols, *added_cols)


def drop_low_quality(
    documents: DataFrame, limits: DataFrame | None = None
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``."""
    return _apply_quality_limits(documents, limits).filter("kept").select("row.*")


def sketch_signals(documents: DataFrame) -> DataFrame:
    """Return the document ``count`` per ``lang``, ``source``, ``signal`` and ``bucket``.

    Only documents that pass the base rules are counted. Union the results to merge sketches.
    """
    buckets = (
        struct(
            lit(name).alias("signal"), _bucket(_signal_ratio(signal)).alias("bucket")
        )
        for name, signal in SIGNALS.items()
    )
    return (
        _compute_document_stats(documents)
        .filter(~col("base_failed"))
        .select("lang", "source", inline(array(*buckets)))
        .groupBy("lang", "source", "signal", "bucket")
        .count()
    )


def fit_quality_limits(
    sketches: DataFrame, reach: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return one row per ``scope`` and ``key``, with ``SIGNAL_min`` and ``SIGNAL_max`` columns.

    The limits lie ``reach`` interquartile ranges beyond the quartiles. Sketches are also merged
    per language and for the whole corpus. A source or language with fewer than
    ``min_documents`` is omitted, so it falls back to the next broader scope.
    """
    scopes = (
        struct(lit(scope).alias("scope"), _key(scope).alias("key")) for scope in _SCOPES
    )
    window = Window.partitionBy("scope", "key", "signal")
    cdf = (
        sketches.select("signal", "bucket", "count", inline(array(*scopes)))
        .groupBy("scope", "key", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(window))
        .withColumn(
            "rank", F.sum("count").over(window.orderBy("bucket")) / col("total")
        )
        .filter((col("total") >= min_documents) | (col("scope") == "corpus"))
    )
    limit_exprs = []
    for name, signal in SIGNALS.items():
        q1 = _quantile(name, 0.25)
        q3 = _quantile(name, 0.75)
        margin = reach * greatest(q3 - q1, lit(signal.least_spread))
        lower_limit = q1 - margin if signal.two_sided else lit(0.0)
        limit_exprs += [
            lower_limit.alias(f"{name}_min"),
            (q3 + margin).alias(f"{name}_max"),
        ]
    return checkpoint(cdf.groupBy("scope", "key").agg(*limit_exprs))


def _apply_quality_limits(documents: DataFrame, limits: DataFrame | None) -> DataFrame:
    if limits is None:
        limits = fit_quality_limits(sketch_signals(documents))
    limit_cols = limits.drop("key").columns
    stats = _compute_document_stats(documents).withColumn("limits", lit(None))
    for scope in ("source", "language"):
        lookup = Lookup(limits.filter(col("scope") == scope), ["key"])
        scope_limits = when(col("scope").isNotNull(), struct(*limit_cols))
        stats = lookup.join(stats.withColumn("key", _key(scope)), "left")
        stats = stats.withColumn("limits", coalesce("limits", scope_limits)).drop(
            *limit_cols
        )
    corpus_limits = (
        limits.filter(col("scope") == "corpus").select(struct(*limit_cols)).scalar()
    )
    stats = stats.withColumn("limits", coalesce("limits", corpus_limits))

    def is_within_limits(name: str) -> Column:
        lower_limit, upper_limit = (
            col(f"limits.{name}_{suffix}") for suffix in ("min", "max")
        )
        return _signal_ratio(SIGNALS[name]).between(lower_limit, upper_limit)

    outlier_exprs = (when(~is_within_limits(name), name) for name in SIGNALS)
    return stats.withColumn("outliers", array_compact(array(*outlier_exprs))).select(
        "row",
        *_REPORTED_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size("outliers") == 0)).alias("kept"),
        array_join("outliers", ",").alias("outliers"),
        col("limits.scope").alias("limits_of"),
    )


def _key(scope: str) -> Column:
    """Build the scope's join key, encoded as JSON so null stays distinct from any other value."""
    key_cols = (col(name).cast("string") for name in _SCOPES[scope])
    return to_json(array(lit(scope), *key_cols))


def _signal_ratio(signal: Signal) -> Column:
    return try_divide(signal.part, signal.whole)


def _bucket(value: Column) -> Column:
    return ceil(log(greatest(value, lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO))


def _quantile(signal: str, rank: float) -> Column:
    bucket = F.min(
        when((col("signal") == signal) & (col("rank") >= rank), col("bucket"))
    )
    return 2 * F.pow(lit(_BUCKET_RATIO), bucket) / (_BUCKET_RATIO + 1)


def _compute_document_stats(documents: DataFrame) -> DataFrame:
    counts = map_text_batches(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        documents.select(
            struct("*").alias("row"), "lang", "source", counts.alias("counts")
        )
        .select("row", "lang", "source", "counts.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    text = words.utf8_bytes(texts)
    codes = text.codes
    in_word = ~words.is_space(codes)
    spans = text.runs(in_word)
    n_lines, n_distinct_lines = _count_lines(text, spans)
    return to_struct_array(
        n_words=np.diff(spans.bounds),
        word_chars=text.count(in_word & (codes & 0xC0 != 0x80)),
        n_symbols=text.count(np.isin(codes, _SYMBOLS, kind="sort")),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(spans.hashes(codes), spans.bounds),
        n_lines=n_lines,
        n_capitals=text.count(codes - ord("A") < 26),
        n_non_letters=text.count(
            in_word & (codes < 0x80) & ((codes | 0x20) - ord("a") >= 26)
        ),
    )


def _count_lines(
    text: words.Characters, spans: words.Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = text.runs(text.codes != ord("\n"))
    word_starts, word_ends = np.searchsorted(spans.starts, [lines.starts, lines.ends])
    non_blank = np.flatnonzero(word_ends > word_starts)
    offsets = np.searchsorted(non_blank, lines.bounds)
    _, distinct_offsets = words.distinct_per_segment(
        lines.hashes(text.codes)[non_blank], offsets
    )
    return np.diff(offsets), np.diff(distinct_offsets)


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    segment_ids = offsets_to_segment_ids(offsets)
    ngrams, is_complete = words.ngram_hashes(hashes, offsets, _REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    keys = ngrams[starts] + segment_ids[starts].view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(segment_ids[is_repeated], minlength=len(offsets) - 1)
