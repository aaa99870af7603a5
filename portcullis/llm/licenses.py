"""Detect licence texts and notices using the Dice coefficient of word bigrams.

A licence may be a whole document or one line of a long one, so every passage of whole clauses is
a candidate. With P bigrams in the passage and T in a template, Dice is 2 * overlap / (P + T).
Reaching a threshold t requires each size to be at least t / (2 - t) times the other, which prunes
templates. It also requires that fraction of the passage's bigrams to occur in some template, which
prunes nearly all passages. Neither filter causes false negatives.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, lit, transform

from portcullis.llm import words
from portcullis.llm.batches import (
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    apply_stream_udf,
)
from portcullis.llm.license_templates import TERMS, Template, standard_templates

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}

_CLAUSE_DELIMITERS = np.array([ord(char) for char in ".,;:!?)|"], np.uint32)
_PASSAGE_CACHE_SIZE = 2**14

_MATCHES_SCHEMA = (
    "array<struct<license string, terms string, dice double, start long, end long>>"
)
_MATCH_TYPE = pa.struct(
    [("license", pa.string()), ("terms", pa.string()), ("dice", pa.float64())]
    + [("start", pa.int64()), ("end", pa.int64())]
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array of matches in text order, empty for null or unmatched texts.

    A match has the ``license`` and ``terms`` of the nearest template, the ``dice`` coefficient,
    and the passage's zero-based ``start`` and ``end`` character offsets. Tokens are lowercased
    alphanumeric runs, so line wrapping and comment markers are ignored. Repeated bigrams count once
    per occurrence. Among overlapping matches, the one with the highest product of shared bigram
    count and Dice is kept. Ties go to the earlier passage, and to the shorter and then the earlier
    template.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the least Dice coefficient must lie within (0, 1]")
    templates = standard_templates() if templates is None else list(templates)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_slices(LicenseScanner(templates, min_dice).scan, batches)

    matches = apply_stream_udf(
        scan_batches, _MATCHES_SCHEMA, col("text").cast("string")
    )
    return documents.withColumn("licenses", matches)


def most_restrictive_match(licenses: Column) -> Column:
    """Return the first match with the most restrictive terms, or null if there are no matches."""
    ranks = transform(
        licenses, lambda match: array_position(lit(list(TERMS)), match.terms)
    )
    return get(licenses, (array_position(ranks, array_max(ranks)) - 1).cast("int"))


class _NormalisedTexts:
    """A batch of tokenized texts, with a bigram starting at every word except each text's last."""

    def __init__(
        self, texts: pa.Array, variants: Sequence[tuple[int, int]] = ()
    ) -> None:
        self.text = words.code_points(texts)
        letters = words.fold_case(self.text.codes)
        self.words = self.text.runs(letters != 0)
        self.hashes = self.words.hashes(letters)
        for variant, canonical in variants:
            self.hashes[self.hashes == variant] = canonical
        self.bigrams, self.complete = words.ngram_hashes(
            self.hashes, self.words.bounds, 2
        )

    def clause_bounds(self) -> np.ndarray:
        """Return word offsets of clauses, split on newlines and delimiters before whitespace."""
        codes = self.text.codes
        spaces = np.flatnonzero(words.is_space(codes))
        breaks = spaces[
            (codes[spaces] == ord("\n"))
            | np.isin(codes[spaces - 1], _CLAUSE_DELIMITERS)
        ]
        return np.union1d([0], np.searchsorted(self.words.starts, breaks))


class LicenseScanner:
    """Match texts against licence templates using a bigram count matrix sorted by template size."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        self._min_dice = min_dice
        self._least_ratio = min_dice / (2 - min_dice) - 1e-9
        spellings = pa.array(itertools.chain.from_iterable(_SPELLING_VARIANTS.items()))
        self._variants = _NormalisedTexts(spellings).hashes.reshape(-1, 2)

        texts = pa.array([template.text for template in templates], pa.string())
        normalised = _NormalisedTexts(texts, self._variants)
        self._bigrams = words.SortedHashSet(normalised.bigrams[normalised.complete])
        positions, bigram_ids = self._bigrams.find(normalised.bigrams)
        counts = np.zeros((len(self._bigrams), len(templates)), np.int32)
        np.add.at(
            counts,
            (bigram_ids, offsets_to_segment_ids(normalised.words.bounds)[positions]),
            1,
        )
        size_order = np.argsort(counts.sum(axis=0), kind="stable")
        self._templates = [templates[index] for index in size_order]
        self._counts = counts[:, size_order]
        self._sizes = self._counts.sum(axis=0)
        self._nearest = lru_cache(_PASSAGE_CACHE_SIZE)(self._nearest_template)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping licence matches for each text."""
        normalised = _NormalisedTexts(texts, self._variants)
        spans = normalised.words
        text_offsets = normalised.text.bounds
        hit_positions, bigram_ids = self._bigrams.find(normalised.bigrams)
        candidates = []
        for first, last in self._passages(normalised, hit_positions):
            passage_bigram_ids = bigram_ids[
                slice(*np.searchsorted(hit_positions, [first, last]))
            ]
            if nearest := self._nearest(passage_bigram_ids.tobytes(), last - first):
                dice, overlap, template = nearest
                candidates.append((-dice * overlap, first, last, dice, template))

        selected = []
        is_covered = np.zeros(len(spans.starts), bool)
        for _, first, last, dice, template in sorted(candidates):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                selected.append((spans.starts[first], spans.ends[last], dice, template))

        matches = [[] for _ in range(len(texts))]
        for start, end, dice, template in sorted(selected):
            row = np.searchsorted(text_offsets, start, "right") - 1
            text_start = text_offsets[row]
            span = (start - text_start, end - text_start)
            matches[row].append((template.license, template.terms, dice, *span))
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _passages(
        self, normalised: _NormalisedTexts, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the first and last word index of each run of clauses with enough template bigrams.

        The first and last clause must overlap a template bigram, as any other only lowers Dice.
        """
        if not len(hit_positions):
            return
        clause_offsets = normalised.clause_bounds()
        hit_clauses = np.unique(
            np.searchsorted(clause_offsets, [hit_positions, hit_positions + 1], "right")
            - 1
        )
        first_words = clause_offsets[hit_clauses]
        last_words = clause_offsets[hit_clauses + 1] - 1
        text_offsets = normalised.words.bounds
        text_ends = text_offsets[np.searchsorted(text_offsets, first_words, "right")]
        end_limits = np.minimum(
            text_ends - 1, first_words + self._sizes[-1] / self._least_ratio
        )
        cumulative_hits = lengths_to_offsets(
            np.bincount(hit_positions, minlength=len(normalised.bigrams))
        )

        starts = np.arange(len(hit_clauses))
        for shift in range(len(hit_clauses)):
            starts = starts[starts + shift < len(hit_clauses)]
            starts = starts[last_words[starts + shift] <= end_limits[starts]]
            if not len(starts):
                return
            first = first_words[starts]
            last = last_words[starts + shift]
            has_enough_hits = cumulative_hits[last] - cumulative_hits[
                first
            ] > self._least_ratio * (last - first)
            yield from zip(
                first[has_enough_hits].tolist(),
                last[has_enough_hits].tolist(),
                strict=True,
            )

    def _nearest_template(
        self, packed_bigram_ids: bytes, size: int
    ) -> tuple[float, int, Template] | None:
        """Return (dice, overlap, template) for the best match, or None if below the threshold."""
        size_bounds = [size * self._least_ratio, size / self._least_ratio]
        low, high = np.searchsorted(self._sizes, size_bounds)
        if low == high:
            return None
        bigram_ids, counts = np.unique(
            np.frombuffer(packed_bigram_ids, np.int64), return_counts=True
        )
        overlap = np.minimum(self._counts[bigram_ids, low:high], counts[:, None]).sum(
            axis=0
        )
        dice = 2 * overlap / (size + self._sizes[low:high])
        best = dice.argmax()
        if dice[best] < self._min_dice:
            return None
        return float(dice[best]), int(overlap[best]), self._templates[low + best]
