"""Score toxicity with a k-nearest-neighbour (k-NN) vote over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors, using a block-max inverted
index. Abuse is often a few words in a long text, so over the full vocabulary the nearest examples
would only share its topic. As is standard for this classifier (Yang and Pedersen, 1997), the terms
are therefore chosen by supervised feature selection. Terms are words and word stems; there is no
built-in blocklist.

Cosine similarity cannot distinguish a long text with one selected term from a text full of them,
so the toxic vote share is weighted by the density of those terms. The raw score is calibrated by
cross-validation, with term selection repeated in each fold so that spurious terms do not inflate
the held-out scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from portcullis.functions.aggregates import sum_if
from portcullis.llm import words
from portcullis.llm.batches import (
    flatten_list_array,
    to_list_array,
    offsets_to_segment_ids,
    map_text_batches,
    to_struct_array,
    text_slices,
    with_fields,
)
from portcullis.llm.block_max import BlockMaxIndex, SparseRows
from portcullis.llm.jaccard import shingle_sets
from portcullis.llm.training import LogisticModel, calibrate, sample_labels
from portcullis.operators.lineage import materialize
from portcullis.operators.ranking import top_n_per_group

THRESHOLD = 0.5

_STEM_LETTERS = (3, 5, 7)
_N_FOLDS = _NO_FOLD = 5
_MAX_EVIDENCE_EXAMPLES = 3
_MASS_UNITS = 1000
_COUNTING_SLICE_BYTES = 2**20

# A term must be this many times as frequent in toxic examples, at a significance level of 0.001.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 10.83

# Prior weight for "clean" in every vote, so that a few distant neighbours cannot decide it.
_PRESUMPTION = 0.5

# Length smoothing added to every word count, so that one term cannot dominate a short text.
_EXTRA_WORDS = 30

_FIELDS = {
    "score": "double",
    "evidence": "array<struct<doc_id long, toxic boolean, similarity double>>",
}


class KnnVote(NamedTuple):
    """Each text's nearest examples, their zero-padded similarities and a raw score in [0, 1]."""

    examples: np.ndarray
    cosines: np.ndarray
    outcome: np.ndarray


class NeighbourIndex:
    """Inverted index of labelled examples over the terms with a non-zero ``idf``."""

    def __init__(
        self,
        frequencies: SparseRows,
        idf: np.ndarray,
        doc_ids: np.ndarray,
        toxic: np.ndarray,
    ) -> None:
        vectors, densities = frequencies.unit_vectors(idf)
        # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
        non_empty = np.flatnonzero(densities)
        by_weight = np.lexsort(
            (-vectors.weights, offsets_to_segment_ids(vectors.bounds))
        )
        top_entries = by_weight[vectors.bounds[non_empty]]
        order = non_empty[
            np.lexsort((-vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        self.doc_ids = doc_ids[order]
        self.toxic = toxic[order]
        self._idf = idf
        self._index = BlockMaxIndex(vectors.take(order), len(idf))
        self._usual_density = (
            np.median(densities[order][self.toxic]) if self.toxic.any() else 1.0
        )

    def vote(self, frequencies: SparseRows, k: int) -> KnnVote:
        """Compute each text's k-NN vote, weighting neighbours by (1 - cosine distance) ** 2."""
        vectors, densities = frequencies.unit_vectors(self._idf)
        examples = np.zeros((len(vectors), k), np.int64)
        cosines = np.zeros((len(vectors), k))
        for row in np.flatnonzero(densities):
            entries = slice(*vectors.bounds[row : row + 2])
            hits, scores = self._index.nearest(
                vectors.terms[entries], vectors.weights[entries], k
            )
            examples[row, : len(hits)], cosines[row, : len(hits)] = hits, scores
        votes = cosines**2
        toxic_votes = votes * np.append(self.toxic, False)[examples]
        share = toxic_votes.sum(axis=1) / (votes.sum(axis=1) + _PRESUMPTION)
        return KnnVote(
            examples, cosines, share * densities / (densities + self._usual_density)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted state that a task needs to score texts. Without a ``calibration`` every score is 0."""

    terms: words.SortedHashSet
    neighbours: NeighbourIndex
    k: int
    calibration: LogisticModel | None

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and ``evidence`` for each text."""
        frequencies = term_frequencies(texts, self.terms)
        examples, cosines, scores = self.neighbours.vote(frequencies, self.k)
        if self.calibration:
            scores = self.calibration.probabilities(scores[:, None])
        top_hits = np.nonzero(cosines[:, :_MAX_EVIDENCE_EXAMPLES])
        evidence = to_struct_array(
            doc_id=self.neighbours.doc_ids[examples[top_hits]],
            toxic=self.neighbours.toxic[examples[top_hits]],
            similarity=cosines[top_hits].round(9),
        )
        offsets = np.searchsorted(top_hits[0], np.arange(len(texts) + 1))
        return to_struct_array(score=scores, evidence=to_list_array(evidence, offsets))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled in the ``toxic`` column of ``labels``.

    The model holds a sample of at most ``max_examples`` with at most ``max_terms`` terms, which
    limits the data sent to each executor. Exact and near duplicates count as one example. Document
    frequencies are computed over all documents. With no toxic examples, nothing scores as toxic.
    """
    examples = materialize(_sample_examples(documents, labels, max_examples))
    selected = _select_terms(examples, max_terms).toArrow()
    hashes = selected["term"].to_numpy().view(np.uint64)
    terms = words.SortedHashSet(hashes)
    idf_by_fold = np.zeros((_N_FOLDS + 1, len(terms)))
    idf_by_fold[selected["left_out"].to_numpy(), terms.find(hashes)[1]] = 1
    idf_by_fold *= _inverse_document_frequencies(documents, terms)

    table, frequencies = _collect_examples(examples, terms)
    doc_ids, toxic, folds = (
        table[name].to_numpy() for name in ("doc_id", "label", "fold")
    )

    def build_index_excluding(fold: int) -> NeighbourIndex:
        rows = np.flatnonzero(folds != fold)
        return NeighbourIndex(
            frequencies.take(rows), idf_by_fold[fold], doc_ids[rows], toxic[rows]
        )

    held_out_scores = np.zeros((len(table), 1))
    for fold in range(_N_FOLDS):
        rows = np.flatnonzero(folds == fold)
        held_out_scores[rows, 0] = (
            build_index_excluding(fold).vote(frequencies.take(rows), k).outcome
        )
    calibration = calibrate(held_out_scores, toxic) if toxic.any() else None
    return ToxicityModel(terms, build_index_excluding(_NO_FOLD), k, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of being toxic, and the nearest examples as ``evidence``.

    Only the text column is read. A text with no selected terms, including an empty or null one,
    has no evidence and gets the calibrated score for zero toxic votes.
    """
    return with_fields(documents, model.judge, _FIELDS)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below the threshold."""
    packed = documents.select("text", struct("*").alias("row"))
    return (
        score_toxicity(packed, model).filter(col("score") < threshold).select("row.*")
    )


def term_frequencies(texts: pa.Array, terms: words.SortedHashSet) -> SparseRows:
    """Compute (1 + ln(count)) / sqrt(smoothed word count) for the given terms in each text."""
    hashes, text_ids, n_words = _extract_terms(texts)
    matches, term_ids = terms.find(hashes)
    keys, counts = np.unique(
        text_ids[matches] * len(terms) + term_ids, return_counts=True
    )
    rows, term_ids = np.divmod(keys, max(1, len(terms)))
    weights = (1 + np.log(counts)) / np.sqrt(n_words[rows] + _EXTRA_WORDS)
    return SparseRows(
        term_ids, weights, np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the text index of each, and the word count per text."""
    text = words.code_points(texts)
    letters = words.fold_case(text.codes)
    spans = text.runs(letters != 0)
    text_ids = offsets_to_segment_ids(spans.bounds)
    hashes = [spans.hashes(letters)]
    hash_text_ids = [text_ids]

    word_indices = np.arange(len(text_ids))
    stems = np.zeros(len(text_ids), np.uint64)
    n_hashed = 0
    for stem_length in _STEM_LETTERS:
        is_longer = spans.ends[word_indices] - spans.starts[word_indices] > stem_length
        word_indices = word_indices[is_longer]
        stems = stems[is_longer]
        for position in range(n_hashed, stem_length):
            stems = words.mix64(stems + letters[spans.starts[word_indices] + position])
        n_hashed = stem_length
        hashes.append(stems)
        hash_text_ids.append(text_ids[word_indices])
    return np.concatenate(hashes), np.concatenate(hash_text_ids), np.diff(spans.bounds)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their ``label`` and ``fold``, deduplicated by label and MinHash."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, n=5)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        return pa.array(min_hashes * (np.diff(offsets) > 0))

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return (
        sample_labels(labels, "toxic", texts, max_examples)
        .join(texts)
        .withColumn("min_hash", map_text_batches(compute_min_hashes, "long"))
        .groupBy("min_hash", "label")
        .agg(F.min(struct("text", "doc_id")).alias("first"))
        .select(
            "min_hash", "label", "first.*", pmod("min_hash", _N_FOLDS).alias("fold")
        )
    )


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each slice of examples by ``term`` and ``cell``.

    ``holders`` is the document frequency and ``mass`` is the fixed-point sum of 1 + ln(count).
    """
    for batch in batches:
        batch = batch.sort_by("cell")
        for rows in text_slices(batch["text"], _COUNTING_SLICE_BYTES):
            hashes, text_ids, _ = _extract_terms(batch["text"][rows])
            postings = hashes + text_ids.view(np.uint64)
            _, first_indices, counts = np.unique(
                postings, return_index=True, return_counts=True
            )
            columns = {
                "term": hashes[first_indices].view(np.int64),
                "cell": batch["cell"][rows].take(text_ids[first_indices]),
                "mass": ((1 + np.log(counts)) * _MASS_UNITS).astype(np.int64),
            }
            grouped = pa.table(columns).group_by(["term", "cell"], use_threads=False)
            stats = grouped.aggregate([("mass", "sum"), ("mass", "count")])
            yield from stats.rename_columns(
                ["term", "cell", "mass", "holders"]
            ).to_batches()


def _select_terms(examples: DataFrame, max_terms: int) -> DataFrame:
    """Select the most discriminative terms for each ``left_out`` fold and for the full sample.

    Terms are ranked by the log-likelihood ratio of their rates per toxic and per clean example
    (Dunning, 1993). Masses are summed as integers, so the result is independent of summation order.
    """
    cells = examples.select(
        "text", (2 * col("fold") + col("label").cast("int")).alias("cell")
    )

    def sum_by_left_out_fold(column: str, label: int) -> Column:
        cell = col("cell")
        filters = (
            (cell % 2 == label) & (cell != 2 * fold + label)
            for fold in range(_N_FOLDS + 1)
        )
        return array(*(sum_if(condition, column) for condition in filters))

    sizes = (
        cells.groupBy("cell")
        .count()
        .agg(*(sum_by_left_out_fold("count", n) for n in (0, 1)))
    )
    n_clean, n_toxic = (lit(counts)[col("left_out")] for counts in sizes.first())
    clean, toxic = (
        col(name)[col("left_out")] / _MASS_UNITS for name in ("clean", "toxic")
    )
    g_statistic = 2 * (
        _log_likelihood(toxic, n_toxic)
        + _log_likelihood(clean, n_clean)
        - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    terms = (
        cells.mapInArrow(
            _aggregate_term_stats, "term long, cell long, mass long, holders long"
        )
        .repartition("term")
        .groupBy("term")
        .agg(
            sum_by_left_out_fold("mass", 0).alias("clean"),
            sum_by_left_out_fold("mass", 1).alias("toxic"),
            sum_by_left_out_fold("holders", 1).alias("holders"),
        )
        .select(
            "term", "clean", "toxic", posexplode("holders").alias("left_out", "holders")
        )
        .filter((col("holders") > 1) & (toxic * n_clean > _MIN_LIFT * clean * n_toxic))
        .select("left_out", "term", g_statistic.alias("g"))
        .filter(col("g") >= _MIN_G_STATISTIC)
    )
    return top_n_per_group(terms, ["left_out"], [desc("g"), asc("term")], max_terms)


def _log_likelihood(mass: Column, n_examples: Column) -> Column:
    return zeroifnull(mass * log(try_divide(mass, n_examples)))


def _inverse_document_frequencies(
    documents: DataFrame, terms: words.SortedHashSet
) -> np.ndarray:
    """Compute smoothed IDF over the corpus: 1 + ln((1 + documents) / (1 + document frequency))."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for rows in text_slices(batch["text"]):
                np.add.at(counts, term_frequencies(batch["text"][rows], terms).terms, 1)
        yield pa.record_batch({"number": np.arange(len(counts)), "count": counts})

    texts = documents.select(col("text").cast("string"))
    totals = (
        texts.mapInArrow(count_docs, "number long, count long")
        .groupBy("number")
        .sum("count")
    )
    counts = np.zeros(len(terms) + 1)
    term_ids, sums = totals.toArrow().columns
    counts[term_ids.to_numpy()] = sums.to_numpy()
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _collect_examples(
    examples: DataFrame, terms: words.SortedHashSet
) -> tuple[pa.Table, SparseRows]:
    """Collect the examples in a deterministic order, replacing their text with term frequencies."""

    def vectorize(texts: pa.Array) -> pa.Array:
        frequencies = term_frequencies(texts, terms)
        return to_struct_array(
            terms=to_list_array(frequencies.terms.astype(np.int32), frequencies.bounds),
            weights=to_list_array(frequencies.weights, frequencies.bounds),
        )

    fields = {"terms": "array<int>", "weights": "array<double>"}
    table = with_fields(examples, vectorize, fields).drop("text").toArrow()
    table = table.sort_by([("min_hash", "ascending"), ("label", "ascending")])
    (term_ids, offsets), (weights, _) = flatten_list_array(
        table["terms"]
    ), flatten_list_array(table["weights"])
    return table, SparseRows(term_ids, weights, offsets)
