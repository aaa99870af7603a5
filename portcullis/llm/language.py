"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a binary classifier on character
n-grams. The predicted language is the one whose codeword is nearest to the classifier outputs,
which tolerates a few bit errors. Distance is loss-weighted (Escalera, Pujol and Radeva, 2010): it
sums the exponential loss of each bit, weighted by that bit's accuracy for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from portcullis.llm import words
from portcullis.llm.batches import (
    flatten_list_array,
    prepare_workers,
    to_struct_array,
    text_slices,
    with_fields,
)
from portcullis.sources.frames import literal_frame

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_ORDER = 3
_FEATURE_BITS = 13
_EXAMPLES_PER_TASK = 1024
_RIDGE_PENALTY = 0.3
_LARGEST_EXHAUSTIVE_CODE = 7

# Softmax inverse temperature: a codeword that is nearer by 0.5 is about 20 times as likely.
_SHARPNESS = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape
    (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def distances(self, outputs: np.ndarray) -> np.ndarray:
        """Return the loss-weighted distance from each row of outputs to each codeword."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        pos_weights = bit_weights * (self.codewords > 0)
        neg_weights = bit_weights * (self.codewords < 0)
        return np.exp(-outputs) @ pos_weights.T + np.exp(outputs) @ neg_weights.T


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language. Any two differ in at least half of their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and the
    rows of a Hadamard matrix otherwise.
    """
    if n_languages <= _LARGEST_EXHAUSTIVE_CODE:
        rows = (1 << np.arange(n_languages)) >> 1
        n_bits = 2**n_languages // 2
    else:
        rows = np.arange(n_languages)
        n_bits = 1 << (n_languages - 1).bit_length()
    parities = np.bitwise_count(rows[:, None] & np.arange(1, n_bits)) % 2
    return 1 - 2 * parities.astype(np.float32)


def fit_languages(examples: DataFrame, max_examples: int = 16_000) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``, ignoring rows where either is null.

    Training uses a deterministic sample of at most ``max_examples`` distinct texts, with an equal
    quota per language. Each task fits all bit classifiers by ridge regression on one partition of
    the sample, and the weights are averaged across partitions (Zhang, Duchi and Wainwright, 2013).
    """
    prepare_workers(examples.sparkSession)
    labelled = examples.select(*(col(name).cast("string") for name in ("lang", "text")))
    labelled = labelled.filter(col("lang").isNotNull())
    counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, max_examples)} languages"
        )

    codebook = codewords(len(counts))
    weights = np.zeros((2**_FEATURE_BITS, codebook.shape[1]), np.float32)
    correct_counts = np.ones_like(codebook)
    if len(counts) > 1:

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _fit_bit_classifiers(batches, codebook)

        partial_models = (
            _stratified_sample(labelled, counts, max_examples // len(counts))
            .groupBy("part")
            .applyInArrow(
                fit_partition, "weights array<float>, times_right array<float>"
            )
            .toArrow()
        )
        weights += _sum_matrices(partial_models["weights"], weights.shape) / max(
            1, len(partial_models)
        )
        correct_counts += _sum_matrices(partial_models["times_right"], codebook.shape)
    return LanguageModel(list(counts), codebook, weights, correct_counts)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Only ``text`` is read. A prediction is ambiguous if the second-nearest codeword is less than
    ``min_margin`` farther away; ties are broken alphabetically. Texts that are null or contain no
    letters get ``und``, a score of 0 and ``ambiguous`` set, as do all texts if the model is empty.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        profiles, has_letters = _ngram_profiles(texts)
        distances = model.distances((profiles @ model.weights).astype(np.float64))
        can_predict = has_letters & bool(model.languages)
        margins = distances - distances.min(axis=1, keepdims=True, initial=np.inf)
        nearest = margins.argmin(axis=1) if model.languages else 0
        return to_struct_array(
            lang_pred=labels.take(np.where(can_predict, nearest, len(labels) - 1)),
            score=(
                can_predict / np.exp(-_SHARPNESS * margins).sum(axis=1).clip(min=1)
            ).round(4),
            ambiguous=~can_predict | ((margins < min_margin).sum(axis=1) > 1),
        )

    fields = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    return with_fields(documents, predict, fields)


def _ngram_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character n-gram profile and whether it contains any letters.

    Runs of non-letters between words are collapsed into a single separator.
    """
    text = words.code_points(texts)
    letters = words.fold_case(text.codes, digits=False)
    is_letter = letters != 0
    selection = is_letter | np.roll(is_letter, 1)
    selection[text.bounds[1:] - 1] = True
    selection = np.flatnonzero(selection)
    normalised = words.Characters(
        letters[selection], np.searchsorted(selection, text.bounds)
    )
    return (
        words.ngram_profiles(normalised, _MAX_ORDER, _FEATURE_BITS),
        text.count(is_letter) > 0,
    )


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the lowest-hash texts per language into partitions that each cover every language."""
    partition_quota = _EXAMPLES_PER_TASK // len(counts)
    n_partitions = math.ceil(min(quota, max(counts.values())) / partition_quota)
    oversample_size = 1.5 * quota + 20
    sampling_rates = literal_frame(
        labelled.sparkSession,
        [
            (lang, lang_id, oversample_size / count)
            for lang_id, (lang, count) in enumerate(counts.items())
        ],
        "lang string, number int, rate double",
    )
    sample_key = pmod(xxhash64("text"), 2**52) / 2**52
    lang_window = Window.partitionBy("number")
    n_lang_splits = ceil(F.count("*").over(lang_window) / partition_quota)
    return (
        labelled.join(broadcast(sampling_rates), "lang")
        .filter(col("text").isNotNull() & (sample_key < col("rate")))
        .select("number", "text")
        .distinct()
        .withColumn("rank", row_number().over(lang_window.orderBy(sample_key, "text")))
        .filter(col("rank") <= quota)
        .withColumn(
            "parts",
            sequence(col("rank") % n_lang_splits, lit(n_partitions - 1), n_lang_splits),
        )
        .select("number", "text", explode("parts").alias("part"))
    )


def _fit_bit_classifiers(
    batches: Iterator[pa.RecordBatch], codebook: np.ndarray
) -> pa.RecordBatch:
    """Fit the weights of each bit and count its correct leave-one-out predictions per language."""
    profiles, lang_ids = [], []
    for batch in batches:
        profiles += [
            _ngram_profiles(batch["text"][rows])[0]
            for rows in text_slices(batch["text"])
        ]
        lang_ids.append(batch["number"].to_numpy())
    profiles = np.concatenate(profiles)
    lang_ids = np.concatenate(lang_ids)
    targets = codebook[lang_ids]
    gram_inverse = np.linalg.inv(
        profiles @ profiles.T + _RIDGE_PENALTY * np.eye(len(targets))
    )
    dual_coefs = (gram_inverse @ targets).astype(np.float32)
    loo_predictions = targets - dual_coefs / np.diag(gram_inverse)[:, None]
    correct_counts = np.zeros_like(codebook)
    np.add.at(correct_counts, lang_ids, loo_predictions * targets > 0)
    return pa.record_batch(
        {
            "weights": [(profiles.T @ dual_coefs).ravel()],
            "times_right": [correct_counts.ravel()],
        }
    )


def _sum_matrices(matrices: pa.ChunkedArray, shape: tuple[int, int]) -> np.ndarray:
    return (
        flatten_list_array(matrices)[0]
        .reshape(len(matrices), *shape)
        .sum(axis=0, dtype=np.float64)
    )
