"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

Two classifiers are trained on different views of a document. The content view has character n-grams
and word repetition rates. The metadata view has only crawl metadata: source, language, size and
layout. In each round both score the whole corpus, and the most confident predictions of each become
pseudo-labels for the other. Finally, both are calibrated and combined using held-out ground-truth
labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from portcullis.llm import words
from portcullis.llm.batches import (
    flatten_list_array,
    offsets_to_segment_ids,
    map_text_batches,
    apply_stream_udf,
    to_struct_array,
)
from portcullis.llm.training import (
    LogisticModel,
    calibrate,
    fit_logistic,
    sample_labels,
    sigmoid,
)
from portcullis.operators.lineage import materialize
from portcullis.operators.ranking import top_n_per_group

VIEWS = ("content", "metadata")
SCORES = ("score", "content_score", "metadata_score")

_PROFILE_BITS = 8
_CONTENT_FEATURES = 2**_PROFILE_BITS + 2
_METADATA_FEATURES = 512
_REGULARIZATION = {"content": 0.003, "metadata": 1.0}
_CALIBRATION_EVERY = 4
_LAYOUT_FIELDS = ("lines", "words", "markup", "bytes")
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each view pseudo-labels up to ``per_round`` documents per round, matching the class balance of
    the ground-truth labels and requiring a predicted probability of at least ``confidence``.
    The driver holds at most ``max_labelled + 2 * rounds * per_round`` examples.
    """

    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.9
    max_labelled: int = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, calibrations and received pseudo-label counts, plus the ensemble."""

    classifiers: dict[str, LogisticModel]
    calibrations: dict[str, LogisticModel]
    combination: LogisticModel
    n_pseudo_labels: dict[str, int]

    def judge(self, views: pa.StructArray) -> pa.Array:
        """Return the combined and per-view probabilities that each document is high quality."""
        logits = _apply_calibration(
            self.calibrations, _log_odds(self.classifiers, views)
        )
        scores = (self.combination.probabilities(logits), *sigmoid(logits).T)
        return to_struct_array(
            **{name: score.round(6) for name, score in zip(SCORES, scores)}
        )


def with_views(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with both feature ``views``, a few hundred bytes for any text length.

    Reads ``text``, ``lang``, ``source`` and ``n_chars``. Null is treated as a separate category.
    """
    layout_schema = ", ".join(f"{name} long" for name in _LAYOUT_FIELDS)
    page = col("page")

    def log_bucket(numerator: Column, denominator: Column | int, scale: int) -> Column:
        return floor(
            scale * log2((greatest(numerator, lit(0)) + 1.0) / (denominator + 1.0))
        )

    features = {
        "source": col("source"),
        "lang": col("lang"),
        "size": log_bucket(col("n_chars"), 0, scale=2),
        "lines": log_bucket(page["lines"], 0, scale=1),
        "line_length": log_bucket(page["bytes"], page["lines"], scale=2),
        "word_length": log_bucket(page["bytes"], page["words"], scale=8),
        "markup": log_bucket(page["markup"], page["bytes"], scale=3),
    }
    metadata = (
        pmod(F.hash(lit(name), features[name]), _METADATA_FEATURES) for name in features
    )
    views = struct(page["content"].alias("content"), array(*metadata).alias("metadata"))
    return documents.withColumn(
        "page",
        map_text_batches(_extract_content_features, f"content binary, {layout_schema}"),
    ).select("doc_id", views.alias("views"))


def fit_quality(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``labels.quality`` and the output of ``with_views``, which is read every round.

    Documents outside the label sample are treated as unlabelled, and duplicates count once.
    With no labels, every score is 0.5.
    """
    keyed_df = views.withColumn("key", xxhash64("views"))
    labelled_df = sample_labels(labels, "quality", views, config.max_labelled).join(
        keyed_df
    )
    examples = _deduplicate_examples(
        labelled_df.select("key", "views", "label").toArrow()
    )
    is_holdout = np.arange(len(examples)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    holdout = examples.filter(is_holdout)
    seed_set = examples.filter(~is_holdout)

    train_sets = dict.fromkeys(VIEWS, seed_set)
    classifiers = _fit_views(train_sets)
    positive_rate = pc.mean(seed_set["label"]).as_py()
    rounds = config.rounds if positive_rate not in (None, 0, 1) else 0
    # Deduplicate before ranking so that copies of one document cannot fill the whole quota.
    distinct_df = (
        materialize(keyed_df.select("key", "views").distinct()) if rounds else None
    )
    for _ in range(rounds):
        used_keys = np.concatenate(
            [table["key"].to_numpy() for table in (holdout, *train_sets.values())]
        )
        candidates = _select_pseudo_labels(distinct_df, classifiers, used_keys, config)
        if not len(candidates):
            break
        for teacher, student in (VIEWS, VIEWS[::-1]):
            for label, fraction in ((True, positive_rate), (False, 1 - positive_rate)):
                pseudo_labels = candidates.filter(
                    (pc.field("view") == teacher) & (pc.field("label") == label)
                )
                pseudo_labels = pseudo_labels[
                    : max(1, int(fraction * config.per_round))
                ].select(seed_set.column_names)
                pseudo_labels = _deduplicate_examples(pseudo_labels).cast(
                    seed_set.schema
                )
                train_sets[student] = pa.concat_tables(
                    [train_sets[student], pseudo_labels]
                )
        classifiers = _fit_views(train_sets)

    holdout_labels = holdout["label"].to_numpy()
    logits = _log_odds(classifiers, holdout["views"].combine_chunks())
    calibrations = {
        view: calibrate(logits[view][:, None], holdout_labels) for view in VIEWS
    }
    combination = calibrate(_apply_calibration(calibrations, logits), holdout_labels)
    n_pseudo_labels = {view: len(train_sets[view]) - len(seed_set) for view in VIEWS}
    return QualityModel(classifiers, calibrations, combination, n_pseudo_labels)


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with ``score``, ``content_score`` and ``metadata_score`` in [0, 1]."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.judge, _split_batches(batches))

    scores = apply_stream_udf(
        score_batches, ", ".join(f"{name} double" for name in SCORES), "views"
    )
    return views.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def cotrained_scores(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Fit a model and score the documents, reading the texts only once."""
    views = materialize(with_views(documents))
    return score_quality(views, fit_quality(views, labels, config))


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Return each text's content features, quantized to one byte each, and its layout counts."""
    text = words.utf8_bytes(texts)
    codes = text.codes
    spans = text.runs(~words.is_space(codes))
    n_words = np.diff(spans.bounds)
    features = [words.ngram_profiles(text, 3, _PROFILE_BITS)]
    hashes = spans.hashes(codes)
    for ngrams in (hashes, words.ngram_hashes(hashes, spans.bounds, 2)[0]):
        n_distinct = np.diff(words.distinct_per_segment(ngrams, spans.bounds)[1])
        features.append((n_words - n_distinct) / np.maximum(n_words, 1))
    content = (np.column_stack(features) * 255).round().astype(np.uint8)
    is_plain = (codes <= 0x20) | (codes >= 0x80) | ((codes | 0x20) - ord("a") < 26)
    return to_struct_array(
        content=pa.array([row.tobytes() for row in content], pa.binary()),
        lines=text.count(codes == ord("\n")),
        words=n_words,
        markup=text.count(~is_plain),
        bytes=np.diff(text.bounds),
    )


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch[start : start + _ROWS_PER_BATCH]


def _build_feature_matrix(views: pa.StructArray, view: str) -> np.ndarray:
    values = pc.struct_field(views, view)
    if view == "content":
        content = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
        return content.reshape(len(views), _CONTENT_FEATURES) / 255
    feature_indices, offsets = flatten_list_array(values)
    features = np.zeros((len(views), _METADATA_FEATURES), np.float32)
    features[offsets_to_segment_ids(offsets), feature_indices] = 1
    return features


def _log_odds(
    classifiers: dict[str, LogisticModel], views: pa.StructArray
) -> dict[str, np.ndarray]:
    return {
        view: classifiers[view].log_odds(_build_feature_matrix(views, view))
        for view in VIEWS
    }


def _apply_calibration(
    calibrations: dict[str, LogisticModel], logits: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [calibrations[view].log_odds(logits[view][:, None]) for view in VIEWS]
    )


def _fit_views(train_sets: dict[str, pa.Table]) -> dict[str, LogisticModel]:
    return {
        view: fit_logistic(
            _build_feature_matrix(table["views"].combine_chunks(), view),
            table["label"].to_numpy(),
            _REGULARIZATION[view],
        )
        for view, table in train_sets.items()
    }


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    """Return one example per key, in a deterministic order."""
    examples = examples.sort_by([("key", "ascending"), ("label", "ascending")])
    return examples.take(np.unique(examples["key"].to_numpy(), return_index=True)[1])


def _select_pseudo_labels(
    keyed_df: DataFrame,
    classifiers: dict[str, LogisticModel],
    used_keys: np.ndarray,
    config: CoTrainingConfig,
) -> pa.Table:
    """Return the top unused documents per ``view`` and ``label``, by descending confidence."""
    used_key_set = words.SortedHashSet(used_keys.view(np.uint64))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches):
            is_new = np.ones(len(batch), bool)
            is_new[
                used_key_set.find(
                    pc.struct_field(batch, "key").to_numpy().view(np.uint64)
                )[0]
            ] = False
            logits = _log_odds(classifiers, pc.struct_field(batch, "views"))
            yield to_struct_array(
                is_new=is_new, **{view: logits[view].round(6) for view in VIEWS}
            )

    schema = "is_new boolean, content double, metadata double"
    logits_by_view = create_map(
        *(part for view in VIEWS for part in (lit(view), f"outputs.{view}"))
    )
    confident_df = (
        keyed_df.withColumn(
            "outputs", apply_stream_udf(score_batches, schema, struct("key", "views"))
        )
        .filter("outputs.is_new")
        .select("key", "views", explode(logits_by_view).alias("view", "log_odds"))
        .withColumns({"label": col("log_odds") > 0, "certainty": F.abs("log_odds")})
        .filter(
            col("certainty") >= math.log(config.confidence / (1 - config.confidence))
        )
    )
    order_by = [desc("certainty"), asc("key")]
    candidates = top_n_per_group(
        confident_df, ["view", "label"], order_by, config.per_round
    ).toArrow()
    return candidates.sort_by([("certainty", "descending"), ("key", "ascending")])
