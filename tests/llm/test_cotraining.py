"""Tests for the co-trained quality classifier on documents with held-out labels."""

from portcullis.llm import cotraining, queries
from portcullis.operators.lineage import checkpoint
from portcullis.sources.frames import literal_frame
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    count_row_occurrences,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_cotraining_learns_low_quality_pattern_absent_from_labels(spark, chance):
    # The low-quality text is synthetic. The unlabeled variant is identifiable only by its source.
    high_quality = [(generate_text(chance, 60), "library") for _ in range(300)]
    low_quality = [
        (generate_text(chance, 60, ["zx", "qq", "kj", "vv", "xq"]), "farm")
        for _ in range(100)
    ]
    unlabeled_low_quality = [
        (generate_text(chance, 60, ["th", "er", "on", "ou", "mm"]), "farm")
        for _ in range(200)
    ]
    rows = [
        (n, text, "en", source)
        for n, (text, source) in enumerate(
            high_quality + low_quality + unlabeled_low_quality
        )
    ]
    labels = literal_frame(
        spark, [(n, int(n < 300), 0) for n in range(200, 400)], LABELS_SCHEMA
    )
    views = checkpoint(cotraining.with_views(make_documents_df(spark, rows)))

    def fit_and_evaluate(rounds):
        model = cotraining.fit_quality(
            views, labels, cotraining.CoTrainingConfig(rounds, per_round=100)
        )
        scores = cotraining.score_quality(views, model).filter(
            "doc_id < 200 OR doc_id >= 400"
        )
        return model, count_row_occurrences(
            scores.selectExpr("doc_id < 200", "content_score >= 0.5")
        )

    _, baseline_confusion = fit_and_evaluate(rounds=0)
    model, cotrained_confusion = fit_and_evaluate(rounds=2)
    assert baseline_confusion[False, True] > 150
    assert cotrained_confusion == {(True, True): 200, (False, False): 200}
    assert all(0 < count <= 200 for count in model.n_pseudo_labels.values())


def test_duplicates_count_once_toward_pseudo_label_quota(spark, chance):
    # The low-quality text is synthetic.
    high_quality = [(generate_text(chance, 60), "library") for _ in range(120)]
    low_quality = [
        (generate_text(chance, 60, ["zx", "qq", "kj", "vv", "xq"]), "farm")
        for _ in range(120)
    ]
    rows = [
        (n, text, "en", source)
        for n, (text, source) in enumerate(high_quality + low_quality)
    ]
    duplicates = [
        (1000 + n, *row[1:]) for n, row in enumerate((rows[:20] + rows[-20:]) * 20)
    ]
    labels = literal_frame(
        spark, [(n, int(n < 120), 0) for n in range(20, 220)], LABELS_SCHEMA
    )
    views = checkpoint(
        cotraining.with_views(make_documents_df(spark, rows + duplicates))
    )
    config = cotraining.CoTrainingConfig(rounds=1, per_round=20)
    baseline_counts = cotraining.fit_quality(
        views.filter("doc_id < 1000"), labels, config
    ).n_pseudo_labels
    assert (
        cotraining.fit_quality(views, labels, config).n_pseudo_labels == baseline_counts
    )
    # The per-class quota is rounded down.
    assert baseline_counts == {"content": 19, "metadata": 19}


def test_scores_every_row_despite_missing_values(spark, chance):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(chance, 100_000)]),
        *[(None, None, None, None)] * 2,
    ]
    labels = [(doc_id, doc_id % 2, None) for doc_id in range(12)]
    labels += [(0, 1, None), (13, None, None), (None, 1, None), (999, 0, None)]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    config = cotraining.CoTrainingConfig(rounds=1)
    labels = literal_frame(spark, labels, LABELS_SCHEMA)
    scores = cotraining.cotrained_scores(input_df, labels, config).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for row in scores for score in row[1:])


def test_empty_labels_give_neutral_scores_and_empty_corpus_gives_no_rows(spark):
    labels = literal_frame(spark, [], LABELS_SCHEMA)
    scores = cotraining.cotrained_scores(make_documents_df(spark, ["a"]), labels)
    assert scores.collect() == [(0, 0.5, 0.5, 0.5)]
    assert (
        cotraining.cotrained_scores(make_documents_df(spark, []), labels).collect()
        == []
    )


def test_job_is_accurate_on_held_out_labels(spark, shop_dir):
    labels = queries.read_table(spark, shop_dir, "labels")
    held_out = (
        queries.cotrained_quality(spark, shop_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = count_row_occurrences(held_out, "quality", "kept")
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
