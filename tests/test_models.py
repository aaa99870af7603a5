"""Tests for ML jobs: exact values in deterministic columns and model quality on held-out data."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, reverse

from portcullis.models import (
    address_clusters,
    agent_classifier,
    anomalies,
    forecast,
    uri_templates,
)
from portcullis.models.session_classifier import classify_sessions
from portcullis.queries import models
from portcullis.queries.inputs import main_log
from portcullis.sources.frames import literal_frame
from portcullis.sources.logs import read_table
from portcullis.sources.snapshots import SnapshotStore
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    RATE_LIMITED,
    make_df,
    timestamp_at,
    make_enriched_log,
    make_request,
    make_requests,
)
from tests.comparing import assert_results_equal, run_named_statement


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (models.session_classifier, "session_labels"),
        (models.agent_category_classifier, "agent_labels"),
        (models.address_behaviour_clusters, "address_behaviour"),
        (models.hourly_traffic_forecast, "forecast_baseline"),
    ],
)
def test_deterministic_columns_match_reference_and_predictions_are_not_null(
    spark, awkward_dir, job, statement
):
    result = job(spark, awkward_dir).toArrow()
    expected = run_named_statement(statement, awkward_dir)
    assert len(expected) > 0
    assert_results_equal(result.select(expected.column_names), expected)
    assert result.columns[-1].null_count == 0


def test_session_classifier_meets_held_out_auc_without_label_leakage(
    spark, shop_dir, out_dir
):
    store = SnapshotStore(spark, out_dir)
    log_df = main_log(spark, shop_dir)
    verdicts_df = read_table(spark, shop_dir, "session_verdicts")
    rows = classify_sessions(log_df, verdicts_df, store).collect()
    test_rows = [row for row in rows if row.split == "test"]
    bot_scores = [row.score for row in test_rows if row.label]
    human_scores = [row.score for row in test_rows if not row.label]
    auc = mean((a > b) + (a == b) / 2 for a in bot_scores for b in human_scores)
    assert auc >= 0.8
    assert store.notes()[0].endswith(f"{len(test_rows)} test sessions: {auc:.3f}")
    assert all(0 <= row.score <= 1 for row in rows)

    # Flipping the test labels and reversing the session ID strings must not change any score.
    flipped_df = verdicts_df.withColumn(
        "automated", col("automated") != (col("verdict_id") % 5 == 0)
    )
    reversed_id_dfs = (
        df.withColumn("c_session", reverse("c_session")) for df in (log_df, flipped_df)
    )
    rescored_rows = classify_sessions(*reversed_id_dfs, store).collect()
    scores = {row.c_session: row.score for row in rows}
    assert {row.c_session[::-1]: row.score for row in rescored_rows} == pytest.approx(
        scores
    )


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.5), ([(1, "a", False, timestamp_at(0))], 0)]
)
def test_sessions_are_scored_with_little_or_no_training_data(
    spark, out_dir, verdicts, score
):
    log_df = make_enriched_log(
        spark, [make_request(session="a"), make_request(None, session="b")]
    )
    verdicts_df = make_df(spark, "session_verdicts", verdicts)
    scored_df = classify_sessions(log_df, verdicts_df, SnapshotStore(spark, out_dir))
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_agent_classifier_is_accurate_on_held_out_user_agents(spark, shop_dir, out_dir):
    predictions_df = models.agent_category_classifier(spark, shop_dir, out_dir)
    test_rows = predictions_df.filter("split = 'test'").collect()
    for is_bot in (False, True):
        matches = [
            row.predicted == row.label
            for row in test_rows
            if (row.label != "none") == is_bot
        ]
        assert len(matches) >= 30 and mean(matches) >= 0.8

    unseen_df = literal_frame(spark, [("Unheard LinkCheck/7.7",)], "user_agent string")
    store = SnapshotStore(spark, f"{out_dir}/models/agent-classifier")
    assert (
        agent_classifier.predict_categories(unseen_df, store).first().predicted
        == "link_checker"
    )


def test_clusters_are_compact_and_centroids_are_persisted(spark, shop_dir, out_dir):
    rows = models.address_behaviour_clusters(spark, shop_dir, out_dir).collect()
    features = np.array([[*np.log1p(row[1:4]), *row[4:6]] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [row.cluster for row in rows]
    cluster_ids, assignments, sizes = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [features[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), assignments]
    assert set(cluster_ids) <= set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).sum()

    stored_rows = sorted(
        SnapshotStore(spark, f"{out_dir}/models/address-clusters").read().collect()
    )
    assert [row.size for row in stored_rows] == list(sizes)
    assert np.array([row.centre for row in stored_rows]) == pytest.approx(centroids)


@pytest.mark.parametrize("volumes", [[1], [1, 1, 30]])
def test_small_input_yields_one_cluster_per_distinct_feature_vector(spark, volumes):
    records = [
        record
        for n, count in enumerate(volumes)
        for record in make_requests(count, ip=f"ip{n}")
    ]
    features_df = address_clusters.address_behaviour(make_enriched_log(spark, records))
    rows = address_clusters.cluster_addresses(features_df).collect()
    assert len(rows) == len(volumes)
    assert len({row.cluster for row in rows}) == len(set(volumes))


def test_forecast_mse_does_not_exceed_baseline(spark, shop_dir):
    rows = models.hourly_traffic_forecast(spark, shop_dir).collect()
    assert min(row.forecast for row in rows) >= 0
    forecast_mse = mean((row.forecast - row.actual) ** 2 for row in rows)
    assert forecast_mse <= mean((row.baseline - row.actual) ** 2 for row in rows)


def test_forecast_has_no_data_leakage_from_prediction_window(spark):
    def run_forecast(records):
        forecast_df = forecast.hourly_traffic_forecast(
            make_enriched_log(spark, records)
        )
        return forecast_df.drop("actual").orderBy("country", "hour_start").collect()

    history = [
        make_request(day * DAY + day % 2 * HOUR, session="s") for day in range(6)
    ]
    traffic_spike = [
        *make_requests(50, 4 * DAY, session="s"),
        make_request(5 * DAY, session="s", country="new"),
    ]
    expected = run_forecast(history)
    assert len(expected) == 48
    assert run_forecast(history + traffic_spike) == expected


def test_abuse_not_matched_by_any_rule_has_highest_anomaly_score(spark):
    rng = random.Random(5)
    shopper_records = [
        make_request(
            rng.randrange(HOUR),
            ip=f"ip{n}",
            session=f"s{n}",
            uri=f"/{view % 4}",
            referer="/",
        )
        for n in range(400)
        for view in range(rng.randint(1, 12))
    ]
    brute_force_records = [
        make_request(
            n * MINUTE,
            ip="guesser",
            session="g",
            uri="/login",
            referer="/",
            method="POST",
        )
        for n in range(12)
    ]
    edge_case_records = [
        make_request(None, ip="blocked", agent=None, uri=None, **RATE_LIMITED),
        make_request(ip=None),
    ]
    log_df = make_enriched_log(
        spark, shopper_records + brute_force_records + edge_case_records
    )
    scores = anomalies.address_anomaly_scores(log_df).collect()
    top_anomaly = max(scores, key=lambda row: row.score)
    assert (top_anomaly.client_ip, top_anomaly.reason, top_anomaly.anomalous) == (
        "guesser",
        "posts",
        True,
    )
    assert len(scores) == 402
    assert [row.client_ip for row in scores if row.described] == ["blocked"]
    assert sum(row.anomalous for row in scores) <= 6


def test_templates_keep_static_segments_and_parameterise_dynamic_segments(spark):
    static_paths = ["/api/v1/stock", "/api/v1/offers", "/", "", "no-slash"]
    dynamic_paths = [
        path
        for n in range(20)
        for path in (f"/guide/{n}/topic-{n}x", f"/static/f{n}x.css")
    ]
    records = [
        make_request(uri=path)
        for path in [*static_paths, *dynamic_paths, "/order/00c0ffee42", None] * 2
    ]
    templates_df = uri_templates.learned_uri_templates(
        make_enriched_log(spark, records)
    )
    assert {
        row.template: (row.num_paths, row.num_requests)
        for row in templates_df.collect()
    } == {
        **dict.fromkeys(["/guide/{number}/{name}", "/static/{name}.css"], (20, 40)),
        **dict.fromkeys([*static_paths, "/order/{id}"], (1, 2)),
    }


def test_frequent_paths_stay_literal_despite_many_rare_paths(spark):
    frequent_paths = ["/account/login", "/account/orders"]
    paths = [*frequent_paths * 500, *(f"/account/probe-{n}x" for n in range(1000))]
    templates_df = uri_templates.learned_uri_templates(
        make_enriched_log(spark, [make_request(uri=p) for p in paths])
    )
    assert {row.template: row.num_paths for row in templates_df.collect()} == {
        **dict.fromkeys(frequent_paths, 1),
        "/account/{name}": 1000,
    }


def test_learned_templates_apply_to_new_log(spark):
    templates_df = uri_templates.path_templates(
        make_enriched_log(spark, [make_request(uri="/order/17")])
    )
    new_log_df = make_enriched_log(
        spark, [make_request(uri=path) for path in ("/order/17", "/new", None)]
    )
    labelled_rows = uri_templates.with_template(new_log_df, templates_df).collect()
    assert [row.template for row in labelled_rows] == ["/order/{number}", "/new", None]


def test_learned_templates_reproduce_hardcoded_catalogue_rule(spark, shop_dir):
    rows = models.learned_uri_templates(spark, shop_dir).filter("site = 'BC'").collect()
    expected = {
        "/ersatzteile-verschleissteile/{name}/{name}",
        "/artikeldetails",
        "/account/login",
    }
    assert expected <= {row.template for row in rows}
    assert len(rows) < sum(row.num_paths for row in rows) / 20
    requests_with_uri_df = main_log(spark, shop_dir).filter("uri IS NOT NULL")
    assert sum(row.num_requests for row in rows) == requests_with_uri_df.count()
