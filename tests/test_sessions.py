"""Tests for the session and visit analyses on inputs small enough to verify by hand."""

from unittest import mock

import pytest

from portcullis.analyses import catalog, sessions
from tests.builders import (
    DAY,
    MINUTE,
    START_MS,
    make_enriched_log,
    make_product_view,
    make_request,
)


def test_cadence_deduplicates_requests_and_counts_null_as_an_agent(spark):
    agents_by_time = {0: "a", 100: None, 400: None, 1200: "a"}
    records = [
        make_request(offset_ms, session="s", agent=agent)
        for offset_ms, agent in agents_by_time.items()
    ]
    records += [{**records[1], "day": "2024/01/02"}, make_request(None, session="s")]
    (cadence,) = sessions.session_cadence(make_enriched_log(spark, records)).collect()
    assert (cadence.num_requests, cadence.median_gap_ms) == (4, 300)
    assert cadence.gap_variation == pytest.approx((260_000 / 3) ** 0.5 / 400)
    assert (cadence.agent_switches, cadence.ip_switches) == (2, 0)


def test_visit_ends_only_when_inactivity_exceeds_30_minutes(spark):
    records = [
        make_request(0, session="a", uri="/first"),
        make_request(30 * MINUTE, session="b"),
        make_request(60 * MINUTE, session="a"),
        make_request(90 * MINUTE + 1, session="a", uri=None),
    ]
    visits = (
        sessions.client_visits(make_enriched_log(spark, records))
        .orderBy("start_unixtime")
        .collect()
    )
    assert [visit.end_unixtime - START_MS for visit in visits] == [
        60 * MINUTE,
        90 * MINUTE + 1,
    ]
    assert [(visit.sessions, visit.entry_uri) for visit in visits] == [
        (2, "/first&"),
        (1, None),
    ]


def test_valid_referer_requires_strictly_earlier_request_in_same_session(spark):
    referer_fields = {"session": "s", "referer": "https://shop.example/page?x#y"}
    records = [
        make_request(0, session="other", uri="/page"),
        make_request(5, session="s", uri="/page"),
        *(make_request(offset_ms, **referer_fields) for offset_ms in (4, 5, 6, DAY)),
        make_request(0, session="s", referer="https://elsewhere.example/page"),
    ]
    assert sessions.forged_referers(make_enriched_log(spark, records)).collect() == [
        ("s", 4, 2, 0.5)
    ]


def test_country_hop_requires_change_within_10_minutes(spark):
    records = [
        make_request(0, session="proxy", country="DE"),
        make_request(MINUTE, session="proxy", country=None),
        make_request(10 * MINUTE, session="proxy", country="FR"),
        make_request(0, session="traveller", country="DE"),
        make_request(10 * MINUTE + 1, session="traveller", country="FR"),
    ]
    hops = sessions.session_country_hops(make_enriched_log(spark, records)).collect()
    assert hops == [("proxy", 2, 2, 1, 10 * MINUTE)]


def test_catalog_enumerations_span_slices_and_share_request_at_step_change(
    spark, as_if_large
):
    articles = [*range(100, 160), *range(157, 140, -2), *[7] * 12, *range(20, 29)]
    records = [
        make_product_view(article, offset_ms, session="s")
        for offset_ms, article in enumerate(articles)
    ]
    enumerations_df = catalog.catalog_walks(make_enriched_log(spark, records)).orderBy(
        "first_request_id"
    )
    assert enumerations_df.select(
        "step", "num_requests", "first_article", "last_article"
    ).collect() == [
        (1, 60, 100, 159),
        (-2, 10, 159, 141),
    ]


def test_client_window_has_one_row_per_bucket_with_interleaved_sessions(spark):
    records = [
        make_request(bucket * 30 * MINUTE, session=f"every-{period}", agent=None)
        for period in range(1, 12)
        for bucket in range(0, 24, period)
    ]
    window_fn = sessions.with_episode_start
    with mock.patch.object(
        sessions, "with_episode_start", side_effect=window_fn
    ) as window_spy:
        (visit,) = sessions.client_visits(make_enriched_log(spark, records)).collect()
    assert (visit.num_requests, visit.sessions) == (len(records), 11)
    assert window_spy.call_args.args[0].count() == 24
