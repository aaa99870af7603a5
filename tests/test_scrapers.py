"""Tests for scraper detection at its production thresholds."""

import pytest

from portcullis.analyses import scrapers
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NON_BROWSER,
    make_enriched_log,
    make_product_view,
    make_request,
    make_requests,
    make_user_agent_rotation,
)


def test_scraper_session_requires_over_nine_browser_agents_in_one_day(spark):
    tenth_request_by_session = {
        "ten": {"agent": "tenth"},
        "missing agent": {"agent": None},
        "repeated agent": {"agent": "Browser/0"},
        "next day": {"agent": "tenth", "at": DAY},
        "allow-listed": {"agent": "tenth", "rule": "seo-crawler"},
        "no rule": {"agent": "tenth", "rule": None},
        "declared bot": {"agent": "tenth", "labels": [NON_BROWSER]},
        "no labels": {"agent": "tenth", "labels": None},
    }
    records = make_user_agent_rotation("", 12)
    for session, fields in tenth_request_by_session.items():
        records += [
            *make_user_agent_rotation(session, 9),
            make_request(session=session, **fields),
        ]
    flagged_sessions = scrapers.scraper_sessions(
        make_enriched_log(spark, records)
    ).collect()
    assert {row.c_session: row.user_agents for row in flagged_sessions} == {
        "ten": 10,
        "missing agent": 10,
    }


@pytest.fixture(scope="module")
def log(spark):
    return make_enriched_log(
        spark,
        [
            *make_user_agent_rotation("s", at=10 * MINUTE, uri="/start"),
            make_request(
                DAY - MINUTE, session="s", agent=None, uri="/start", rule="seo-crawler"
            ),
            *make_requests(4997, HOUR, session="s", agent="heavy"),
            *(
                make_product_view(name, HOUR, session="s", agent="heavy")
                for name in ("b", "a", "a", "")
            ),
            *make_requests(6, HOUR, agent="heavy"),
            make_product_view(
                "outside the session", 27 * HOUR, agent="heavy", day="2024/01/01"
            ),
            *make_requests(4999, HOUR, session="s", agent="at the limit"),
            make_product_view(
                "by a light agent", HOUR, session="s", agent="at the limit"
            ),
            *make_requests(4999, HOUR, session="s", agent=None),
            make_product_view("by no agent", HOUR, session="s", agent=None),
        ],
    )


@pytest.fixture(scope="module")
def detection(log):
    return scrapers.detect_scrapers(log)


def test_heavy_agent_requires_over_5000_scraper_requests(detection):
    heavy_agents = scrapers.heavy_scraper_agents(detection.activity).collect()
    assert {row.user_agent: row.num_requests for row in heavy_agents} == {
        "heavy": 5001,
        None: 5001,
    }


def test_agent_time_span_covers_all_requests_and_wraps_at_24_hours(detection):
    agents = scrapers.scraper_user_agents(detection.activity).collect()
    assert [row[2:] for row in agents] == [("heavy", 5008, 5001, 7, 2)]


def test_url_profiles_include_allowlisted_scraper_requests(log, detection):
    urls = scrapers.scraped_urls(log, detection.sessions).collect()
    profiles = {row.uri_c: row[3:] for row in urls}
    assert profiles["/start&"] == (11, ["2024/01/01"], 11, 1, 1, 0, 24)
    top_urls = scrapers.scraped_urls(log, detection.sessions, limit=1).collect()
    assert [row.uri_c for row in top_urls] == ["/&"]


@pytest.mark.parametrize(
    ("limit", "expected"), [(200_000, {"a", "b", None}), (2, {"a", "b"})]
)
def test_scraped_products_require_scraper_session_and_heavy_agent(
    log, detection, limit, expected
):
    agents = scrapers.heavy_agents(detection)
    products = scrapers.scraped_products(
        log, detection.sessions, agents, limit
    ).collect()
    assert len(products) == len(expected)
    assert {row.product for row in products} == expected
