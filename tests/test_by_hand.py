"""Boundary-case tests for jobs, using small inputs and manually computed expected results."""

import datetime as dt
from collections import Counter

import pytest

from portcullis.queries.registry import jobs_by_name
from tests.builders import (
    BUCKET_MS,
    DAY,
    HOUR,
    MINUTE,
    NON_BROWSER,
    RATE_LIMITED,
    START_MS,
    timestamp_at,
    make_product_view,
    make_request,
    make_requests,
    make_user_agent_rotation,
    write_tables,
)
from tests.comparing import to_sorted_rows


def naive_timestamp_at(offset_ms: int) -> dt.datetime:
    return timestamp_at(offset_ms).replace(tzinfo=None)


def date(day_of_month: int) -> dt.date:
    return dt.date(2024, 1, day_of_month)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its rows, ignoring order."""

    def assert_job_output(
        job_name, records, expected, columns=("*",), where="true", **tables
    ):
        data_dir = write_tables(tmp_path, requests_bc=records, **tables)
        result_df = (
            jobs_by_name()[job_name](spark, data_dir).filter(where).select(*columns)
        )
        assert Counter(map(repr, to_sorted_rows(result_df))) == Counter(
            map(repr, expected)
        )

    return assert_job_output


def test_log_quality_audit(check):
    duplicate = make_request(DAY - 1, ip=None)
    records = [
        duplicate,
        duplicate,
        make_request(DAY, day="2024/01/01", agent=None),
        make_request(None, labels=None),
    ]
    check("log_quality_audit", records, [("BC", "2024/01/01", 4, 1, 1, 1, 2, 0, 1, 1)])


def test_rate_threshold_sweep(check):
    records = [
        *make_requests(50, ip="a"),
        *make_requests(51, BUCKET_MS, ip="a"),
        *make_requests(99, ip="b"),
    ]
    records += make_requests(200, ip="listed", rule="seo-crawler")
    expected = [(50, 2, 2, 50, 0.25), (100, 0, 0, 0, 0.0)]
    check("rate_threshold_sweep", records, expected, where="threshold <= 100")


def test_repeat_offenders(check):
    records = [
        make_request(offset_ms, ip="a", **RATE_LIMITED)
        for offset_ms in (0, DAY - 1, DAY, 3 * DAY)
    ]
    records += [
        *make_requests(2, ip="one date", **RATE_LIMITED),
        make_request(DAY, ip="one date"),
    ]
    check("repeat_offenders", records, [("a", 4, 3, date(1), date(4), 2)])


def test_subnet_bursts(check):
    records = [
        *make_requests(400, ip="10.0.0.1"),
        make_request(BUCKET_MS - 1, ip="10.0.0.255"),
    ]
    records += [
        *make_requests(400, ip="10.0.1.1"),
        make_request(BUCKET_MS, ip="10.0.1.2"),
    ]
    check(
        "subnet_bursts",
        records,
        [("10.0.0.0/24", naive_timestamp_at(0), 401, 2, 400, True)],
    )


def test_login_attacks(check):
    login = {"uri": "/account/login", "method": "POST"}
    records = [
        make_request(n * MINUTE, ip=ip, **login) for ip in "ab" for n in range(20)
    ]
    records += [
        make_request(HOUR - 1, ip="a", action="BLOCK", **login),
        make_request(HOUR, ip="b", **login),
    ]
    records.append(make_request(ip="b", uri="/account/login"))
    check("login_attacks", records, [("BC", "a", naive_timestamp_at(0), 21, 20, 5)])


def test_rule_version_hits(check):
    versions = [
        (n, "r", timestamp_at(offset_ms), "BLOCK")
        for n, offset_ms in ((1, 10), (2, 20), (3, 20))
    ]
    records = [
        make_request(offset_ms, rule="r", action="BLOCK") for offset_ms in (9, 10, 20)
    ]
    records.append(make_request(19, rule="r"))
    expected = [("r", None, 1, 0, START_MS + 9), ("r", 1, 2, 1, START_MS + 19)]
    expected += [("r", 2, 0, 0, None), ("r", 3, 1, 0, START_MS + 20)]
    check("rule_version_hits", records, expected, rule_versions=versions)


def test_rule_change_impact_includes_only_versions_that_took_effect(check):
    start_offsets = {1: DAY, 2: DAY + HOUR, 3: DAY + HOUR}
    versions = [
        (version, "r", timestamp_at(offset_ms))
        for version, offset_ms in start_offsets.items()
    ]
    ip_by_offset = {
        0: "a",
        DAY: "b",
        DAY + HOUR: "b",
        2 * DAY: "c",
        2 * DAY + HOUR: "too late",
    }
    records = [
        make_request(offset_ms, rule="r", ip=ip)
        for offset_ms, ip in ip_by_offset.items()
    ]
    expected = [("r", 1, DAY, HOUR, 1, 1, 1, 1), ("r", 3, HOUR, DAY, 1, 2, 1, 0)]
    check("rule_change_impact", records, expected, rule_versions=versions)


def test_missed_probes(check):
    blocked_fields = {"action": "BLOCK", "rule": "attack-signatures"}
    records = [make_request(ip=ip, uri="/caught", **blocked_fields) for ip in "abc"]
    ips_by_path = {"/probe": "abcde", "/half": "abcdef", "/too few": "ab"}
    for path, ips in ips_by_path.items():
        records += [make_request(n, ip=ip, uri=path) for n, ip in enumerate(ips)]
    check("missed_probes", records, [("/probe", 5, 3, 5, 0, 5, START_MS + 4)])


def test_query_parameter_profile(check):
    records = [
        make_request(args="q=12&&%71=%C3%A9+x&q=12&q"),
        make_request(args="q=%C3+x", action="BLOCK"),
    ]
    records += [make_request(args="=a=b"), make_request(args="p=%EF%BF%BD&p=%+1")]
    expected = [
        ("q", 2, 1, 1, 4, 5, 0.4),
        ("", 1, 1, 0, 1, 3, 0.0),
        ("p", 1, 1, 1, 2, 3, 0.0),
    ]
    check("query_parameter_profile", records, [("BC", "/&", *row) for row in expected])


def test_scraper_traffic(check):
    records = [
        *make_user_agent_rotation("s"),
        *make_requests(5001, session="s", agent="Heavy", rule="seo-crawler"),
    ]
    records += make_requests(5000, session="s", agent="Nearly")
    records.append(make_request(DAY, session="s", agent="Heavy"))
    expected = [("Heavy", True)] * 5001 + [("Nearly", False)] * 5000
    columns = ("user_agent", "heavy_agent")
    check(
        "scraper_traffic", records, expected, columns, "user_agent NOT LIKE 'Browser%'"
    )


def test_scraper_traffic_by_network(check):
    networks = [
        (1, "10.0.0.0/8", "wide"),
        (3, "10.1.0.0/16"),
        (2, "10.1.0.0/16", "narrow"),
    ]
    records = [
        *make_user_agent_rotation("s", ip="10.1.255.255"),
        make_request(ip="10.2.0.0"),
        make_request(ip="11.0.0.0"),
    ]
    expected = [(2, "narrow", None, 10, 10, 1), (1, "wide", None, 1, 0, 1)]
    expected.append((None, None, None, 1, 0, 1))
    check("scraper_networks", records, expected, ip_networks=networks)


def test_block_candidates(check):
    records = make_user_agent_rotation("s", ip="listed") + [
        make_request(session="s", ip=ip) for ip in ("own", "shared")
    ]
    records += [
        make_request(DAY, session="s", ip="own"),
        make_request(session="shopper", ip="shared"),
    ]
    entries = [
        (1, "deny", "listed", timestamp_at(0)),
        (2, "deny", "own", timestamp_at(0), timestamp_at(1)),
    ]
    expected = [("own", 1, 1, 1, 0, True), ("shared", 1, 1, 1, 1, False)]
    check("block_candidates", records, expected, ip_list_entries=entries)


COUNTRY_ONLY_FILTER = """
    country IS NOT NULL AND signal_botdatacenter IS NULL
    AND coalesce(method, uri_c, user_agent) IS NULL
"""


def test_scraper_signatures(check):
    scraper_counts = {
        "exactly 90%": 90,
        "too mixed": 107,
        "exactly 1%": 2,
        "too rare": 1,
    }
    records = [
        r
        for country, count in scraper_counts.items()
        for r in make_user_agent_rotation("s", count, country=country)
    ]
    records += [
        *make_requests(10, country="exactly 90%"),
        *make_requests(12, country="too mixed"),
    ]
    expected = [("exactly 90%", 100, 90, 0.9), ("exactly 1%", 2, 2, 1.0)]
    columns = ("country", "num_requests", "num_scraped", "scraped_share")
    check("scraper_signatures", records, expected, columns, COUNTRY_ONLY_FILTER)


def test_signature_backtest(check):
    records = [
        *make_user_agent_rotation("s", country="old"),
        *make_user_agent_rotation("t", at=DAY, country="new"),
    ]
    records += [
        make_request(DAY, session="t", country="old"),
        *make_requests(3, 2 * DAY, country="old"),
    ]
    records.append(make_request(3 * DAY))
    columns = (
        "country",
        "num_scraped",
        "trial_requests",
        "trial_scraped",
        "trial_scraped_share",
    )
    check(
        "signature_backtest",
        records,
        [("old", 10, 4, 1, 0.25)],
        columns,
        COUNTRY_ONLY_FILTER,
    )


def test_scraped_catalog_coverage_by_category(check):
    articles = [(str(n), "brakes", None, 100 * n) for n in (1, 2, 3, 4)] + [("5", None)]
    records = [
        *make_user_agent_rotation("s"),
        *(make_product_view(n, session="s") for n in (2, 2, 99)),
        make_product_view(1),
    ]
    records.append(make_product_view(3, session="s", action="BLOCK"))
    expected = [("brakes", 4, 1, 0.25, 2, 200), (None, 1, 0, 0.0, 0, 0)]
    check("scraped_catalog_coverage", records, expected, catalog_articles=articles)


def test_product_rescrape_intervals(check):
    product_views = [(1, 0), (1, DAY - 1), (1, DAY), (1, 4 * DAY), (2, 0), (2, None)]
    records = [
        make_product_view(n, offset_ms, session="s", day="2024/01/01")
        for n, offset_ms in product_views
    ]
    records += make_user_agent_rotation("s")
    expected = [
        ("1", 3, date(1), date(5), 1, 3),
        ("2", 1, date(1), date(1), None, None),
    ]
    check("product_rescrape_intervals", records, expected)


def test_session_profiles(check):
    records = [
        make_request(session="s"),
        make_request(DAY, session="s", ip=None, args="rm=x"),
    ]
    records += [
        make_request(2 * DAY, session="s", labels=[NON_BROWSER]),
        make_request(session=""),
    ]
    check(
        "session_profiles", records, [("s", 2, 2, 1, 2, ["2024/01/01", "2024/01/02"])]
    )


def test_slow_rotating_sessions(check):
    records = [
        record
        for session in ("slow", "too slow")
        for record in make_user_agent_rotation(session, 9)
    ]
    records += [
        make_request(6 * DAY, session="slow", agent=None),
        *make_user_agent_rotation("fast"),
    ]
    records.append(make_request(7 * DAY, session="too slow", agent=None))
    check("slow_rotating_sessions", records, [("slow", "2024/01/07", 10)])


def test_page_transitions(check):
    records = [
        make_request(offset_ms, session="s", uri=f"/{page}")
        for offset_ms, page in enumerate("abaa")
    ]
    records += [records[1], make_request(DAY, session="s", uri="/next day")]
    expected = [("/a&", "/b&", 1, 0.5), ("/a&", "/a&", 1, 0.5), ("/b&", "/a&", 1, 1.0)]
    check("page_transitions", records, [(False, *row) for row in expected])


def test_shopper_friction_funnel(check):
    def make_journey(session, view_ms, basket_offsets, checkout_ms):
        basket_requests = [
            make_request(offset_ms, session=session, uri="/basket", args="rm=add")
            for offset_ms in basket_offsets
        ]
        checkout_request = make_request(checkout_ms, session=session, uri="/checkout")
        return [
            make_product_view(1, view_ms, session=session),
            *basket_requests,
            checkout_request,
        ]

    records = [
        *make_journey("buys", 1, (0, 2, 4), 3),
        *make_journey("ties", 1, (2,), 2),
    ]
    records += [
        *make_journey("stopped", 1, (1,), 2),
        make_request(2, session="stopped", **RATE_LIMITED),
    ]
    records += [
        *make_journey("scraper", 1, (2,), 3),
        *make_user_agent_rotation("scraper"),
    ]
    expected = [
        ("BC", None, None, 2, 2, 2, 1, 0),
        ("BC", "BLOCK", "rate-limit", 1, 1, 0, 0, 0),
    ]
    check("shopper_friction_funnel", records, expected)


def test_agent_threshold_sweep_counts_declared_non_browser_sessions(check):
    records = [
        *make_user_agent_rotation("ten"),
        *make_user_agent_rotation("nine", 9),
        *make_user_agent_rotation("person"),
    ]
    records += make_user_agent_rotation("declared", labels=[NON_BROWSER])
    reviewed_sessions = ("ten", "nine", "declared", "not in the log", "person")
    verdicts = [
        (n, session, session != "person", timestamp_at(0))
        for n, session in enumerate(reviewed_sessions)
    ]
    expected = [(9, 2, 1, 1, 2, 0.5, 1 / 3)]
    threshold_filter = "threshold = 9"
    check(
        "agent_threshold_sweep",
        records,
        expected,
        where=threshold_filter,
        session_verdicts=verdicts,
    )


def test_traffic_rollup(check):
    site_day = ("BC", "2024/01/01")
    expected = [(0, None, None, None, None, 3, 1), (1, "BC", None, None, None, 3, 1)]
    expected += [(2, *site_day, None, None, 3, 1), (3, *site_day, "ALLOW", None, 3, 1)]
    expected += [
        (4, *site_day, "ALLOW", None, 1, 1),
        (4, *site_day, "ALLOW", "Default_Action", 2, 1),
    ]
    check(
        "traffic_rollup",
        [make_request(), make_request(ip=None), make_request(rule=None)],
        expected,
    )


def test_hourly_traffic_mix(check):
    verified_bot = {"labels": ["bot:verified", NON_BROWSER]}
    records = [
        *make_user_agent_rotation("s", 11),
        make_request(session="s", **verified_bot),
        *make_requests(3, **verified_bot),
    ]
    records += [
        make_request(HOUR - 1, labels=[NON_BROWSER], action="BLOCK"),
        make_request(HOUR),
    ]
    expected = [("scraper", 12, 0, 12 / 16), ("verified_bot", 3, 0, 3 / 16)]
    expected.append(("declared_bot", 1, 1, 1 / 16))
    expected = [(naive_timestamp_at(0), *row) for row in expected] + [
        (naive_timestamp_at(HOUR), "other", 1, 0, 1.0)
    ]
    check("hourly_traffic_mix", records, expected)


def test_cross_site_addresses(check):
    bc_records = [make_request(ip=ip, action="BLOCK") for ip in ("open", "both")] + [
        make_request(ip="welcome")
    ]
    ecp_records = [
        *make_requests(2, ip="open"),
        make_request(ip="both"),
        make_request(ip="both", action="BLOCK"),
    ]
    expected = [("open", 1, 1, 2, 0, "ECP"), ("both", 1, 1, 2, 1, None)]
    check("cross_site_addresses", bc_records, expected, requests_ecp=ecp_records)


def test_bot_day_over_day(check):
    daily_counts = [("a", 0, 2), ("a", 1, 3), ("b", 2, 1)]
    batches = (
        make_requests(n, day * DAY, labels=[f"bot:name:{bot}"])
        for bot, day, n in daily_counts
    )
    records = [record for batch in batches for record in batch]
    expected = [
        ("a", date(2), 3, 2, "active", 1.5),
        ("a", date(3), 0, 3, "vanished", 0.0),
    ]
    check(
        "bot_day_over_day", records, [*expected, ("b", date(3), 1, 0, "appeared", None)]
    )


def test_crawler_impostors(check):
    records = [
        make_request(
            ip="real", agent="Crawler", labels=["bot:verified", "bot:name:crawler"]
        )
    ]
    records += [make_request(ip=ip, agent="Crawler") for ip in ("real", "fake")]
    records += [
        make_request(ip="fake", agent="Crawler", action="BLOCK"),
        make_request(ip="fake"),
    ]
    check("crawler_impostors", records, [("Crawler", "fake", "crawler", 2, 1)])


def test_agent_label_history(check):
    daily_bot_names = [(0, "a"), (2, "a"), (2, "a"), (2, "b"), (3, "b"), (5, "a")]
    records = [
        make_request(day * DAY, agent="Bot", labels=[f"bot:name:{name}"])
        for day, name in daily_bot_names
    ]
    expected = [("2024/01/01", "2024/01/04", "a"), ("2024/01/04", "2024/01/06", "b")]
    columns = ("from_day", "to_day", "bot_name")
    check(
        "agent_label_history", records, [*expected, ("2024/01/06", None, "a")], columns
    )
