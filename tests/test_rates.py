"""Tests for the request-rate rankings at their production thresholds."""

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from portcullis.analyses import rates
from portcullis.plans.reports import rate_limit_results
from portcullis.queries.inputs import main_log
from tests.builders import (
    BUCKET_MS,
    DAY,
    NON_BROWSER,
    RATE_LIMITED,
    make_enriched_log,
    make_request,
    make_requests,
)


def collect_request_counts(df, key_col: str) -> list[tuple]:
    return sorted((row[key_col], row.num_requests) for row in df.collect())


def test_blocked_rankings_count_only_blocks_by_selected_rules(spark):
    records = [
        *make_requests(2, ip="blocked", **RATE_LIMITED),
        make_request(ip="challenged", action="CAPTCHA", rule="rate-limit"),
        make_request(ip="other rule", action="BLOCK", rule="geo-block"),
    ]
    log_df = make_enriched_log(spark, records)
    assert collect_request_counts(rates.blocked_ips(log_df), "client_ip") == [
        ("blocked", 2)
    ]
    by_country_df = rates.top_blocked_identities(log_df, ["country"], ["geo-block"])
    assert collect_request_counts(by_country_df, "country") == [("DE", 1)]
    assert rates.top_blocked_identities(log_df, ["country"], []).isEmpty()


def test_fastest_ips_requires_over_400_requests_in_one_bucket(spark):
    records = [
        *make_requests(400, ip="at the limit"),
        *make_requests(401, BUCKET_MS - 1, ip="over it"),
        *make_requests(300, BUCKET_MS - 1, ip="cut in two"),
        *make_requests(300, BUCKET_MS, ip="cut in two"),
        *make_requests(500, ip="listed", rule="waf-whitelist"),
    ]
    assert collect_request_counts(
        rates.fastest_ips(make_enriched_log(spark, records)), "client_ip"
    ) == [("over it", 401)]


def test_fastest_bot_agents_requires_over_50_requests_and_non_browser_label(spark):
    counts_by_agent = {"at the limit": 50, "over it": 51, "ios-de-1.0.0": 51, None: 51}
    records = make_requests(51, agent="browser")
    for agent, count in counts_by_agent.items():
        records += make_requests(count, agent=agent, labels=[NON_BROWSER])
    fastest_df = rates.fastest_bot_agents(make_enriched_log(spark, records))
    assert collect_request_counts(fastest_df, "user_agent") == [("over it", 51)]


def test_ranking_limits_per_day_and_breaks_ties_by_code_point_with_nulls_last(spark):
    agents = [None, "\U0001f577", "\uffff", "a", "Z"]
    records = [
        make_request(offset_ms, agent=agent)
        for offset_ms in (0, DAY)
        for agent in agents
    ]
    records += [
        make_request(DAY, agent=None),
        make_request(DAY, agent="posted", method="POST"),
    ]
    log_df = make_enriched_log(spark, records)
    ranked_df = rates.top_request_bursts(
        log_df, ["user_agent"], 0, where="method = 'GET'", limit=3
    )
    assert {(row.day[-1], row.user_agent) for row in ranked_df.collect()} == {
        *(("1", agent) for agent in ("Z", "a", "\uffff")),
        *(("2", agent) for agent in (None, "Z", "a")),
    }


def test_combined_rankings_are_each_limited_to_1000_rows(spark):
    records = [
        make_request(ip=f"{n:04}", agent=f"{n:04}", **RATE_LIMITED) for n in range(1003)
    ]
    rankings_df = rate_limit_results(make_enriched_log(spark, records))
    summary_df = rankings_df.groupBy("result").agg(
        F.count("*"), F.max(coalesce("client_ip", "user_agent"))
    )
    assert [row[1:] for row in summary_df.collect()] == [(1000, "0999")] * 2


def test_ranking_uses_predicate_pushdown_column_pruning_and_partial_limit(
    spark, shop_dir, capsys
):
    rates.blocked_ips(main_log(spark, shop_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(action,BLOCK)" in plan
    assert "headers" not in plan
    assert "row_number(), 1000, Partial" in plan


def test_all_rankings_share_one_scan(spark, shop_dir, capsys):
    rate_limit_results(main_log(spark, shop_dir)).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_enrichment_uses_whole_stage_codegen(spark, shop_dir, capsys):
    main_log(spark, shop_dir).explain()
    assert "*(1) Project" in capsys.readouterr().out
