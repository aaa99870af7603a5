"""Tests that jobs with an exact SQL equivalent match their DuckDB reference queries."""

import pytest

from portcullis.queries.registry import jobs_by_name
from portcullis.queries.sql import statement_names
from tests.comparing import assert_results_equal, run_named_statement

JOBS = jobs_by_name()
JOBS_WITH_STATEMENTS = [name for name in JOBS if name in statement_names()]

# Jobs that must explicitly handle split or salted keys.
SPLITTING_JOBS = [
    "catalog_walks",
    "client_visits",
    "deduplicated_requests",
    "forged_referers",
    "ip_list_audit",
    "page_transitions",
    "rate_limit_leakage",
    "rule_version_hits",
    "scraper_traffic",
    "session_cadence",
]


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_dir, plans_run, name):
    expected = run_named_statement(name, awkward_dir)
    assert len(expected) > 0
    assert_results_equal(JOBS[name](spark, awkward_dir), expected)
    plans = plans_run()
    assert "Scan parquet" in plans
    assert not any(
        node in plans for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("name", SPLITTING_JOBS)
def test_job_matches_reference_sql_when_keys_are_split(
    spark, as_if_large, awkward_dir, name
):
    assert_results_equal(
        JOBS[name](spark, awkward_dir), run_named_statement(name, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["rate_limit_report", "scraper_report", "ingest_log_files"]
)
def test_daily_job_matches_reference_sql_on_shop_logs(spark, shop_dir, name):
    assert_results_equal(
        JOBS[name](spark, shop_dir), run_named_statement(name, shop_dir)
    )


def test_rate_limit_report_pushes_down_rule_filter(spark, awkward_dir, plans_run):
    JOBS["rate_limit_report"](spark, awkward_dir)
    assert "In(terminatingruleid, [Default_Action,rate-limit])" in plans_run()
