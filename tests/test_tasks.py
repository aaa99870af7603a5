"""Tests that larger inputs increase task count rather than task size."""

import pytest

from portcullis.operators.lookups import BROADCAST_BYTES_SETTING
from portcullis.operators.tasks import TASK_BYTES_SETTING, small_tasks
from portcullis.queries.logs import merge_late_deliveries
from portcullis.queries.reports import (
    dispatch_load_calls,
    refresh_stale_reports,
    scraper_report,
)
from portcullis.queries.sessions import client_visits
from portcullis.queries.streams import stream_captcha_outcomes
from tests.builders import (
    DAY,
    HOUR,
    RATE_LIMITED,
    configured,
    make_delivered_line,
    timestamp_at,
    make_request,
    make_user_agent_rotation,
    write_tables,
)
from tests.comparing import assert_results_equal, run_named_statement

# Make a directory of tiny files count as many times the target input size per task.
TINY_TASKS_CONF = {
    TASK_BYTES_SETTING: "8k",
    "spark.sql.files.openCostInBytes": "8k",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_max_rows_per_task(stages: list[dict], metric_name: str) -> float:
    return max(
        metric["Value"] / stage["Stage Info"]["Number of Tasks"]
        for stage in stages
        for metric in stage["Stage Info"]["Accumulables"]
        if metric["Name"] == f"internal.metrics.{metric_name}"
    )


def test_small_tasks_restores_spark_conf_on_error(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1GB"}):
        original_conf = spark.conf.getAll
        with pytest.raises(KeyError), small_tasks(spark.range(100, numPartitions=50)):
            raise KeyError
        assert spark.conf.getAll == original_conf


def test_client_visits_limits_rows_per_task(spark, events, tmp_path):
    for hour in range(20):
        records = [make_request(hour * HOUR + n, ip=f"192.0.2.{n}") for n in range(200)]
        data_dir = write_tables(tmp_path, requests_bc=records)
    with configured(spark, TINY_TASKS_CONF):
        visits = client_visits(spark, data_dir).toArrow()
    assert (
        get_max_rows_per_task(events("StageCompleted"), "shuffle.write.recordsWritten")
        <= 1000
    )
    assert_results_equal(visits, run_named_statement("client_visits", data_dir))


def test_captcha_outcomes_avoids_ledger_sort_and_limits_rows_per_task(
    spark, events, tmp_path
):
    def make_daily_requests(day: int) -> list[dict]:
        follow_up_requests = (make_request(day * DAY + n) for n in range(1, 200))
        return [make_request(day * DAY, action="CAPTCHA"), *follow_up_requests]

    data_dir = write_tables(
        tmp_path,
        requests_bc=[row for day in range(20) for row in make_daily_requests(day)],
    )
    with configured(spark, TINY_TASKS_CONF):
        outcomes = stream_captcha_outcomes(spark, data_dir).toArrow()
    plans = (event["physicalPlanDescription"] for event in events("SQLExecutionStart"))
    (write_plan,) = (
        plan for plan in plans if "InsertInto" in plan and "/ledger," in plan
    )
    assert ") Sort" not in write_plan
    assert (
        get_max_rows_per_task(events("StageCompleted"), "shuffle.write.recordsWritten")
        <= 2000
    )
    assert_results_equal(
        outcomes, run_named_statement("stream_captcha_outcomes", data_dir)
    )


def test_dispatch_load_calls_limits_rows_per_task(spark, events, tmp_path):
    for hour in range(20):
        records = [make_request(hour * HOUR + n, ip=f"192.0.2.{n}") for n in range(200)]
        write_tables(
            tmp_path, requests_bc=[*records, make_request(hour * HOUR, **RATE_LIMITED)]
        )
    data_dir = write_tables(
        tmp_path, load_calls=[(1, timestamp_at(DAY), "r", "BC", "2024-01-01", False)]
    )
    with configured(spark, TINY_TASKS_CONF):
        responses = dispatch_load_calls(spark, data_dir).toArrow()
    assert (
        get_max_rows_per_task(events("StageCompleted"), "shuffle.write.recordsWritten")
        <= 1000
    )
    assert_results_equal(
        responses, run_named_statement("dispatch_load_calls", data_dir)
    )


def test_merge_late_deliveries_limits_rows_per_task(spark, events, tmp_path):
    existing_record = make_request(0)
    write_tables(tmp_path, requests_bc=[existing_record])
    for hour in range(20):
        records = enumerate(
            [existing_record, *(make_request(hour * HOUR + n) for n in range(200))], 1
        )
        lines = [
            make_delivered_line(record, DAY, f"{hour}.json", line_no)
            for line_no, record in records
        ]
        data_dir = write_tables(tmp_path, delivered_lines=lines)
    with configured(spark, TINY_TASKS_CONF):
        counts = merge_late_deliveries(spark, data_dir).toArrow()
    assert (
        get_max_rows_per_task(events("StageCompleted"), "shuffle.write.recordsWritten")
        <= 1000
    )
    assert_results_equal(counts, run_named_statement("merge_late_deliveries", data_dir))


def test_refresh_after_large_delivery_does_not_shuffle_existing_ids(
    spark, events, tmp_path
):
    existing_records = [
        make_request(0, request_id=2 * n, **RATE_LIMITED) for n in range(10_000)
    ]
    late_records = [
        make_request(0, request_id=100 * n + 1, **RATE_LIMITED) for n in range(200)
    ]
    lines = [
        make_delivered_line(record, DAY, line_no=n)
        for n, record in enumerate(late_records + existing_records[:20], 1)
    ]
    data_dir = write_tables(
        tmp_path, requests_bc=existing_records, delivered_lines=lines
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        changes = refresh_stale_reports(spark, data_dir).toArrow()
    assert (
        get_max_rows_per_task(events("StageCompleted"), "shuffle.write.recordsWritten")
        <= 1000
    )
    assert_results_equal(
        changes, run_named_statement("refresh_stale_reports", data_dir)
    )


def test_scraper_report_limits_rows_per_task(spark, events, tmp_path):
    for hour in range(20):
        visits = [make_request(hour * HOUR, session=f"{hour}-{n}") for n in range(200)]
        data_dir = write_tables(
            tmp_path,
            requests_bc=visits + make_user_agent_rotation("scraper", at=hour * HOUR),
        )
    with configured(spark, TINY_TASKS_CONF):
        results = scraper_report(spark, data_dir).toArrow()
    stages = events("StageCompleted")
    assert get_max_rows_per_task(stages, "output.recordsWritten") <= 1000
    assert get_max_rows_per_task(stages, "shuffle.write.recordsWritten") <= 1000
    assert_results_equal(results, run_named_statement("scraper_report", data_dir))
