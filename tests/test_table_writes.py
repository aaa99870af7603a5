"""Tests that partitioned table writes do not buffer all of a task's rows."""

import pytest

from portcullis.queries.registry import jobs_by_name
from portcullis.sources.tables import PartitionedTable
from tests.builders import (
    DAY,
    make_delivered_line,
    timestamp_at,
    make_request,
    write_tables,
)
from tests.comparing import assert_results_equal

ENRICHING_JOBS = [
    "dispatch_load_calls",
    "enriched_log",
    "merge_late_deliveries",
    "refresh_stale_reports",
    "scraper_report",
]


@pytest.mark.parametrize("name", ENRICHING_JOBS)
def test_enriched_table_write_avoids_sort_and_shuffle(
    spark, events, tmp_path, out_dir, name
):
    data_dir = write_tables(
        tmp_path / "data",
        requests_bc=[make_request(0), make_request(DAY), make_request(1)],
        delivered_lines=[make_delivered_line(make_request(2), DAY)],
        load_calls=[
            (1, timestamp_at(DAY), "scraper-report", "BC", "2024-01-01", False)
        ],
    )
    jobs_by_name()[name](spark, data_dir, out_dir)
    plans = (event["physicalPlanDescription"] for event in events("SQLExecutionStart"))
    (write_plan,) = (
        plan for plan in plans if f"Arguments: file:{out_dir}/enriched," in plan
    )
    assert ") Sort" not in write_plan
    assert ") Exchange" not in write_plan


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, out_dir):
    table = PartitionedTable(spark, out_dir, "id bigint, part bigint", ["part"])
    df = spark.range(500, numPartitions=1).selectExpr("id", "id % 50 AS part")
    table.replace(df)
    assert_results_equal(table.read(), df)
    assert [len(table.files_of(partition)) for partition in table.partitions()] == [
        1
    ] * 50
