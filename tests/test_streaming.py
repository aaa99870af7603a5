"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from portcullis.analyses.enrichment import enrich_requests
from portcullis.queries import streams
from portcullis.queries.registry import jobs_by_name
from portcullis.sources.logs import sources_in
from portcullis.sources.tables import PartitionedTable
from portcullis.streaming.alerts import ScraperSessionAlerts
from portcullis.streaming.rates import HighRateIpAlerts
from portcullis.streaming.streams import stream_sites
from tests.builders import (
    BUCKET_MS,
    DAY,
    HOUR,
    NON_BROWSER,
    RATE_LIMITED,
    START_MS,
    make_delivered_line,
    timestamp_at,
    make_request,
    make_requests,
    make_user_agent_rotation,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in jobs_by_name().items() if name.startswith("stream_")
}
GROWING_STREAMS = [
    *("stream_fastest_ips", "stream_bot_peaks", "stream_captcha_outcomes"),
    *("stream_blocked_totals", "stream_scraper_sessions"),
]
STREAM_SOURCE_TABLES = ("requests_bc", "requests_ecp", "delivered_lines")


def read_enriched_stream(spark, data_dir):
    return enrich_requests(stream_sites(spark, sources_in(data_dir), ["BC"]))


def patch_crash_after_partial_write():
    original_replace = PartitionedTable.replace

    def failing_replace(table, rows, partitions=()):
        if not table.folder.root.endswith("/table"):
            return original_replace(table, rows, partitions)
        original_replace(table, rows.limit(1), partitions)
        raise RuntimeError("stopped for the test")

    return mock.patch.object(PartitionedTable, "replace", failing_replace)


def test_batch_recomputes_only_affected_keys_and_preserves_other_alerts(
    spark, tmp_path, out_dir
):
    recomputed_keys = []

    class HighRateIpAlertsSpy(HighRateIpAlerts):
        def conclude(self, facts):
            recomputed_keys.append({row.client_ip for row in facts.collect()})
            return super().conclude(facts)

    def process_batch(*records):
        data_dir = write_tables(tmp_path / "data", requests_bc=records)
        alerts_df = HighRateIpAlertsSpy(
            read_enriched_stream(spark, data_dir), out_dir, min_rate=2
        ).catch_up()
        return {row.client_ip: row.num_requests for row in alerts_df.collect()}

    assert process_batch(
        *make_requests(3, ip="quiet now"), *make_requests(2, ip=None)
    ) == {"quiet now": 3}
    assert process_batch(make_request(ip=None)) == {"quiet now": 3, None: 3}
    assert process_batch(make_request(ip=None)) == {"quiet now": 3, None: 4}
    assert recomputed_keys == [{"quiet now", None}, {None}, {None}]


@pytest.mark.parametrize("name", GROWING_STREAMS)
def test_rows_scanned_per_batch_do_not_grow_during_day(
    spark, tmp_path, out_dir, rows_scanned, name
):
    def make_batch(hour):
        for n in range(40):
            client = {"ip": f"192.0.2.{n}", "agent": f"Agent/{n}", "session": f"s{n}"}
            yield make_request(hour * HOUR, **client)
            yield make_request(
                hour * HOUR, labels=[NON_BROWSER], **client, **RATE_LIMITED
            )
        yield make_request(hour * HOUR, action="CAPTCHA")

    cumulative_rows = [0]
    for hour in range(7):
        STREAMING_JOBS[name](
            spark,
            write_tables(tmp_path / "data", requests_bc=[*make_batch(hour)]),
            out_dir,
        )
        cumulative_rows.append(rows_scanned())
    rows_per_batch = [
        after - before for before, after in zip(cumulative_rows, cumulative_rows[1:])
    ]
    assert 0 < min(rows_per_batch[-2:]) <= 1.1 * rows_per_batch[2]


def test_block_episodes_prune_unrelated_date_partitions(spark, tmp_path, out_dir):
    def process_batch(offset_ms):
        data_dir = write_tables(
            tmp_path / "data", requests_bc=[make_request(offset_ms, **RATE_LIMITED)]
        )
        return streams.stream_block_episodes(spark, data_dir, out_dir).count()

    assert process_batch(DAY - 1) == 1
    (old_partition_dir,) = Path(out_dir, "live/block-episodes/daily").glob("date=*")
    # Add a deliberately corrupt file so that scanning this partition would fail.
    (old_partition_dir / "corrupt.parquet").write_text("not Parquet")
    assert process_batch(5 * DAY) == 2


def test_stream_prunes_unused_columns(spark, tmp_path, out_dir, capsys):
    data_dir = write_tables(tmp_path / "data", requests_bc=[make_request()])
    query = HighRateIpAlerts(read_enriched_stream(spark, data_dir), out_dir).start(
        availableNow=True
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "clientip" in plan
    assert "headers" not in plan and "labels" not in plan


def test_running_stream_alerts_on_tenth_user_agent_and_updates_on_late_data(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path / "data")
    alerts = ScraperSessionAlerts(read_enriched_stream(spark, data_dir), out_dir)
    query = alerts.start()

    def process_batch(records):
        write_tables(Path(data_dir), requests_bc=records)
        query.processAllAvailable()
        rows = alerts.read().collect()
        return [(row.user_agents, row.flagged_unixtime - START_MS) for row in rows]

    try:
        assert process_batch(make_user_agent_rotation("s", 9, at=10)) == []
        assert process_batch([make_request(50, session="s", agent="tenth")]) == [
            (10, 50)
        ]
        assert process_batch([make_request(20, session="s", agent="late")]) == [
            (11, 20)
        ]
    finally:
        query.stop()


def test_late_blocks_merge_and_extend_episodes_across_dates(spark, tmp_path, out_dir):
    def process_batch(*offsets_ms):
        blocked_requests = [
            make_request(offset_ms, **RATE_LIMITED) for offset_ms in offsets_ms
        ]
        data_dir = write_tables(tmp_path / "data", requests_bc=blocked_requests)
        rows = streams.stream_block_episodes(spark, data_dir, out_dir).collect()
        return sorted(
            (r.start_unixtime - START_MS, r.end_unixtime - START_MS) for r in rows
        )

    full_day_offsets = range(DAY + BUCKET_MS, 2 * DAY + 2 * BUCKET_MS, BUCKET_MS)
    assert process_batch(DAY - 1, *full_day_offsets) == [
        (DAY - 1, DAY - 1),
        (DAY + BUCKET_MS, 2 * DAY + BUCKET_MS),
    ]
    assert process_batch(DAY + 1) == [(DAY - 1, 2 * DAY + BUCKET_MS)]
    assert process_batch(2 * DAY + 2 * BUCKET_MS) == [
        (DAY - 1, 2 * DAY + 2 * BUCKET_MS)
    ]


def test_captcha_challenge_matches_response_across_midnight_in_either_order(
    spark, tmp_path, out_dir
):
    def process_batch(*records):
        data_dir = write_tables(tmp_path / "data", requests_bc=records)
        rows = streams.stream_captcha_outcomes(spark, data_dir, out_dir).collect()
        return sorted((row.client_ip, row.passed, row.wait_ms) for row in rows)

    first_batch = [
        make_request(DAY - 1, ip="a", action="CAPTCHA"),
        make_request(5 * DAY + 1, ip="b"),
    ]
    assert process_batch(*first_batch) == [("a", False, None)]
    second_batch = [
        make_request(DAY + BUCKET_MS - 1, ip="a"),
        make_request(5 * DAY - 1, ip="b", action="CAPTCHA"),
    ]
    assert process_batch(*second_batch) == [("a", True, BUCKET_MS), ("b", True, 2)]


def test_out_of_order_duplicate_moves_request_to_partition_of_earliest_delivery(
    spark, tmp_path, out_dir
):
    def process_batch(*lines):
        data_dir = write_tables(tmp_path / "data", delivered_lines=lines)
        return (
            streams.stream_enriched_log(spark, data_dir, out_dir)
            .select("day", "uri")
            .collect()
        )

    # This synthetic JSON line is deliberately truncated.
    assert process_batch(("BC/2024/01/01/cut.json", 1, timestamp_at(0), "{")) == []
    assert process_batch(
        make_delivered_line(make_request(DAY, request_id=1, uri="/b"), 20)
    ) == [("2024/01/02", "/b")]
    assert process_batch(
        make_delivered_line(make_request(0, request_id=1, uri="/a"), 10)
    ) == [("2024/01/01", "/a")]
    assert process_batch(
        make_delivered_line(make_request(0, request_id=1, uri="/c"), 15)
    ) == [("2024/01/01", "/a")]
    quarantine_df = spark.read.parquet(f"{out_dir}/live/enriched/quarantine")
    assert quarantine_df.select("body", "reason").collect() == [("{", "bad_json")]


def test_deduplication_skips_partitions_with_unrelated_request_ids(
    spark, tmp_path, out_dir
):
    def process_batch(*lines):
        data_dir = write_tables(tmp_path / "data", delivered_lines=lines)
        return streams.stream_enriched_log(spark, data_dir, out_dir).count()

    assert process_batch(make_delivered_line(make_request(0, request_id=1), 10)) == 1
    (old_partition_dir,) = Path(out_dir, "live/enriched/ledger").glob("*/*/batch=0")
    # Add a deliberately corrupt file so that scanning this partition would fail.
    (old_partition_dir / "corrupt.parquet").write_text("not Parquet")
    assert process_batch(make_delivered_line(make_request(DAY, request_id=2), 20)) == 2
