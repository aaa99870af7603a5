"""Tests that timestamps logged in the wrong unit stay distinct, are kept and do not fail jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from portcullis.queries.registry import jobs_by_name
from tests.builders import (
    BUCKET_MS,
    DAY,
    RATE_LIMITED,
    START_MS,
    make_product_view,
    make_request,
    make_user_agent_rotation,
    write_tables,
)

MICROSECONDS = START_MS * 10**3
NANOSECONDS = START_MS * 10**6


def make_request_at_unixtime(unixtime: int, **fields) -> dict:
    return {**make_request(**fields), "timestamp": unixtime}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    captcha_fields = {"ip": "10.9.9.9", "action": "CAPTCHA", "rule": None}
    records = [
        *(
            make_request_at_unixtime(MICROSECONDS + n * BUCKET_MS, ip="10.0.0.1")
            for n in range(401)
        ),
        *(
            make_request_at_unixtime(NANOSECONDS + n * BUCKET_MS, ip="10.0.0.1")
            for n in range(401)
        ),
        *(
            make_request_at_unixtime(MICROSECONDS + n, ip="10.9.9.9")
            for n in range(401)
        ),
        *(
            make_request_at_unixtime(
                MICROSECONDS + n * DAY, ip="blocked", **RATE_LIMITED
            )
            for n in range(2)
        ),
        *(
            make_request_at_unixtime(unixtime, ip="extreme", **RATE_LIMITED)
            for unixtime in (-(2**63), 2**63 - 1)
        ),
        *(
            make_request_at_unixtime(unixtime, **captcha_fields)
            for unixtime in (MICROSECONDS - 7, 2**63 - 1)
        ),
        *(
            {**make_product_view(1, session="s"), "timestamp": MICROSECONDS + n * DAY}
            for n in (0, 1)
        ),
        *make_user_agent_rotation("s"),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("distant"), requests_bc=records)
    return lambda job_name: jobs_by_name()[job_name](spark, data_dir)


@pytest.mark.parametrize("name", ["fastest_ips", "stream_fastest_ips", "subnet_bursts"])
def test_bursts_only_count_requests_in_the_same_bucket(run, name):
    bursts_df = run(name).select(unix_millis("time_window"), "num_requests")
    assert bursts_df.collect() == [(MICROSECONDS, 401)]


def test_rates_are_measured_per_bucket(run):
    assert run("rate_threshold_sweep").filter("threshold = 400").first().buckets == 1
    peaks_df = run("sliding_peak_rates").select("client_ip", "peak_rate")
    assert peaks_df.collect() == [("10.9.9.9", 401)]


def test_extreme_dates_remain_distinct(run):
    offenders_df = run("repeat_offenders").select(
        "client_ip", "dates_blocked", "longest_streak"
    )
    assert sorted(offenders_df.collect()) == [("blocked", 2, 2), ("extreme", 2, 1)]
    assert run("product_rescrape_intervals").select("longest_gap_days").collect() == [
        (1,)
    ]


def test_timeline_counts_all_requests(run):
    assert run("traffic_timeline").agg(F.sum("num_requests")).first() == (3 * 401 + 18,)


def test_streaming_jobs_retain_block_episodes_and_captcha_outcomes(run):
    assert run("stream_block_episodes").count() == 4
    assert {row.wait_ms for row in run("stream_captcha_outcomes").collect()} == {
        7,
        None,
    }
