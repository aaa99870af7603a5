"""Tests for traffic analyses, using datasets small enough to verify by hand."""

from portcullis.analyses import traffic
from tests.builders import (
    BUCKET_MS,
    DAY,
    HOUR,
    RATE_LIMITED,
    make_enriched_log,
    make_request,
    make_requests,
)


def test_timeline_fills_empty_buckets_and_trailing_mean_spans_midnight(spark):
    records = [
        *make_requests(24, DAY - BUCKET_MS, **RATE_LIMITED),
        make_request(DAY + 5 * HOUR),
        make_request(None),
    ]
    timeline_df = traffic.traffic_timeline(
        make_enriched_log(spark, records), sites=["BC"]
    )
    rows = timeline_df.orderBy("time_window").collect()
    assert len(rows) == 2 * 288
    assert (rows[287].num_requests, rows[287].num_blocked) == (24, 24)
    assert [row.trailing_mean for row in rows[286:300]] == [0, *[2] * 12, 0]


def test_spike_must_exceed_three_times_previous_week_median(spark):
    def make_country_requests(country, daily_counts):
        daily_batches = (
            make_requests(count, day * DAY, country=country)
            for day, count in enumerate(daily_counts)
        )
        return [record for batch in daily_batches for record in batch]

    records = [
        *make_country_requests("at the limit", [20, 20, 20, 20, 0, 0, 0, 60]),
        *make_country_requests("over it", [99, 99, 99, 20, 0, 0, 0, 61]),
        *make_country_requests(None, [99, 99, 99, 0, 0, 0, 0, 51]),
        *make_country_requests("too small", [0, 0, 0, 0, 0, 0, 0, 50]),
    ]
    spikes = traffic.country_traffic_spikes(make_enriched_log(spark, records)).collect()
    assert {row.country: row.baseline for row in spikes} == {"over it": 20, None: 0}
