"""Tests for rate limit and IP list audits, using small inputs and manually computed results."""

from portcullis.analyses import limits, rules
from tests.builders import (
    BUCKET_MS,
    DAY,
    RATE_LIMITED,
    START_MS,
    make_df,
    timestamp_at,
    make_enriched_log,
    make_request,
    make_requests,
)


def test_sliding_peak_detects_burst_spanning_midnight(spark):
    records = [
        *make_requests(300, DAY - 1, ip="within five minutes"),
        *make_requests(101, DAY + BUCKET_MS - 2, ip="within five minutes"),
        *make_requests(300, DAY - 1, ip="five minutes apart"),
        *make_requests(101, DAY + BUCKET_MS - 1, ip="five minutes apart"),
    ]
    (peak,) = limits.sliding_peak_rates(make_enriched_log(spark, records)).collect()
    assert (peak.client_ip, peak.event_date.day) == ("within five minutes", 2)
    assert (peak.peak_rate, peak.bucket_peak) == (401, 101)


def test_leakage_uses_rate_limit_in_effect_at_bucket_start(spark):
    versions = [
        (2, "rate-limit", timestamp_at(BUCKET_MS), "BLOCK", 3),
        (1, "rate-limit", timestamp_at(BUCKET_MS), "BLOCK", 99),
        (3, "rate-limit", timestamp_at(BUCKET_MS + 1), "BLOCK", 99),
    ]
    records = [
        *make_requests(9, 0),
        *make_requests(5, BUCKET_MS + 10),
        make_request(BUCKET_MS + 70, **RATE_LIMITED),
    ]
    log_df = make_enriched_log(spark, records)
    versions_df = make_df(spark, "rule_versions", versions)
    (row,) = limits.rate_limit_leakage(log_df, versions_df).collect()
    assert (row.rate_limit, row.num_requests, row.leaked, row.ms_to_block) == (
        3,
        6,
        2,
        60,
    )


def test_overlapping_ip_list_entries_each_count_matching_requests(spark):
    entries = [
        (1, "deny", "listed", timestamp_at(10), timestamp_at(30)),
        (2, "allow", "listed", timestamp_at(20), None),
        (3, "deny", "listed", timestamp_at(20), timestamp_at(20)),
    ]
    records = [make_request(offset_ms, ip="listed") for offset_ms in (9, 10, 20, None)]
    records.append(make_request(30, ip="listed", **RATE_LIMITED))
    audit_df = rules.ip_list_audit(
        make_enriched_log(spark, records), make_df(spark, "ip_list_entries", entries)
    )
    assert sorted(audit_df.collect()) == [
        (1, "deny", 2, 2, START_MS + 20),
        (2, "allow", 2, 1, START_MS + 30),
        (3, "deny", 0, 0, None),
    ]
