"""Tests that compare sketches, similarity search and sampling with exact results."""

import bisect
from collections import Counter

import pytest

from portcullis.analyses import sketches, verdicts
from portcullis.analyses.limits import RATE_QUANTILES
from portcullis.queries import rates, scrapers, sessions, traffic
from tests.builders import make_enriched_log, make_request, make_requests
from tests.comparing import to_sorted_rows, run_named_statement


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(result, num_key_columns: int = 2) -> dict[tuple, tuple]:
    rows = to_sorted_rows(result)
    values_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert 0 < len(values_by_key) == len(rows)
    return values_by_key


def test_distinct_clients_are_within_five_percent(spark, data_dir):
    estimates = index_by_key(traffic.approx_distinct_clients(spark, data_dir))
    exact = index_by_key(run_named_statement("exact_distinct_clients", data_dir))
    assert estimates.keys() == exact.keys()
    for key, (num_requests, *distinct_counts) in exact.items():
        assert estimates[key][0] == num_requests
        assert estimates[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    estimates = index_by_key(traffic.approx_heavy_hitters(spark, data_dir))
    exact = index_by_key(run_named_statement("exact_item_counts", data_dir))
    assert {
        key for key, (count, total) in exact.items() if count > 0.002 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == exact[key][1]
        assert exact[key][0] >= 0.001 * total >= abs(estimate - exact[key][0])


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    num_rows = 400_000
    log_df = spark.range(num_rows).selectExpr(
        "'BC' AS site",
        "string(id % 2) AS day",
        "if(id % 3 = 0, 'hot', if(id % 301 = 1, 'warm', string(id))) AS client_ip",
        "string(id DIV 2) AS c_session",
        "string(NULL) AS user_agent",
    )
    sketches_df = sketches.client_summaries(log_df)
    # A dense sketch has a header and one byte per register, regardless of cardinality.
    subset_sketches_df = sketches.client_summaries(log_df.limit(num_rows // 10))
    assert {
        len(row.sessions) for row in sketches_df.union(subset_sketches_df).collect()
    } == {40 + 2**15}
    totals = sketches.distinct_clients(sketches_df).filter("day IS NULL").first()
    assert (totals.sessions, totals.user_agents) == (
        pytest.approx(num_rows / 2, rel=0.05),
        0,
    )

    heavy_hitters_df = sketches.heavy_hitters(
        sketches.frequency_summaries(log_df, ["client_ip", "user_agent"])
    )
    expected = {"hot": num_rows / 3, "warm": num_rows / 301 * 2 / 3}
    estimates = {row.item: row.estimated_requests for row in heavy_hitters_df.collect()}
    assert estimates == pytest.approx(expected, abs=0.001 * num_rows)


def test_proxy_reuse_error_is_within_five_percent_of_union_size(spark, data_dir):
    estimates = index_by_key(scrapers.approx_proxy_reuse(spark, data_dir))
    exact = index_by_key(run_named_statement("exact_proxy_reuse", data_dir))
    assert estimates.keys() == exact.keys()
    for day_pair, (intersection_size, union_size) in exact.items():
        assert estimates[day_pair] == pytest.approx(
            (intersection_size, union_size), abs=0.05 * union_size
        )


def test_rate_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    estimates = index_by_key(rates.approx_rate_quantiles(spark, data_dir), 1)
    exact = index_by_key(run_named_statement("sorted_address_rates", data_dir), 1)
    assert estimates.keys() == exact.keys()
    for day, (counts,) in exact.items():
        num_buckets, max_rate, *quantiles = estimates[day]
        assert (num_buckets, max_rate) == (len(counts), counts[-1])
        for probability, value in zip(RATE_QUANTILES.values(), quantiles, strict=True):
            assert value in counts
            assert (
                bisect.bisect_left(counts, value) / num_buckets <= probability + 0.0005
            )
            assert (
                bisect.bisect_right(counts, value) / num_buckets >= probability - 0.0005
            )


def test_similar_sessions_have_exact_scores_and_high_recall(spark, data_dir):
    actual = index_by_key(scrapers.similar_scraper_sessions(spark, data_dir))
    exact = index_by_key(run_named_statement("all_similar_sessions", data_dir))
    assert actual.items() <= exact.items()
    assert len(actual) >= 0.95 * len(exact)
    assert all(
        pair in actual for pair, (_, similarity) in exact.items() if similarity == 1
    )


def test_review_sample_draws_up_to_twenty_per_stratum(spark, data_dir):
    sample = index_by_key(sessions.review_sample(spark, data_dir))
    population = index_by_key(run_named_statement("review_population", data_dir))
    assert sample.items() <= population.items()
    stratum_counts = Counter(
        (day, flagged) for (day, _), (flagged, *_) in sample.items()
    )
    assert stratum_counts == {
        (day, row[0]): min(row[1], 20) for (day, _), row in population.items()
    }


def test_review_sample_is_independent_of_row_order_and_request_volume(spark):
    def sample_sessions(records, seed=0):
        sample_df = verdicts.review_sample(make_enriched_log(spark, records), seed=seed)
        return {row.c_session for row in sample_df.collect()}

    records = [make_request(session=f"s{n:03}") for n in range(200)]
    sample = sample_sessions(records)
    assert (
        sample_sessions([*make_requests(500, session="s007"), *reversed(records)])
        == sample
    )
    assert min(sample) < "s050" and max(sample) > "s150"
    assert sample_sessions(records, seed=1) != sample
