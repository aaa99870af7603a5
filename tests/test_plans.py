"""Tests for jobs that persist output: idempotency, overwrites and crash recovery."""

import datetime as dt
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from portcullis import cli
from portcullis.plans import ingestion, profiles, reports
from portcullis.plans.backfill import backfill_report
from portcullis.plans.deduplication import store_deduplicated
from portcullis.plans.dispatch import dispatch_calls, load_report
from portcullis.plans.enriched import enriched_table, materialize_days, read_enriched
from portcullis.queries.registry import jobs_by_name
from portcullis.sources.folders import Folder
from portcullis.sources.logs import sources_in
from portcullis.sources.results import ResultStore
from portcullis.sources.snapshots import SnapshotStore
from portcullis.sources.tables import DailyTable
from tests.builders import (
    DAY,
    NON_BROWSER,
    RATE_LIMITED,
    to_waf_json,
    make_delivered_line,
    get_file_stats,
    make_df,
    timestamp_at,
    make_enriched_log,
    make_request,
    make_requests,
    make_user_agent_rotation,
    scope,
    write_tables,
)
from tests.comparing import assert_results_equal

STORED_REQUESTS = [
    make_request(0, request_id=-1, **RATE_LIMITED),
    *make_requests(60, DAY, agent="Bot/1", labels=[NON_BROWSER]),
    *make_user_agent_rotation("s", at=DAY),
]
SCOPES = [scope(1), scope(2)]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


@pytest.fixture
def data(spark, tmp_path):
    write_tables(
        tmp_path / "data",
        requests_bc=STORED_REQUESTS,
        requests_ecp=[make_request(0, **RATE_LIMITED)],
    )
    return tmp_path / "data"


@pytest.fixture
def sources(data):
    return sources_in(str(data))


@pytest.fixture
def table(spark, sources, out_dir):
    table = enriched_table(spark, out_dir)
    materialize_days(table, sources, SCOPES)
    return table


@pytest.fixture
def lines(spark):
    late_request = make_request(1, request_id=-2, **RATE_LIMITED)
    return make_df(
        spark,
        "delivered_lines",
        [
            make_delivered_line(late_request, 5),
            make_delivered_line({**late_request, "day": "2024/01/02"}, 6),
            make_delivered_line(make_request(DAY, request_id=-1), 5, line_no=2),
            make_delivered_line(make_request(2 * DAY, request_id=-3), 5),
            # Synthetic line, intentionally truncated.
            ("BC/2024/01/03/a.json", 2, timestamp_at(5), '{"requestId": '),
        ],
    )


def read_csv_files(out_dir) -> dict[str, str]:
    return {
        str(p.relative_to(out_dir)): p.read_text() for p in Path(out_dir).rglob("*.csv")
    }


def test_completed_partition_is_rebuilt_only_when_forced(table, data, sources, out_dir):
    stats_before = get_file_stats(out_dir)
    assert all(name.endswith((".snappy.parquet", "_SUCCESS")) for name in stats_before)
    write_tables(data, requests_bc=[make_request(0), make_request(DAY)])
    assert materialize_days(table, sources, SCOPES) == []
    assert get_file_stats(out_dir) == stats_before
    assert materialize_days(table, sources, SCOPES[:1], force=True) == SCOPES[:1]
    assert [read_enriched(table, [day]).count() for day in SCOPES] == [2, 70]


def test_forced_rebuild_empties_partition_without_source_rows(table, tmp_path):
    materialize_days(
        table, sources_in(write_tables(tmp_path / "empty")), SCOPES[:1], force=True
    )
    assert [read_enriched(table, [day]).count() for day in SCOPES] == [0, 70]


def test_incomplete_partition_is_rejected_until_rebuilt(spark, sources, lines, out_dir):
    table = enriched_table(spark, out_dir)
    with mock.patch.object(
        DailyTable, "mark_finished", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        materialize_days(table, sources, SCOPES)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_enriched(table, SCOPES)
    with pytest.raises(RuntimeError, match="unfinished"):
        ingestion.merge_deliveries(lines, table, out_dir)
    assert materialize_days(table, sources, SCOPES) == SCOPES
    assert read_enriched(table, SCOPES).count() == len(STORED_REQUESTS)


def test_resumed_backfill_matches_uninterrupted_run(spark, sources, tmp_path, out_dir):
    def backfill(folder):
        rows = backfill_report(
            spark, sources, folder, SCOPES[0].date, SCOPES[1].date
        ).collect()
        return {row.result for row in rows if row.outcome == "computed"}

    original_publish = Folder.publish

    def publish_or_crash(folder, staged, name):
        if name.endswith(f"_{reports.BLOCKED_AGENTS.name}.json"):
            raise SimulatedCrash
        original_publish(folder, staged, name)

    with mock.patch.object(Folder, "publish", publish_or_crash), pytest.raises(
        SimulatedCrash
    ):
        backfill(out_dir)
    stats_after_crash = get_file_stats(out_dir)
    receipt_stats = {
        name: stats
        for name, stats in stats_after_crash.items()
        if name.endswith(".json")
    }
    assert reports.BLOCKED_AGENTS.name in backfill(out_dir)
    stats_after_resume = get_file_stats(out_dir)
    assert receipt_stats and receipt_stats.items() <= stats_after_resume.items()
    assert backfill(out_dir) == set()
    assert get_file_stats(out_dir) == stats_after_resume

    backfill(str(tmp_path / "unbroken"))
    assert len(read_csv_files(out_dir)) == 2 * 2 * 4
    assert read_csv_files(out_dir) == read_csv_files(tmp_path / "unbroken")


def test_load_report_skips_completed_report_unless_forced(
    spark, data, sources, out_dir
):
    def load(**options):
        return load_report(
            spark, sources, out_dir, "scraper-report", "bc", "2024-01-02", **options
        )

    assert load() == 1
    write_tables(data, requests_bc=[make_request(DAY, session="s", uri="/new")])
    stats_before = get_file_stats(out_dir)
    assert load() is None
    assert get_file_stats(out_dir) == stats_before
    assert load(force=True) == 2
    assert (
        "/new&"
        in read_csv_files(out_dir)["BC/scraper-report/2024-01-02/scraped-urls.csv"]
    )


def test_dispatch_calls_rebuilds_only_forced_days(spark, table, data, sources, out_dir):
    write_tables(data, requests_bc=[make_request(0), make_request(DAY)])
    calls = [
        (1, timestamp_at(0), "scraper-report", "BC", "2024-01-01", True),
        (2, timestamp_at(0), "scraper-report", "BC", "2024-01-02", None),
    ]
    outcomes_df = dispatch_calls(make_df(spark, "load_calls", calls), sources, out_dir)
    assert [row.outcome for row in outcomes_df.collect()] == ["computed"] * 2
    assert [read_enriched(table, [day]).count() for day in SCOPES] == [2, 70]


@pytest.mark.parametrize(
    ("arguments", "culprit"),
    [(("trend",), "report"), (("r", "Bc"), "site"), (("r", "BC", "2024-02-30"), "day")],
)
def test_load_report_rejects_invalid_arguments_before_any_io(
    spark, out_dir, arguments, culprit
):
    with pytest.raises(ValueError, match=f"not a valid {culprit}"):
        load_report(spark, sources_in("nowhere"), out_dir, *arguments)
    assert not Path(out_dir).exists()


def test_ingest_lines_is_idempotent(spark, lines, out_dir):
    assert ingestion.ingest_lines(lines.filter("line_no = 2"), out_dir).count() == 1
    for _ in range(2):
        assert ingestion.ingest_lines(lines, out_dir).count() == 4
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine_df.select("body", "reason").collect() == [
        ('{"requestId": ', "bad_json")
    ]


def test_merge_deduplicates_requests_without_rewriting_existing_files(
    table, lines, out_dir
):
    def merge(incoming_df):
        rows = ingestion.merge_deliveries(incoming_df, table, out_dir).collect()
        return {int(row.day[-1]): row[2:] for row in rows}

    def get_table_file_stats():
        paths = (
            f"{out_dir}/{table_name}/site=BC" for table_name in ("enriched", "merged")
        )
        return {
            name: stats
            for path in paths
            for name, stats in get_file_stats(path).items()
        }

    stats_before = get_table_file_stats()
    merge(lines.filter("file_path = 'BC/2024/01/03/a.json'"))
    assert merge(lines) == {1: (1, 1, 0, 2), 2: (70, 0, 2, 70), 3: (1, 0, 1, 1)}
    stats_after = get_table_file_stats()
    assert stats_before.items() <= stats_after.items()
    assert not any("2F02/" in name for name in stats_after.keys() - stats_before.keys())
    assert merge(lines) == {1: (2, 0, 1, 2), 2: (70, 0, 2, 70), 3: (1, 0, 1, 1)}
    assert get_table_file_stats() == stats_after


def test_jobs_sharing_output_dir_see_consistent_daily_data(spark, data, out_dir):
    def run_job(name, **options):
        return jobs_by_name()[name](spark, str(data), out_dir, **options)

    def count_blocked_by_day(**options):
        report_df = run_job("rate_limit_report", **options).filter("site = 'BC'")
        rows = report_df.filter(col("result") == reports.BLOCKED_IPS.name).collect()
        return {int(row.day[-1]): row.num_requests for row in rows}

    def count_enriched_by_day():
        counts = (
            run_job("enriched_log")
            .filter("site = 'BC'")
            .groupBy("day")
            .count()
            .collect()
        )
        return {int(day[-1]): count for day, count in counts}

    late_request = make_request(1, **RATE_LIMITED)
    new_request = make_request(2 * DAY, **RATE_LIMITED)
    write_tables(
        data,
        delivered_lines=[
            make_delivered_line(late_request, 5),
            make_delivered_line(new_request, 5),
        ],
    )
    assert count_blocked_by_day() == {1: 1}
    assert count_enriched_by_day() == {1: 1, 2: 70}
    unaffected_day_stats = get_file_stats(f"{out_dir}/BC/rate-limit-report/2024-01-02")

    refreshed_df = (
        run_job("refresh_stale_reports")
        .filter("requests_after > 0")
        .drop("site", "result")
    )
    assert set(refreshed_df.collect()) == {
        ("2024/01/01", 1, 1, 1, 2),
        ("2024/01/03", 0, 1, 0, 1),
    }
    assert (
        get_file_stats(f"{out_dir}/BC/rate-limit-report/2024-01-02")
        == unaffected_day_stats
    )
    assert reports.find_stale_days(ResultStore(spark, out_dir)) == []

    csv_before = read_csv_files(out_dir)
    assert count_blocked_by_day(force=True) == {1: 2}
    assert read_csv_files(out_dir) == csv_before
    reports.scraper_report(
        spark, sources_in(str(data)), out_dir, [scope(1), scope(3)], force=True
    )

    # The raw log for day 3 arrives late and includes the request that was already merged.
    write_tables(
        data, requests_bc=[new_request, *make_requests(5, 2 * DAY, **RATE_LIMITED)]
    )
    assert count_enriched_by_day() == {1: 2, 2: 70, 3: 6}
    assert count_blocked_by_day(force=[scope(3)]) == {1: 2, 3: 6}


@pytest.mark.parametrize("name", ["rate_limit_report", "scraper_report"])
def test_report_rerun_returns_same_rows_without_rewriting_files(
    spark, data, out_dir, name
):
    blank_field_requests = [
        make_request(DAY, session="s", country="", uri=None, **RATE_LIMITED)
    ]
    write_tables(data, requests_bc=blank_field_requests)
    first_result = jobs_by_name()[name](spark, str(data), out_dir).toArrow()
    stats_before = get_file_stats(out_dir)
    assert len(first_result) > 1
    assert_results_equal(jobs_by_name()[name](spark, str(data), out_dir), first_result)
    assert get_file_stats(out_dir) == stats_before


def test_range_rebuild_includes_merged_requests_and_skips_other_days(
    spark, data, out_dir
):
    late_requests = [
        make_request(offset_ms, **RATE_LIMITED) for offset_ms in (1, DAY, 2 * DAY)
    ]
    write_tables(
        data,
        delivered_lines=[make_delivered_line(record, 5) for record in late_requests],
    )
    rows = jobs_by_name()["rebuild_report_range"](spark, str(data), out_dir).collect()
    actual = {(row.site, int(row.day[-1]), row.result): row[3:] for row in rows}
    assert len(rows) == len(actual) == 3 * 7
    assert actual["BC", 1, reports.BLOCKED_IPS.name] == ("computed", 1, 2, 2)
    assert actual["BC", 1, reports.SCRAPED_PRODUCTS.name] == ("computed", 0, None, 2)
    assert actual["BC", 2, reports.BLOCKED_IPS.name] == ("kept", 0, 0, 71)
    assert actual["BC", 2, reports.SCRAPED_URLS.name] == ("kept", 1, 10, 71)


def test_scraper_traffic_drops_days_no_longer_flagged(spark, tmp_path, out_dir):
    def count_scraper_requests(num_agents):
        data = write_tables(
            tmp_path / str(num_agents),
            requests_bc=make_user_agent_rotation("s", num_agents),
        )
        return jobs_by_name()["scraper_traffic"](spark, data, out_dir).count()

    assert [count_scraper_requests(10), count_scraper_requests(9)] == [10, 0]


def test_deduplication_is_idempotent(spark, tmp_path):
    def deduplicate(raw_df, folder):
        return store_deduplicated(
            raw_df.withColumn("site", lit("BC")), str(tmp_path / folder)
        )

    late_duplicate = make_request(DAY, request_id=1, labels=["b", "a"])
    deduped_df = deduplicate(
        make_df(spark, "requests_bc", [late_duplicate] * 3), "once"
    )
    assert deduped_df.select("day", "copies").collect() == [("2024/01/02", 3)]

    original = {**late_duplicate, "day": "2024/01/01"}
    deduped_df = deduplicate(
        make_df(spark, "requests_bc", [late_duplicate, original]), "once"
    ).drop("copies")
    assert_results_equal(
        deduped_df.drop("site"), make_df(spark, "requests_bc", [original])
    )
    assert_results_equal(
        deduplicate(deduped_df, "twice"), deduped_df.withColumn("copies", lit(1))
    )


def test_profiles_merge_each_day_once_and_keep_latest_country(spark, out_dir):
    table = SnapshotStore(spark, out_dir)
    initial_df = make_enriched_log(
        spark, [make_request(10, country="DE"), make_request(20, country=None)]
    )
    late_df = make_enriched_log(
        spark, [make_request(5, country="FR", day="2024/01/02", **RATE_LIMITED)]
    )
    assert profiles.merge_days(table, initial_df, [scope(1).date]) == ["2024/01/01"]
    with mock.patch.object(
        Folder, "write_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        profiles.merge_days(table, late_df, [scope(2).date])
    assert profiles.read_profiles(table).first().num_requests == 2
    assert profiles.merge_days(table, late_df, [scope(2).date]) == ["2024/01/02"]
    assert profiles.merge_days(table, late_df, [scope(2).date]) == []
    (profile,) = profiles.read_profiles(table).collect()
    assert (*profile[1:4], profile.last_country) == (3, 1, 2, "DE")


def test_cli_loads_reports_and_charts_trend(data, out_dir, capsys):
    def run_cli(*args):
        exit_code = cli.main([*args, "--out-dir", out_dir])
        captured = capsys.readouterr()
        return exit_code, captured.out if exit_code == 0 else captured.err

    log_args = ("--log", "BC", "parquet", str(data / "requests_bc.parquet"))
    assert run_cli("trend")[0] == 1
    assert run_cli("load", "r", *log_args, "--site", "ECP") == (
        1,
        "error: not a valid site: 'ECP'\n",
    )
    assert run_cli("load", "r", *log_args, "--day", "2024-01-02") == (
        0,
        "stored 1 rows\n",
    )
    backfill_result = run_cli("backfill", "2024-01-01", "2024-01-02", *log_args)
    assert backfill_result == (0, "computed: 4 results\nkept: 4 results\n")
    forced_result = run_cli(
        "backfill", "2024-01-01", "2024-01-02", *log_args, "--force"
    )
    assert forced_result == (0, "computed: 8 results\n")
    expected_chart = f"2024-01-01        0\n2024-01-02       60 {'#' * 20}\n"
    assert run_cli("trend", "--site", "bc") == (0, expected_chart)
    assert run_cli("adopt")[1].count("adopted 0 files") == 4

    job_args = ("run", "scraper_sessions", "--data-dir", str(data))
    assert "|        s|" in run_cli(*job_args, "--preview-only")[1]
    assert run_cli(*job_args, "--force") == (
        1,
        "error: scraper_sessions does not take --force\n",
    )
    assert not Path(out_dir, "answers").exists()
    assert "|        s|" in run_cli(*job_args)[1]
    assert Path(out_dir, "answers/scraper_sessions").exists()

    yesterday = dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)
    assert run_cli("load", "r", *log_args) == (0, "stored 0 rows\n")
    default_day = max(
        path.name for path in Path(out_dir, "BC/rate-limit-report").iterdir()
    )
    assert (
        yesterday <= dt.date.fromisoformat(default_day) < dt.datetime.now(dt.UTC).date()
    )


def test_cli_builds_report_from_ingested_files(spark, tmp_path, out_dir, capsys):
    input_dir = tmp_path / "inbox" / "BC/2024/01/01"
    input_dir.mkdir(parents=True)
    # The second line is synthetic and intentionally truncated.
    (input_dir / "a.json").write_text(
        to_waf_json(make_request(**RATE_LIMITED)) + '\n{"requestId"\n'
    )

    assert cli.main(["ingest", str(tmp_path / "inbox"), "--out-dir", out_dir]) == 0
    log_args = ("--log", "BC", "parquet", f"{out_dir}/raw/site=BC")
    assert (
        cli.main(["load", "r", *log_args, "--day", "2024-01-01", "--out-dir", out_dir])
        == 0
    )
    assert capsys.readouterr().out.endswith("stored 2 rows\n")
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine").select(
        "file_path", "line_no"
    )
    assert quarantine_df.collect() == [("BC/2024/01/01/a.json", 2)]


def test_rebuild_parses_each_day_once_for_both_reports(spark, data, events, out_dir):
    jobs_by_name()["rebuild_report_range"](spark, str(data), out_dir)
    plans = (event["physicalPlanDescription"] for event in events("SQLExecutionStart"))
    # One parse for the initial reports and one for the forced rebuild of the range.
    assert sum("httprequest:struct" in plan for plan in plans) == 2


def test_run_both_reports_reads_raw_log_for_previously_enriched_day(
    spark, data, out_dir
):
    sources = sources_in(str(data))
    materialize_days(enriched_table(spark, out_dir), sources, SCOPES[:1])
    write_tables(data, requests_bc=[make_request(0, ip="192.0.2.9", **RATE_LIMITED)])
    receipts = reports.run_both_reports(spark, sources, out_dir, SCOPES)
    assert receipts[scope(1), reports.BLOCKED_IPS].num_rows == 2
