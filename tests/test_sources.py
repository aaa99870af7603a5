"""Tests for log readers, delivered line validation, partitioned tables and snapshots."""

import gzip

import pytest
from pyspark.sql.functions import raise_error

from portcullis.sources.deliveries import parse_lines, read_delivered_files
from portcullis.sources.frames import literal_frame
from portcullis.sources.logs import LogSource, read_raw_log, read_site, sources_in
from portcullis.sources.snapshots import SnapshotStore
from portcullis.sources.tables import PartitionedTable
from tests.builders import (
    DAY,
    to_waf_json,
    configured,
    make_df,
    timestamp_at,
    make_request,
    scope,
)
from tests.comparing import assert_results_equal

RECORDS = [
    make_request(0, labels=["a", "b"], session="s"),
    make_request(1, agent=None),
    make_request(DAY),
]


@pytest.fixture(params=["parquet", "orc", "json", "table"])
def source(request, spark, tmp_path):
    """Write RECORDS in each format, partitioned by day, and return the LogSource."""
    writer = make_df(spark, "requests_bc", RECORDS).write.partitionBy("day")
    location = str(tmp_path / "log")
    if request.param == "table":
        location = "firewall_log"
        writer.saveAsTable(location)
    elif request.param == "json":
        for record in RECORDS:
            hour_dir = tmp_path / "log" / record["day"] / "00"
            hour_dir.mkdir(parents=True, exist_ok=True)
            with gzip.open(hour_dir / "part.log.gz", "at") as file:
                file.write(to_waf_json(record) + "\n")
    else:
        writer.save(location, request.param)
    return LogSource(location, request.param)


def test_all_formats_return_same_records(spark, source):
    def read_days(*days):
        dates = [scope(day).date for day in days] or None
        return read_raw_log(spark, source, dates).select(*RECORDS[0])

    assert_results_equal(read_days(), make_df(spark, "requests_bc", RECORDS))
    assert_results_equal(read_days(2, 9), make_df(spark, "requests_bc", RECORDS[2:]))
    assert read_days(9).isEmpty()


def test_date_filter_prunes_other_partitions(spark, tmp_path):
    make_df(spark, "requests_bc", RECORDS).write.partitionBy("day").parquet(
        str(tmp_path / "log")
    )
    # Add a deliberately corrupt file so that scanning this partition would fail.
    (tmp_path / "log" / "day=2024%2F01%2F01" / "corrupt.parquet").write_text(
        "not Parquet"
    )
    raw_df = read_raw_log(spark, LogSource(str(tmp_path / "log")), [scope(2).date])
    assert len(raw_df.collect()) == 1


def test_unknown_site_or_format_raises(spark):
    with pytest.raises(ValueError, match="unknown site 'STAGE'"):
        read_site(spark, sources_in("nowhere"), "STAGE")
    with pytest.raises(ValueError, match="unknown log format"):
        LogSource("nowhere", "xml")


def test_delivered_files_preserve_line_numbers_across_input_splits(spark, tmp_path):
    root = tmp_path / "in box+1"
    bodies = [f"line {n}" if n % 7 else "" for n in range(1, 501)]
    openers = {
        "BC/2024/01/01/a b+c%20.json": open,
        "ECP/2024/01/02/packed.json.gz": gzip.open,
    }
    for name, opener in openers.items():
        (root / name).parent.mkdir(parents=True)
        with opener(root / name, "wt") as file:
            file.write("\n".join(bodies))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_delivered_files(spark, str(root))
    assert sorted(lines_df.drop("delivered_at").collect()) == [
        (name, line_no, body)
        for name in openers
        for line_no, body in enumerate(bodies, start=1)
    ]


def test_parse_lines_assigns_first_matching_rejection_reason(spark):
    # Synthetic lines keyed by expected rejection reason; most are deliberately malformed.
    valid = '{"requestId": 1, "timestamp": 2}'
    bodies = {
        None: [
            valid,
            f" \t{valid} ",
            '{"timestamp": -9223372036854775808, "requestId": 9223372036854775807}',
            '{"request\\u0049d": 1, "timestamp": 2, "httpRequest": "?", "labels": [1], "x": {}}',
        ],
        "bad_json": [
            *(
                None,
                "",
                " ",
                "null",
                "1",
                f"[{valid}]",
                valid[:-1],
                valid[:5],
                valid.replace('"', "'"),
            ),
            *(
                valid + suffix
                for suffix in ("x", "}", "]", ",", ",1]", valid, f",{valid}")
            ),
            *(valid.replace("2", number) for number in ("02", "+2", "NaN", "2,")),
        ],
        "bad_field": [
            *("{}", valid.replace("Id", "id"), f'{{"inner": {valid}}}'),
            *(
                valid.replace("2", value)
                for value in ("null", '"2"', "2.0", "2e3", "true", "[2]")
            ),
            valid.replace("1", "9223372036854775808"),
        ],
    }
    invalid_paths = ["bc/2024/01/01/a", "BC/2023/02/29/a", "BC/2024/1/01/a"]
    invalid_paths += ["BC/2024/01/01/", "BC/2024/01/01/a/b"]
    cases = [
        ("BC/2024/02/29/a", body, reason)
        for reason in bodies
        for body in bodies[reason]
    ]
    cases += [
        (path, body, "bad_path") for path in invalid_paths for body in (valid, None)
    ]
    lines = [
        (path, line_no, timestamp_at(0), body)
        for line_no, (path, body, _) in enumerate(cases)
    ]
    parsed_rows = (
        parse_lines(make_df(spark, "delivered_lines", lines))
        .orderBy("line_no")
        .collect()
    )
    assert [
        (*case[:2], row.reason) for case, row in zip(cases, parsed_rows, strict=True)
    ] == cases


def test_replace_overwrites_only_target_partitions(spark, out_dir):
    schema = "day string, n int"
    table = PartitionedTable(spark, out_dir, schema, ["day"])
    assert table.read().isEmpty()
    table.append(literal_frame(spark, [("a/1", 1), ("a/2", 2), ("a/3", 3)], schema))
    table.replace(literal_frame(spark, [("a/1", 10)], schema), [("a/1",), ("a/2",)])
    assert sorted(map(tuple, table.read().collect())) == [("a/1", 10), ("a/3", 3)]
    assert table.read([("a/3",), ("a/4",)]).collect() == [("a/3", 3)]


def test_append_ignores_leftover_task_output_from_killed_job(spark, out_dir):
    schema = "day string, n int"
    df = literal_frame(spark, [("a", 1)], schema)
    df.write.partitionBy("day").parquet(
        f"{out_dir}/_temporary/0/task_202401010000_0001_m_000000"
    )
    table = PartitionedTable(spark, out_dir, schema, ["day"])
    assert table.read().isEmpty()
    table.append(df)
    assert table.read().collect() == [("a", 1)]


def test_failed_snapshot_write_preserves_previous_snapshot(spark, out_dir):
    snapshots = SnapshotStore(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.store(spark.range(1), ["first"])
    with pytest.raises(Exception, match="made to fail"):
        snapshots.store(
            spark.range(2).filter(raise_error("made to fail").isNull()), ["second"]
        )
    assert (snapshots.read().count(), snapshots.notes()) == (1, ["first"])
    snapshots.store(spark.range(3), ["third"])
    assert (snapshots.read().count(), snapshots.notes()) == (3, ["third"])
