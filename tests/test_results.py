"""Tests for the CSV result store and the bot peak trend computed from it."""

import csv
import itertools
from pathlib import Path

import pytest

from portcullis.plans import reports
from portcullis.plans.reports import (
    FASTEST_BOTS,
    SCRAPED_PRODUCTS,
    bot_peak_trend,
    write_result,
)
from portcullis.sources.frames import literal_frame
from portcullis.sources.results import ResultFile, ResultStore
from tests.builders import timestamp_at, scope

# Synthetic strings that a naive CSV writer or reader would corrupt.
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "\r",
        "a\r\nb",
        "\n",
    ),
    *(" padded ", "\t", "#comment", "null", "NULL", "\\N", "Über 蜘蛛 🕷", "\ufeffmark"),
    "x" * 20_000,
]


@pytest.fixture
def store(spark, out_dir):
    return ResultStore(spark, out_dir)


def write(store, result, rows_by_scope) -> None:
    rows = [
        (*day_scope.key, *row)
        for day_scope, rows in rows_by_scope.items()
        for row in rows
    ]
    df = literal_frame(store.spark, rows, f"site string, day string, {result.schema}")
    write_result(store, result, df, list(rows_by_scope))


def make_burst_row(num_requests: int, text: str | None = "bot") -> tuple:
    return text, None, text, timestamp_at(0), num_requests


def read_result_text(store, result, day: int) -> str:
    return (
        Path(store.folder.path(ResultFile(scope(day), result).path))
        .read_bytes()
        .decode()
    )


def test_writes_standard_csv_sorted_by_count_descending(store, out_dir):
    write(
        store,
        FASTEST_BOTS,
        {
            scope(1): [make_burst_row(60, ""), make_burst_row(900, 'a "b",')],
            scope(2): [],
        },
    )
    header = "bot_name,bot_category,user_agent,time_window,num_requests\n"
    filename = "fastest-bot-user-agents-not-black-or-whitelisted.csv"
    assert Path(out_dir, "BC/rate-limit-report/2024-01-01", filename).read_text() == (
        f'{header}"a ""b"",",,"a ""b"",",2024-01-01 00:00:00.000,900\n'
        ",,,2024-01-01 00:00:00.000,60\n"
    )
    assert (
        Path(out_dir, "BC/rate-limit-report/2024-01-02", filename).read_text() == header
    )
    receipts = store.receipts(
        [ResultFile(scope(day), FASTEST_BOTS) for day in (1, 2, 3)]
    )
    assert {file.scope.date.day: r.num_rows for file, r in receipts.items()} == {
        1: 2,
        2: 0,
    }
    assert {path.name for path in Path(out_dir).iterdir()} == {"BC", "result-rows"}


def test_edge_case_text_round_trips_with_spark_and_python_readers(store):
    write(
        store,
        FASTEST_BOTS,
        {
            scope(1): [
                make_burst_row(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
            ]
        },
    )
    rows = store.read(FASTEST_BOTS, [scope(1)]).collect()
    assert (
        [row.bot_name for row in rows]
        == [row.user_agent for row in rows]
        == EDGE_CASE_TEXTS
    )
    with open(
        store.folder.path(ResultFile(scope(1), FASTEST_BOTS).path), newline=""
    ) as file:
        assert [
            record["user_agent"] for record in csv.DictReader(file)
        ] == EDGE_CASE_TEXTS


def test_special_character_combinations_round_trip(store):
    chars = ['"', ",", "\\", "\n", "\r", " ", "#", "\x00", "\u2028", "a"]
    texts = [
        "".join(combo)
        for size in (1, 2, 3)
        for combo in itertools.product(chars, repeat=size)
    ]
    write(
        store,
        FASTEST_BOTS,
        {scope(1): [make_burst_row(-n, text) for n, text in enumerate(texts)]},
    )
    rows = store.read(FASTEST_BOTS, [scope(1)]).collect()
    assert [(row.bot_name, row.user_agent) for row in rows] == list(zip(texts, texts))

    write(store, SCRAPED_PRODUCTS, {scope(1): [(text,) for text in texts]})
    products = store.read(SCRAPED_PRODUCTS, [scope(1)]).collect()
    assert [row.product for row in products] == sorted(texts)


def test_null_product_is_written_last_as_empty_string(store):
    write(store, SCRAPED_PRODUCTS, {scope(1): [(None,), ("b",), (" ",), ("a",)]})
    assert read_result_text(store, SCRAPED_PRODUCTS, 1) == 'product\n" "\na\nb\n""\n'
    products = store.read(SCRAPED_PRODUCTS, [scope(1)]).collect()
    assert [row.product for row in products] == [" ", "a", "b", ""]


def test_array_column_round_trips(store):
    profile = ("/&", 3, ["2024/01/01"], 1, 1, 1, None, None)
    write(store, reports.SCRAPED_URLS, {scope(1): [profile]})
    stored_df = store.read(reports.SCRAPED_URLS, [scope(1)])
    assert stored_df.collect() == [("BC", "2024-01-01", *profile)]


def test_trend_reflects_latest_stored_results(store):
    write(store, FASTEST_BOTS, {scope(1): [make_burst_row(9999)]})
    rows_by_scope = {
        scope(3): [make_burst_row(400), make_burst_row(60)],
        scope(1): [make_burst_row(100)],
        scope(2): [],
    }
    write(store, FASTEST_BOTS, {**rows_by_scope, scope(1, "ECP"): []})
    assert bot_peak_trend(store, ["BC", "ECP"]).collect() == [
        ("BC", "2024-01-01", 100, 5.0),
        ("BC", "2024-01-02", 0, 0.0),
        ("BC", "2024-01-03", 400, 20.0),
        ("ECP", "2024-01-01", 0, 0.0),
    ]


def test_trend_fails_when_stored_day_is_missing_result(store):
    write(store, FASTEST_BOTS, {scope(1): []})
    write(store, reports.BLOCKED_IPS, {scope(2): []})
    with pytest.raises(FileNotFoundError, match="2024-01-02"):
        bot_peak_trend(store, ["BC"])


@pytest.mark.parametrize("ending", ["", ",", ",many", ",1.5"])
def test_trend_fails_on_missing_or_non_integer_count(store, ending):
    write(store, FASTEST_BOTS, {scope(1): [make_burst_row(100)]})
    # Synthetic row, intentionally malformed.
    malformed_csv = (
        read_result_text(store, FASTEST_BOTS, 1)
        + f"a,b,c,2024-01-01 00:00:00.000{ending}\n"
    )
    store.folder.write_text(ResultFile(scope(1), FASTEST_BOTS).path, malformed_csv)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|lacks its count"):
        bot_peak_trend(store, ["BC"]).collect()


def test_external_csv_files_are_used_only_after_adoption(store):
    def write_external_csv(day, body):
        header = ",".join(FASTEST_BOTS.types)
        store.folder.write_text(
            ResultFile(scope(day), FASTEST_BOTS).path, f"{header}\n{body}"
        )

    write_external_csv(1, ',,"two\nlines",2024-01-01 00:05:00.000,70\n')
    # Synthetic row, intentionally truncated.
    write_external_csv(2, ",,cut,2024-01-02 00:05:00.000,\n")
    with pytest.raises(Exception, match="lacks its count"):
        store.adopt(FASTEST_BOTS, ["BC"])
    with pytest.raises(FileNotFoundError, match="2024-01-01"):
        bot_peak_trend(store, ["BC"])

    write_external_csv(2, "")
    assert [
        receipt.num_rows for receipt in store.adopt(FASTEST_BOTS, ["BC"]).values()
    ] == [1, 0]
    assert [row.peak for row in bot_peak_trend(store, ["BC"]).collect()] == [70, 0]
    assert store.adopt(FASTEST_BOTS, ["BC"]) == {}
    receipts = store.receipts([ResultFile(scope(1), FASTEST_BOTS)])
    (row,) = store.exact_rows(receipts, FASTEST_BOTS.schema).collect()
    assert (row.day, row.user_agent, row.num_requests) == (
        "2024/01/01",
        "two\nlines",
        70,
    )
