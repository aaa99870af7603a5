"""Tests for column expressions, using synthetic inputs and manually computed expected values."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from portcullis.functions import addresses, http, labels, times
from portcullis.sources.frames import literal_frame

HEADERS_TYPE = "array<struct<name: string, value: string>>"
LABELS_TYPE = "array<struct<name: string>>"


def evaluate(spark, function, data_type, values) -> list:
    df = literal_frame(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, function, data_type, cases) -> None:
    values, expected = zip(*cases)
    assert list(zip(values, evaluate(spark, function, data_type, values))) == list(
        zip(values, expected)
    )


def test_header_value_returns_first_case_insensitive_match(spark):
    cases = [
        ([("USER-AGENT", "a"), ("user-agent", "b")], "a"),
        ([None, (None, "x"), ("User-Agent", " b ")], " b "),
        ([("User-Agent", None), ("User-Agent", "b")], None),
        ([("User-Agent ", "a")], None),
        ([], None),
        (None, None),
    ]
    assert_function_outputs(
        spark,
        lambda headers: http.header_value(headers, "user-agent"),
        HEADERS_TYPE,
        cases,
    )


def test_extracts_session_id_from_cookie(spark):
    cases = {
        "a=1; session=abc": "abc",
        "SESSIONID=AbC": "AbC",
        "session_hint=1; session=abc": "1",
        "session=YWJj==": "YWJj",
        "session=": "",
        "a=1;\tsession=abc ; b=2": "abc",
        "session= a =b": " a ",
        "\N{EM SPACE}session=a\N{NO-BREAK SPACE}": "a\N{NO-BREAK SPACE}",
        "\N{NO-BREAK SPACE}session=a": None,
        "session; session=abc": None,
        "session=abc; sessionflag": None,
        "mysession=abc": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, http.cookie_session, "string", cases.items())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_cookie_regex_matches_split_and_trim_reference(spark, rng):
    tokens = ["session", "SESSION", "x", "=", "=", ";", ";", " ", "\n"]
    cookies = ["".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(2000)]

    def parse_session_id(cookie):
        parts = [part.strip() for part in cookie.split(";")]
        matches = [part for part in parts if part.lower().startswith("session")]
        return (
            matches[0].split("=")[1]
            if matches and all("=" in part for part in matches)
            else None
        )

    assert_function_outputs(
        spark,
        http.cookie_session,
        "string",
        [(cookie, parse_session_id(cookie)) for cookie in cookies],
    )


def test_very_long_values_are_parsed_without_truncation(spark):
    padding = "a=b; " * 100_000 + " " * 500_000
    assert_function_outputs(
        spark,
        http.cookie_session,
        "string",
        [(f"{padding};session=end{' ' * 500_000}", "end")],
    )
    assert_function_outputs(
        spark, http.search_term, "string", [(f"search=a&{padding}&search=end", "end")]
    )


def test_canonical_uri(spark):
    cases = [
        (
            ["/ersatzteile-verschleissteile/a/b", "x=1"],
            "/ersatzteile-verschleissteile/...&",
        ),
        (["/ersatzteile-verschleissteile", ""], "/ersatzteile-verschleissteile&"),
        (["/i", "rm=show_2&x=1"], "/i&rm=show"),
        (["/i", "x=1&rm=show"], "/i&"),
        (["/i", "rm="], "/i&"),
        (["/i", None], "/i&"),
        ([None, "rm=a"], None),
    ]
    assert_function_outputs(
        spark, lambda pair: http.canonical_uri(pair[0], pair[1]), "array<string>", cases
    )


def test_search_term_returns_last_non_empty_value(spark):
    cases = {
        "search=A&search=B": "B",
        "search=A&search=": "A",
        "research=Z": "Z",
        "search=a%20b+c&x=1": "a%20b+c",
        "search=search=inner": "inner",
        "search=": None,
        "Search=A": None,
        None: None,
    }
    assert_function_outputs(spark, http.search_term, "string", cases.items())


def test_header_fingerprint_lowercases_only_ascii_letters(spark):
    cases = [
        (["Host", "COOKIE", None, "Ä-X", "Referer", "host"], "host,Ä-x,host"),
        (["Cookie"], ""),
        (None, None),
    ]
    assert_function_outputs(spark, http.header_fingerprint, "array<string>", cases)


def test_labels(spark):
    label_arrays = [[("n:x:1",), ("n:y",), ("v",)], [None, (None,), ("V",)], [], None]
    matches = evaluate(
        spark, lambda column: labels.has_label(column, "v"), LABELS_TYPE, label_arrays
    )
    assert matches == [True, False, False, None]
    suffixes = evaluate(
        spark,
        lambda column: labels.label_suffix(column, "n:"),
        LABELS_TYPE,
        label_arrays,
    )
    assert suffixes == ["x:1", None, None, None]


def test_label_suffix_matches_prefix_only_at_start_of_label(spark):
    cases = [
        ([("an:x",), ("n",), (None,), ("n:",), ("n:y",)], ""),
        ([("a\x00n:x",), ("a\nn:x",), ("\xffn:x",), ("\ufffdn:x",)], None),
        ([("n:\xff\ufffd\x00,n:",), ("other",)], "\xff\ufffd\x00,n:"),
    ]
    assert_function_outputs(
        spark, lambda column: labels.label_suffix(column, "n:"), LABELS_TYPE, cases
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.time_bucket, ["00:00:00", "00:05:00"]),
        (times.event_time, ["00:04:59", "00:05:00"]),
    ],
)
def test_timestamps_are_truncated_in_utc_and_null_when_out_of_range(
    spark, function, expected
):
    values = [1704067499999, 1704067500000, None, 2**63 - 1, -(2**63)]
    timestamps = [
        dt.datetime.fromisoformat(f"2024-01-01T{time_of_day}Z")
        for time_of_day in expected
    ]
    assert evaluate(spark, function, "bigint", values) == [
        *timestamps,
        None,
        None,
        None,
    ]


def test_strict_date(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024/02/29",
        "0000-01-01",
    ]
    cases = {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert_function_outputs(spark, times.strict_date, "string", cases.items())


def test_parses_only_valid_ipv4_addresses(spark):
    invalid_ips = [
        "1.2.3.256",
        "01.2.3.4",
        "1.2.3",
        "1.2.3.4\n",
        " 1.2.3.4",
        "١.2.3.4",
        "::1",
        "",
        None,
    ]
    cases = {"0.0.1.2": 258, "255.255.255.255": 2**32 - 1, **dict.fromkeys(invalid_ips)}
    assert_function_outputs(spark, addresses.ipv4_number, "string", cases.items())
    assert_function_outputs(
        spark,
        addresses.subnet,
        "string",
        [("10.1.2.3", "10.1.2.0/24"), ("10.1.2.", None)],
    )


def test_covering_cidr_returns_smallest_range_containing_both_ips(spark):
    cases = [
        (["10.1.2.3", "10.1.2.3"], "10.1.2.3/32"),
        (["10.1.2.65", "10.1.2.127"], "10.1.2.64/26"),
        (["255.1.2.127", "255.1.2.128"], "255.1.2.0/24"),
        (["127.0.0.0", "128.0.0.0"], "0.0.0.0/0"),
    ]

    def get_covering_cidr(ip_pair):
        return addresses.covering_cidr(
            *(addresses.ipv4_number(ip_pair[i]) for i in (0, 1))
        )

    assert_function_outputs(spark, get_covering_cidr, "array<string>", cases)
