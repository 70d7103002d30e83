import csv
import io
import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions.arrays import median_of
from quotemill.functions.csv_lines import (
    first_line,
    split_blocks,
    split_cells,
    split_lines,
)
from quotemill.functions.json_values import (
    is_json,
    is_json_object,
    is_truthy,
    to_json_text,
    json_type,
    parse_object,
    read_json_as,
)
from quotemill.functions.symbols import (
    add_suffix,
    fold_key,
    is_fractional,
    strip_suffix,
)
from quotemill.functions.times import (
    format_market_time,
    market_day,
    read_date,
    read_time,
    written_date,
)
from quotemill.functions.urls import hide_tokens
from quotemill.functions.values import read_as
from quotemill.runtime import create_local_dataframe
from tests.comparison import to_sorted_rows

SPECIAL_CHARS_TEXT = st.text(
    st.sampled_from(" \"\\,:{}[]'aé5u\t\U0001f4c8"), max_size=8
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | SPECIAL_CHARS_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHARS_TEXT, children, max_size=3),
    max_leaves=4,
)


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column expression on each input, preserving input order."""

    def evaluate(expression, inputs, data_type="string"):
        df = create_local_dataframe(
            spark, enumerate(inputs), f"place int, given {data_type}"
        )
        results = dict(
            to_sorted_rows(
                df.select("place", expression(F.col("given")).alias("result"))
            )
        )
        return [results[index] for index in range(len(results))]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(expression, cases: dict):
        assert dict(zip(cases, apply(expression, cases), strict=True)) == cases

    return assert_cases


def parse_json_value(text):
    return parse_object(F.concat(F.lit('{"v": '), text, F.lit("}")), {"v": "string"}).v


def test_strip_suffix_always_removes_last_three_characters(check):
    check(
        strip_suffix,
        {"AAAA3.SA": "AAAA3", "AAAA3": "AA", "ABC": "", "AB": "", "": "", None: None},
    )


@given(st.lists(SPECIAL_CHARS_TEXT, min_size=20))
def test_strip_suffix_inverts_add_suffix(apply, symbols):
    assert apply(lambda symbol: strip_suffix(add_suffix(symbol)), symbols) == symbols


def test_is_fractional_requires_trailing_uppercase_f(check):
    check(
        is_fractional,
        {
            "AAAA3F": True,
            "AAAA3": False,
            "FFFF3": False,
            "aaaa3f": False,
            "AAAA3F ": False,
        },
    )


def test_fold_key_normalizes_only_case_accents_and_trailing_spaces(check):
    check(
        fold_key,
        {
            "AÇÃO3  ": "acao3",
            "AC\u0327AO3": "acao3",
            " A": " a",
            "A\t": "a\t",
            "Ø": "ø",
            None: None,
        },
    )


def test_equivalent_timestamp_formats_parse_to_same_instant(check):
    timestamps = [
        "2023-08-02T01:30:00.000Z",
        "2023-08-01T22:30:00-03:00",
        "2023-08-01 22:30:00",
        "2023-08-02 07:00:00+05:30",
    ]
    check(read_time, dict.fromkeys(timestamps, datetime(2023, 8, 2, 1, 30)))


def test_naive_timestamps_use_historical_exchange_dst(check):
    check(
        read_time, {"2018-01-15T10:00:00.5": datetime(2018, 1, 15, 12, 0, 0, 500_000)}
    )


def test_invalid_timestamps_parse_to_null(check):
    invalid_timestamps = [
        "",
        "2023-08-01",
        "2023-08-01T22:30Z",
        "2023-02-29T10:00:00Z",
        "2023-08-01T22:30:00.1234567Z",
    ]
    invalid_timestamps += [
        "2023-08-01T22:30:00Z ",
        "2023-08-01T22:30:00Z\n",
        "2023-08-01T22:30:00-0300",
        "1690939800000",
    ]
    check(read_time, dict.fromkeys(invalid_timestamps))


def test_market_time_ignores_session_time_zone_dst(check):
    """The last two cases fall in the session time zone's DST gap and overlap, respectively."""
    utc_to_market_time = {
        "2023-08-02T01:30:00.900Z": "2023-08-01 22:30:00",
        "2023-09-24T05:30:00Z": "2023-09-24 02:30:00",
        "2023-04-01T14:30:00Z": "2023-04-01 11:30:00",
    }
    check(lambda text: format_market_time(read_time(text)), utc_to_market_time)
    check(
        lambda text: market_day(read_time(text)),
        {
            text: date.fromisoformat(market_time[:10])
            for text, market_time in utc_to_market_time.items()
        },
    )


def test_date_parsing_requires_exact_format_and_valid_date(check):
    check(
        read_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2023-1-5": None,
            "0000-01-01": None,
            "2023-01-05 ": None,
        },
    )
    check(
        written_date,
        {"2023-08-01T22:30:00-03:00": "2023-08-01", "NaT": None, None: None},
    )


def test_number_parsing_is_strict(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1.", ".5", "12,50", "NaN", "Infinity", "1e999", "1d", "0x1"]
    )
    check(
        lambda text: read_as(text, "double"),
        {
            "+1.5e3": 1500.0,
            "-07": -7.0,
            "1.7e308": 1.7e308,
            "5e-324": 5e-324,
            **invalid_cases,
        },
    )
    check(
        lambda text: read_as(text, "int"),
        {"+12": 12, "12.0": None, "2147483648": None, **invalid_cases},
    )


def test_negative_zero_preserves_sign(apply):
    assert (
        math.copysign(1, apply(lambda text: read_as(text, "double"), ["-0.0"])[0]) == -1
    )


def test_is_json_requires_single_well_formed_document(check):
    # Synthetic, deliberately malformed documents.
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        '"\t"',
        '"\\"',
    ]
    well_formed = ["null", "1", '""', " [ ] ", '{"a": 1, "a": 2}', '"\\\\"', '"\\""']
    check(is_json, dict.fromkeys(malformed, False) | dict.fromkeys(well_formed, True))
    check(
        is_json_object,
        dict.fromkeys([*malformed, "null", "[{}]", '""'], False)
        | {"{}": True, '{"a": [{}]}': True},
    )


@given(st.lists(JSON_VALUES, min_size=40), st.booleans())
def test_json_values_match_stdlib_decoder(apply, values, ensure_ascii):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
        dict: "object",
    }

    def describe_value(text):
        value = parse_json_value(text)
        return F.struct(
            json_type(value).alias("type"),
            is_truthy(value).alias("truthy"),
            to_json_text(value).alias("text"),
        )

    results = apply(
        describe_value,
        [json.dumps(value, ensure_ascii=ensure_ascii, indent=1) for value in values],
    )
    assert [
        (result["type"], result["truthy"], json.loads(result["text"]))
        for result in results
    ] == [(json_types[type(v)], bool(v), v) for v in values]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            {
                '" a\\"b"': ' a"b',
                '""': "",
                '"false"': "false",
                "false": None,
                "1": None,
                "[]": None,
            },
        ),
        (
            "double",
            {
                "1.5": 1.5,
                '"1.5"': 1.5,
                "1e999": None,
                "9" * 400: None,
                '"NaN"': None,
                '" 1"': None,
                "true": None,
            },
        ),
        (
            "int",
            {
                "12.0": 12,
                '"1e2"': 100,
                "12.5": None,
                "-2147483648": -(2**31),
                "2147483648": None,
            },
        ),
    ],
)
def test_json_values_cast_only_to_compatible_types(check, data_type, cases):
    check(lambda text: read_json_as(parse_json_value(text), data_type), cases)


@given(
    st.lists(st.lists(SPECIAL_CHARS_TEXT, min_size=1, max_size=5), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_cells_round_trips_csv_writer_output(apply, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(split_cells, buffer.getvalue().splitlines()) == records


def test_split_lines_splits_on_lf_or_crlf(check):
    check(
        split_lines,
        {"a\r\nb\n\nc\rd": ["a", "b", "", "c\rd"], "a\n": ["a", ""], "": [""]},
    )


def test_split_blocks_and_first_line_respect_line_endings(check):
    check(
        lambda text: split_blocks(text, 2),
        {"a\r\n\nb\nc\nd\r": ["a\r\n\n", "b\nc\n", "d\r", ""], "": [""]},
    )
    check(first_line, {"a\r\nb\nc": "a", "a\r": "a\r", "\na": "", "": ""})


def test_url_tokens_are_redacted(apply):
    # The token is a dummy value.
    texts = [
        "GET /?token=s3cret failed",
        "/?a=1&TOKEN=s3cret&b=2",
        '{"url": "/?token\\u003ds3cret"}',
    ]
    assert apply(hide_tokens, texts) == [
        "GET /?[token hidden] failed",
        "/?a=1&[token hidden]&b=2",
        '{"url": "/?[token hidden]"}',
    ]


def test_median_of_array(apply):
    assert apply(
        median_of, [[5.0], [9.0, 1.0, 2.0], [4.0, 1.0, 9.0, 2.0]], "array<double>"
    ) == [5.0, 2.0, 3.0]
