"""Test the selection of daily opening and closing quotes with boundary timestamps and ids."""

import pytest

from quotemill.market.prices import build_daily_bars
from quotemill.market.series import closes
from quotemill.runtime import create_local_dataframe
from tests.comparison import assert_rows_equal

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
SCHEMA = (
    "symbol string, regularMarketTime string, id long, regularMarketPrice double, regularMarketVolume double,"
    " regularMarketOpen double, regularMarketDayHigh double, regularMarketDayLow double"
)
# Maps each symbol to the (timestamp, id) of its first and last quotes.
DAYS = {
    "TIME": [
        ("2023-05-02T15:00:00.000001Z", HIGHEST_ID),
        ("2023-05-02T15:00:00.000002Z", LOWEST_ID),
    ],
    "TIE": [
        ("2023-05-02T15:00:00Z", HIGHEST_ID - 1),
        ("2023-05-02 12:00:00", HIGHEST_ID),
    ],
    "NO_ID": [("2023-05-02T15:00:00Z", None), ("2023-05-02T15:00:00Z", -1)],
    "LATE_NO_ID": [("2023-05-02T15:00:00Z", 1), ("2023-05-02T15:00:01Z", None)],
    "PAST": [("1950-06-01T15:00:00Z", 9), ("1950-06-01T15:00:00.000001Z", 8)],
    "FUTURE": [("9999-12-30T15:00:00Z", 1), ("9999-12-30T15:00:00Z", 2)],
}


@pytest.fixture(scope="module")
def quotes(split_spark):
    opening_quotes = [
        (symbol, *first, 1.0, 50.0, None, None, None)
        for symbol, (first, _) in DAYS.items()
    ]
    closing_quotes = [
        (symbol, *last, 2.0, None, None, None, None)
        for symbol, (_, last) in DAYS.items()
    ]
    return create_local_dataframe(
        split_spark, [*opening_quotes, *closing_quotes, *opening_quotes], SCHEMA
    )


def test_closes_take_all_values_from_last_quote(quotes):
    result = closes(quotes, "regularMarketVolume").drop("market_day")
    assert_rows_equal(result, [(symbol, 2.0, None) for symbol in DAYS])


def test_daily_bars_use_first_quote_as_open_and_last_as_close(quotes):
    result = build_daily_bars(quotes).select("symbol", "open", "close", "quotes")
    assert_rows_equal(result, [(symbol, 1.0, 2.0, 2) for symbol in DAYS])
