"""Boundary tests for each rule, with hand-computed expected results independent of the reference SQL."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest

from quotemill.ingest import queries as ingest
from quotemill.maintenance import queries as maintenance
from quotemill.market import dividends
from quotemill.market import queries as market
from quotemill.market.series import closes, returns
from quotemill.medallion import queries as medallion
from quotemill.quality import queries as quality
from tests.comparison import assert_rows_equal
from tests.rows import (
    make_daily_quotes,
    make_export_file,
    make_dataframe,
    quote,
    response,
    stored,
    write_inputs,
)


def day(day_offset: int) -> date:
    return date(2023, 1, 2) + timedelta(day_offset)


def on(day_offset: int, price: float = 10.0, symbol: str = "A", **columns) -> dict:
    return quote(symbol, f"{day(day_offset)}T18:00:00Z", price, **columns)


def make_dividend(day_offset: int, amount: float = 1.0, ticker: str = "A.SA") -> dict:
    return stored(ticker, paymentDate=str(day(day_offset)), amount=amount)


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    return lambda query, **tables: query(spark, write_inputs(tmp_path, **tables))


def test_returns_exclude_gaps_over_five_days_and_halved_or_doubled_prices(spark):
    quotes = [
        on(0, 8),
        on(5, 10),
        on(11, 16),
        on(12, 32),
        on(13, 16),
        on(14, 31),
        on(15, 15.5),
        on(16, 7.8275),
    ]
    result_df = returns(closes(make_dataframe(spark, "stock_quotes", quotes))).select(
        "market_day", "daily_return"
    )
    assert_rows_equal(result_df, [(day(5), 0.25), (day(14), 0.9375), (day(16), -0.495)])


def test_daily_bars_end_at_exchange_midnight_and_break_ties_by_id(run):
    quotes = [
        quote("A", "2023-01-03T02:59:59Z", 7.0, regularMarketVolume=50.0),
        quote(
            "A",
            "2023-01-02 23:59:59",
            6.0,
            regularMarketDayHigh=4.0,
            regularMarketDayLow=9.0,
        ),
        quote("A", "2023-01-03T03:00:00Z", 5.0, regularMarketOpen=5.5),
    ]
    expected = [
        ("A", day(0), 7.0, 9.0, 4.0, 6.0, 50.0, 2),
        ("A", day(1), 5.5, 5.0, 5.0, 5.0, None, 1),
    ]
    assert_rows_equal(run(market.daily_bars, stock_quotes=quotes * 2), expected)


def test_rolling_windows_cover_364_days_for_price_and_90_for_volume(run):
    volumes = {274: 30.0, 363: 10.0, 364: 2.0}
    quotes = [
        on(0, 99),
        *(
            on(day_offset, 10, regularMarketVolume=volume)
            for day_offset, volume in volumes.items()
        ),
    ]
    result_df = run(market.rolling_quote_stats, stock_quotes=quotes).select(
        "market_day", "high_52w", "avg_volume_3m"
    )
    assert_rows_equal(
        result_df,
        [
            (day(0), 99.0, None),
            (day(274), 99.0, 30.0),
            (day(363), 99.0, 20.0),
            (day(364), 10.0, 6.0),
        ],
    )


def test_trailing_yield_includes_dividend_from_payment_date_through_day_364(run):
    quotes = [on(day_offset) for day_offset in (-1, 0, 364, 365)]
    result_df = run(
        market.trailing_dividend_yield,
        stock_quotes=quotes,
        stock_dividends=[make_dividend(0), make_dividend(0, 0.5)] * 2,
    )
    expected = [
        (day(-1), 0, 0.0),
        (day(0), 2, 0.15),
        (day(364), 2, 0.15),
        (day(365), 0, 0.0),
    ]
    assert_rows_equal(
        result_df.select("market_day", "payments", "trailing_yield"), expected
    )


def test_monthly_returns_share_rank_on_ties_and_are_null_after_missing_month(run):
    quotes = [on(0, 8, symbol) for symbol in "ABCD"]
    quotes += [on(30, 10, "A"), on(30, 10, "B"), on(30, 6, "C"), on(60, 9, "D")]
    result_df = run(market.monthly_performance, stock_quotes=quotes).filter(
        "month > '2023-01-01'"
    )
    expected = [("A", 0.25, 1), ("B", 0.25, 1), ("C", -0.25, 3), ("D", None, None)]
    assert_rows_equal(
        result_df.select("symbol", "month_return", "month_rank"), expected
    )


def test_irr_requires_90_days_and_raises_on_non_convergence(run, monkeypatch):
    quotes = [
        on(0, 100),
        on(730, 100),
        on(0, 5, "B"),
        on(90, 5, "B"),
        on(0, 5, "C"),
        on(89, 9, "C"),
    ]
    tables = {
        "stock_quotes": quotes,
        "stock_dividends": [
            make_dividend(day_offset, 10.0) for day_offset in (0, 365, 730, 731)
        ],
    }
    result_df = run(market.holding_irr, **tables).select(
        "symbol", "dividends", "annual_factor"
    )
    assert_rows_equal(result_df, [("A", 2, 1.1), ("B", 0, 1.0)])
    monkeypatch.setattr(dividends, "NEWTON_STEPS", 2)
    with pytest.raises(Exception, match="did not converge"):
        run(market.holding_irr, **tables).collect()


def test_split_requires_sustained_near_integer_ratio_and_surrounding_closes(run):
    prices_by_symbol = {
        "SPLIT": [22.0] * 5 + [10.0] * 5,
        "BACK": [1.0] * 5 + [1000.0] * 5,
        "ODD": [22.5] * 5 + [10.0] * 5,
        "SLIP": [20.0] * 5 + [10.0] * 2 + [20.0] * 3,
        "YOUNG": [20.0] * 4 + [10.0] * 6,
        "FRESH": [20.0] * 6 + [10.0] * 4,
    }
    quote_histories = [
        make_daily_quotes(symbol, prices) for symbol, prices in prices_by_symbol.items()
    ]
    archived_quotes, recent_quotes = (
        [row for history in quote_histories for row in history[period]]
        for period in (slice(5), slice(5, None))
    )
    result_df = run(
        market.suspected_splits,
        quote_archive=archived_quotes,
        stock_quotes=recent_quotes,
    )
    expected = [("SPLIT", day(5), "split", 2), ("BACK", day(5), "reverse", 1000)]
    assert_rows_equal(
        result_df.select("symbol", "market_day", "kind", "ratio"), expected
    )


def test_adjusted_prices_are_continuous_across_splits(run):
    result_df = run(
        market.split_adjusted_prices,
        stock_quotes=make_daily_quotes("A", [40.0] * 5 + [10.0] * 5 + [20.0] * 5),
    )
    assert_rows_equal(
        result_df.select("shares", "adjusted_close").distinct(),
        [(2.0, 20.0), (0.5, 20.0), (1.0, 20.0)],
    )


def test_non_trading_day_dividends_roll_forward_into_one_event(run):
    quotes = [
        on(0, 8),
        on(1, 10),
        on(4, 7.5),
        *(on(day_offset, 10, "B") for day_offset in (0, 1, 4)),
    ]
    payments = [
        make_dividend(2),
        make_dividend(3),
        make_dividend(0, ticker="B.SA"),
        make_dividend(5, ticker="B.SA"),
    ]
    result_df = run(
        market.dividend_event_study, stock_quotes=quotes, stock_dividends=payments
    )
    assert_rows_equal(
        result_df, [(-1, 1, 0.125, None, 0.125), (0, 1, -0.125, None, 0.0)]
    )


def test_momentum_portfolios_require_30_prior_returns_and_break_ties_by_symbol(run):
    january_prices = {"A": [10.0] * 31, "B": [10.0] * 31, "C": [20.0] + [16.0] * 30}
    later_prices = {"A": [12.0], "B": [11.0] * 28 + [12.1], "C": []}
    quotes = [
        row
        for symbol in "ABC"
        for row in make_daily_quotes(
            symbol, january_prices[symbol] + later_prices[symbol], date(2023, 1, 1)
        )
    ]
    result_df = run(
        market.backtest_momentum,
        stock_quotes=quotes + make_daily_quotes("SHORT", [10.0] * 30),
    )
    february = date(2023, 2, 1)
    march = date(2023, 3, 1)
    expected = [
        (february, 2, 1, 1, 1.0, 1.0),
        (february, 4, 1, 1, 1.2, 1.2),
        (february, 5, 1, 1, 1.1, 1.1),
    ]
    expected += [
        (march, 2, 1, 0, 1.0, 1.0),
        (march, 4, 1, 1, 1.1, 1.32),
        (march, 5, 1, 1, 1.0, 1.1),
    ]
    assert_rows_equal(result_df, expected)


def test_gaps_count_trading_days_only(run):
    quotes = [
        on(1),
        on(7),
        *(on(day_offset, None, "UNLISTED") for day_offset in (0, 2, 5, 9)),
    ]
    result_df = run(
        quality.quote_gaps, stock=[stored("A"), stored("NEVER")], stock_quotes=quotes
    )
    assert_rows_equal(
        result_df, [("A", day(2), day(5), 2, False), ("A", day(9), day(9), 1, True)]
    )


def test_price_spike_requires_more_than_4x_deviation_from_neighbours(run):
    prices = (
        [8.0] * 3 + [32.0, 8.0, 8.0, 32.5, 8.0, 8.0, 2.0, 8.0, 8.0, 1.5] + [8.0] * 3
    )
    result_df = run(quality.price_spikes, stock_quotes=make_daily_quotes("A", prices))
    assert_rows_equal(
        result_df.select("price", "reference_price"), [(32.5, 8.0), (1.5, 8.0)]
    )


def test_export_reconciliation_compares_values(run):
    stored_rows = [
        {"id": row_id, "symbol": "AAAA3.SA", "paymentDate": "2023-05-02", "amount": 0.5}
        for row_id in (1, 2, 3, 4)
    ]
    # The first record is crafted to cause a 64-bit hash collision with the stored row.
    csv_records = [
        "1,BBBB4.SA,2023-05-02,8.569849700482142e-211",
        "2,AAAA3.SA,2023-05-02,5e-1",
    ]
    csv_records += ["3,AAAA3.SA,2023-05-02,0.5", "3,AAAA3.SA,,0.5", "5,NEWW3.SA,,"]
    export_file = make_export_file(
        "stock_dividends", "\n".join(["id,symbol,paymentDate,amount", *csv_records])
    )
    result_df = run(
        quality.reconcile_export,
        stock_dividends=stored_rows,
        export_files=[export_file],
    ).drop("table_name")
    assert_rows_equal(
        result_df,
        [
            ("different", 2, 1, 3),
            ("same", 1, 2, 2),
            ("stored_only", 1, 4, 4),
            ("export_only", 1, 5, 5),
        ],
    )


def test_profile_history_forward_fills_nulls_and_allows_zero_duration_versions(run):
    names = [(0, "Old"), (1, None), (2, ""), (2, "Old")]
    result_df = run(
        maintenance.profile_history,
        stock_quotes=[on(day_offset, shortName=name) for day_offset, name in names],
    )
    start_time = datetime(2023, 1, 2, 18)
    change_time = datetime(2023, 1, 4, 18)
    expected = [
        (1, "Old", start_time, change_time, 2),
        (2, "", change_time, change_time, 1),
        (3, "Old", change_time, None, 1),
    ]
    assert_rows_equal(
        result_df.select("version", "shortName", "valid_from", "valid_to", "quotes"),
        expected,
    )


def test_provider_keys_map_to_indicator_columns(run):
    body = {
        "fullTimeEmployees": 7,
        "dividendYield": 0.1,
        "recommendationKey": "buy",
        "totalDebt": 2,
        "ebitda": 3,
    }
    result_df = run(
        ingest.ingest_indicators,
        stock=[stored("A")],
        indicator_responses=[response(body, ticker="A.SA")],
    )
    assert_rows_equal(
        result_df.select("employes", "dy", "recomendation", "debt", "ebitda"),
        [(7, 0.1, "buy", 2.0, 3.0)],
    )


def test_source_columns_map_to_silver_columns(run):
    quotes = [
        on(
            0,
            1.0,
            longName="Long",
            shortName="Short",
            marketCap=2.0,
            regularMarketVolume=3.0,
        )
    ]
    result_df = run(
        medallion.silver_stocks_quotes, stock=[stored("A")], stock_quotes=quotes
    )
    columns = "name", "shortName", "price", "marketCap", "volume", "time"
    assert_rows_equal(
        result_df.select(*columns),
        [("Long", "Short", 1.0, 2.0, 3.0, datetime(2023, 1, 2, 18))],
    )
