"""Check approximate and iterative results against brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from quotemill.market.dividends import compute_holding_returns
from quotemill.market.prices import compute_trend_indicators
from quotemill.market.queries import approx_change_quantiles, holding_irr
from quotemill.market.sql import SERIES_CTES
from quotemill.quality.queries import approx_active_symbols
from quotemill.quality.quote_audits import detect_price_spikes
from quotemill.quality.sql import PRICE_SPIKES_SQL
from quotemill.sources.inputs import read_input
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
)
from tests.rows import make_daily_quotes, make_dataframe, quote, stored


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def solve_rate_by_bisection(price: float, cash_flows: list[tuple[int, float]]) -> float:
    low, high = 1e-60, 1e60
    for _ in range(200):
        factor = (low * high) ** 0.5
        too_low = (
            sum(amount / factor ** (days / 365) for days, amount in cash_flows) > price
        )
        low, high = (factor, high) if too_low else (low, factor)
    return low


def test_holding_irr_matches_bisection(spark, data_dir):
    holdings_sql = f"""
        WITH {SERIES_CTES},
        held AS (
            SELECT symbol, min(market_day) AS since, max(market_day) AS until,
                arg_min(close, market_day) AS bought, arg_max(close, market_day) AS sold
            FROM closing GROUP BY symbol HAVING until - since >= 90
        )
        SELECT held.*, coalesce(list([paid_on - since, amount]) FILTER (id IS NOT NULL), [])
        FROM held LEFT JOIN paid ON ticker = symbol || '.SA' AND paid_on > since AND paid_on <= until
        GROUP BY ALL"""
    expected = [
        (
            symbol,
            start,
            end,
            len(dividends),
            solve_rate_by_bisection(
                buy_price, [*dividends, ((end - start).days, sell_price)]
            ),
        )
        for symbol, start, end, buy_price, sell_price, dividends in to_sorted_rows(
            run_sql(data_dir, holdings_sql)
        )
    ]
    assert expected
    assert_rows_equal(holding_irr(spark, data_dir), expected)


@pytest.mark.parametrize(("sold", "dividend"), [(1e-9, 1e-9), (1e9, 0.1), (1e-6, 9.9)])
def test_holding_irr_handles_extreme_prices(spark, sold, dividend):
    quotes = make_dataframe(
        spark,
        "stock_quotes",
        [
            quote("A", "2023-01-01T15:00:00Z", 10.0),
            quote("A", "2024-01-01T15:00:00Z", sold),
        ],
    )
    dividends = make_dataframe(
        spark,
        "stock_dividends",
        [stored("A.SA", paymentDate="2023-01-02", amount=dividend)],
    )
    factor = compute_holding_returns(dividends, quotes).first().annual_factor
    assert factor == pytest.approx(
        solve_rate_by_bisection(10.0, [(1, dividend), (365, sold)]), rel=1e-9, abs=0
    )


def test_ema_stays_accurate_over_long_price_history(spark):
    rng = Random(2)
    prices = [rng.uniform(5, 50) for _ in range(9000)]
    expected = prices[0]
    for price in prices[1:]:
        expected += (price - expected) * 2 / 27
    last_row = (
        compute_trend_indicators(
            make_dataframe(spark, "stock_quotes", make_daily_quotes("A", prices))
        )
        .orderBy("market_day")
        .tail(1)[0]
    )
    assert last_row.ema_26 == pytest.approx(expected, rel=1e-12)


def test_price_spikes_are_independent_of_block_boundaries(spark, odd_dir):
    assert_matches_sql(
        detect_price_spikes(read_input(spark, odd_dir, "stock_quotes"), block_size=2),
        odd_dir,
        PRICE_SPIKES_SQL,
    )


def test_approx_active_symbols_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {SERIES_CTES}
        SELECT period, count(DISTINCT symbol)
        FROM (SELECT symbol, unnest([market_day::varchar, strftime(market_day, '%Y-%m'), 'all']) AS period FROM dated)
        GROUP BY period"""
    exact_counts = dict(to_sorted_rows(run_sql(data_dir, exact_sql)))
    estimates = to_sorted_rows(approx_active_symbols(spark, data_dir))
    assert [period for period, *_ in estimates] == sorted(exact_counts, key=repr)
    for period, level, approx_count in estimates:
        assert level == {10: "day", 7: "month", 3: "all"}[len(period)]
        assert abs(approx_count - exact_counts[period]) <= max(
            2, 0.05 * exact_counts[period]
        )


def test_approx_change_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_sql = f"""
        WITH {SERIES_CTES}
        SELECT coalesce(sector, 'Unknown'), date_trunc('month', market_day)::date, list(change ORDER BY change)
        FROM (SELECT id, regularMarketChangePercent AS change FROM stock_quotes) JOIN dated USING (id)
        LEFT JOIN stock_indicators f ON f.symbol = dated.symbol || '.SA'
        WHERE change IS NOT NULL
        GROUP BY ALL"""
    values_by_group = {
        (sector, month): values
        for sector, month, values in to_sorted_rows(run_sql(data_dir, exact_sql))
    }
    estimates = to_sorted_rows(approx_change_quantiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for sector, month, quote_count, *quantiles in estimates:
        values = values_by_group[sector, month]
        assert quote_count == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.01) * quote_count
            assert bisect_right(values, estimate) >= (probability - 0.01) * quote_count
