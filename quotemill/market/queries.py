"""Market report queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.market import dashboards, dividends, prices, risk, sectors, studies
from quotemill.sources.inputs import read_input, read_inputs


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polled quotes into one OHLCV bar per symbol and day."""
    return prices.build_daily_bars(read_input(spark, data_dir, "stock_quotes"))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's price over trading days, for charts and valuations."""
    return prices.forward_fill_prices(read_input(spark, data_dir, "stock_quotes"))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end prices and monthly returns, ranked across the market."""
    return prices.compute_monthly_returns(read_input(spark, data_dir, "stock_quotes"))


def rolling_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and 52-week ranges from the stored history instead of using the feed's values."""
    return prices.compute_rolling_statistics(
        read_input(spark, data_dir, "stock_quotes")
    )


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index for price chart overlays."""
    return prices.compute_trend_indicators(read_input(spark, data_dir, "stock_quotes"))


def dividend_yield_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dividend's yield relative to the last close before the payment date."""
    return dividends.compute_yields_at_payment(
        *read_inputs(spark, data_dir, "stock_dividends", "stock_quotes")
    )


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing 12-month dividend yield at every close."""
    return dividends.compute_trailing_yields(
        *read_inputs(spark, data_dir, "stock_dividends", "stock_quotes")
    )


def annual_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual dividend totals, year-over-year growth and the count of consecutive paying years."""
    return dividends.compute_annual_dividends(
        read_input(spark, data_dir, "stock_dividends")
    )


def dividend_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for subsequent dividends."""
    return dividends.adjust_prices_for_dividends(
        *read_inputs(spark, data_dir, "stock_dividends", "stock_quotes")
    )


def holding_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualized buy-and-hold internal rate of return, including dividends."""
    return dividends.compute_holding_returns(
        *read_inputs(spark, data_dir, "stock_dividends", "stock_quotes")
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, 5th-percentile daily return and maximum drawdown per symbol."""
    return risk.compute_risk_metrics(read_input(spark, data_dir, "stock_quotes"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market."""
    return risk.compute_betas(read_input(spark, data_dir, "stock_quotes"))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's returns with those of the ten largest stocks in its industry."""
    return risk.compute_peer_correlations(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market cap and fundamentals at the industry, sector and market levels."""
    return sectors.compute_sector_totals(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def sector_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's percentile ranks within its sector, for a screener."""
    return sectors.compute_peer_percentiles(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market-cap-weighted price index per sector."""
    return sectors.compute_sector_indexes(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price change quantiles per sector and month."""
    return sectors.estimate_change_quantiles(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized dashboard row per listed stock."""
    return dashboards.build_stock_overview(
        *read_inputs(
            spark,
            data_dir,
            "stock",
            "stock_quotes",
            "stock_indicators",
            "stock_dividends",
        )
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded stocks."""
    return dashboards.build_leaderboards(
        *read_inputs(spark, data_dir, "stock", "stock_quotes")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and new 52-week highs and lows per day."""
    return dashboards.compute_market_breadth(
        read_input(spark, data_dir, "stock_quotes")
    )


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative value and turnover of momentum quintile portfolios, rebalanced monthly."""
    return studies.build_momentum_portfolios(
        read_input(spark, data_dir, "stock_quotes")
    )


def dividend_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns over the ten trading days around each ex-dividend date."""
    return studies.compute_dividend_event_returns(
        *read_inputs(spark, data_dir, "stock_dividends", "stock_quotes")
    )


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely splits (persistent price jumps by an integer ratio) across archived and current quotes."""
    return studies.detect_splits(_read_full_quote_history(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all historical closes on the current share basis to remove discontinuities caused by splits."""
    return studies.adjust_prices_for_splits(_read_full_quote_history(spark, data_dir))


def _read_full_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, quotes = read_inputs(spark, data_dir, "quote_archive", "stock_quotes")
    return archive.union(quotes.select(archive.columns))
