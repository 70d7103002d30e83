"""Daily time series shared by all market metrics.

Quotes can be heavily skewed by symbol, but each symbol has at most one close per day. Quotes are therefore aggregated
to daily closes first, which bounds each per-symbol window partition by the number of days.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.arrays import evaluate_once
from quotemill.functions.symbols import has_suffix, strip_suffix
from quotemill.functions.times import market_day, read_date, read_time
from quotemill.functions.values import is_positive
from quotemill.operators.latest import get_last_per_key

MAX_RETURN_GAP_DAYS = 5
MAX_DAILY_FACTOR = 2.0


def symbol_day_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by market day."""
    return Window.partitionBy("symbol").orderBy(F.unix_date("market_day"))


def so_far() -> WindowSpec:
    """Return an expanding window from a symbol's first day through the current row."""
    return symbol_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def dated(quotes: DataFrame) -> DataFrame:
    """Add ``quote_time`` and ``market_day``, dropping quotes whose timestamp cannot be parsed."""
    parsed_quotes = quotes.withColumn(
        "quote_time", evaluate_once(read_time(F.col("regularMarketTime")))
    )
    return parsed_quotes.filter("quote_time IS NOT NULL").withColumn(
        "market_day", market_day(F.col("quote_time"))
    )


def priced(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a valid timestamp and a positive ``price``."""
    price = F.col("regularMarketPrice")
    return dated(quotes.filter(is_positive(price))).withColumn("price", price)


def quote_order() -> Column:
    """Build an exact numeric sort key that orders quotes by ``quote_time``, then by ``id`` with nulls first.

    A struct of the two would give the same order, but Spark's hash aggregation requires fixed-width values. With a
    struct, it falls back to sort aggregation and sorts all quotes on both sides of the shuffle.
    """
    return F.unix_micros("quote_time") * F.lit(Decimal(2**64)) + F.coalesce(
        "id", F.lit(-(2**63))
    )


def closes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the last positive price per symbol and market day as ``close``, with ``columns`` from the same quote."""
    candidates = priced(quotes).withColumns(
        {"close": F.col("price"), "quote_order": quote_order()}
    )
    last_values = [
        F.max_by(name, "quote_order").alias(name) for name in ("close", *columns)
    ]
    return candidates.groupBy("symbol", "market_day").agg(*last_values)


def daily_return() -> Column:
    """Compute the return since the symbol's previous close.

    The result is null if the gap exceeds five calendar days or the price halves or doubles (a split or a data error).
    """
    price_ratio = F.col("close") / F.lag("close").over(symbol_day_window())
    gap_days = F.datediff("market_day", F.lag("market_day").over(symbol_day_window()))
    is_valid = (
        (gap_days <= MAX_RETURN_GAP_DAYS)
        & (price_ratio > 1 / MAX_DAILY_FACTOR)
        & (price_ratio < MAX_DAILY_FACTOR)
    )
    return F.when(is_valid, price_ratio - 1)


def returns(daily_closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` to the closes and drop rows where it is null."""
    return daily_closes.withColumn("daily_return", daily_return()).filter(
        "daily_return IS NOT NULL"
    )


def filter_by_min_rows(daily_rows: DataFrame, min_rows: int) -> DataFrame:
    """Filter to symbols that have at least ``min_rows`` rows."""
    return (
        daily_rows.withColumn("_days", F.count("*").over(Window.partitionBy("symbol")))
        .filter(F.col("_days") >= min_rows)
        .drop("_days")
    )


def get_paid_dividends(dividends: DataFrame) -> DataFrame:
    """Return deduplicated, positive dividends with a valid date. ``symbol`` is null if ``ticker`` lacks its suffix."""
    ticker = F.col("ticker")
    payments = dividends.filter(is_positive(F.col("amount"))).select(
        "id",
        F.col("symbol").alias("ticker"),
        evaluate_once(read_date(F.col("paymentDate"))).alias("paymentDate"),
        "amount",
    )
    return (
        payments.filter("paymentDate IS NOT NULL")
        .distinct()
        .withColumn("symbol", F.when(has_suffix(ticker), strip_suffix(ticker)))
    )


def get_fundamentals_by_symbol(indicators: DataFrame, *columns: str) -> DataFrame:
    """Select the given fundamentals keyed by unsuffixed ``symbol``, dropping tickers that lack the suffix."""
    ticker = F.col("symbol")
    return indicators.filter(has_suffix(ticker)).select(
        strip_suffix(ticker).alias("symbol"), *columns
    )


def get_latest_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return ``quote_time`` and ``columns`` from each symbol's latest quote. Timestamps must already be parsed."""
    candidates = quotes.select("symbol", "quote_time", "id", *columns)
    return get_last_per_key(candidates, ["symbol"], ["quote_time", "id"]).drop("id")
