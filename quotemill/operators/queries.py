"""Queries that apply the relational operators to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import read_time
from quotemill.operators.latest import get_latest_and_undated, get_max_per_key
from quotemill.sources.inputs import read_input


def _read_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_input(spark, data_dir, "stock_quotes")
    return quotes.select(
        "symbol",
        F.col("id").alias("quote_id"),
        read_time(F.col("regularMarketTime")).alias("quote_time"),
    )


def _read_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stock").withColumnRenamed("id", "stock_id")


def stocks_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stocks to quotes on symbol, dropping orphan quotes and stocks without quotes."""
    return _read_stocks(spark, data_dir).join(
        _read_quote_times(spark, data_dir), "symbol"
    )


def stocks_and_any_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stocks to quotes on symbol. A stock without quotes appears once, with null quote columns.

    Adaptive query execution cannot split skewed partitions on the nullable side of an outer join, which is where the
    hot symbols are. This therefore unions an inner join with an anti-join against the distinct quoted symbols.
    """
    quoted_symbols = _read_quote_times(spark, data_dir).select("symbol").distinct()
    unmatched_stocks = _read_stocks(spark, data_dir).join(
        quoted_symbols, "symbol", "left_anti"
    )
    return stocks_with_quotes(spark, data_dir).unionByName(
        unmatched_stocks, allowMissingColumns=True
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's distinct quotes at its latest timestamp, plus those with a null timestamp."""
    return get_latest_and_undated(
        _read_quote_times(spark, data_dir).distinct(), "symbol", "quote_time"
    )


def last_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote timestamp for each symbol."""
    return get_max_per_key(_read_quote_times(spark, data_dir), "symbol", "quote_time")


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of symbol, names and logo URL in the quote history."""
    return (
        read_input(spark, data_dir, "stock_quotes")
        .select("symbol", "shortName", "longName", "logourl")
        .distinct()
    )
