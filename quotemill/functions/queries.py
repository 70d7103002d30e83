"""Queries that apply the column expressions to a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.symbols import add_suffix, strip_suffix
from quotemill.functions.times import format_dates
from quotemill.functions.urls import build_request_url
from quotemill.sources.inputs import read_input

EXAMPLE_QUOTE_ENDPOINT = "https://feed.example/api/quote/"


def stock_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fundamentals provider's ticker for each stock."""
    return read_input(spark, data_dir, "stock").select(
        "symbol", add_suffix(F.col("symbol")).alias("ticker")
    )


def dividend_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dividend's ticker to its stock symbol."""
    ticker = F.col("symbol")
    return read_input(spark, data_dir, "stock_dividends").select(
        "id", ticker.alias("ticker"), strip_suffix(ticker).alias("symbol")
    )


def quote_urls(
    spark: SparkSession, data_dir: str, endpoint: str = EXAMPLE_QUOTE_ENDPOINT
) -> DataFrame:
    """Build the quote request URL for each stock."""
    return read_input(spark, data_dir, "stock").select(
        "symbol", build_request_url(endpoint, F.col("symbol")).alias("url")
    )


def series_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange-local date of every entry in each distinct dividend series."""
    series_df = (
        read_input(spark, data_dir, "dividend_responses")
        .select("response_id", "dates")
        .distinct()
    )
    dates_df = series_df.select(
        "response_id",
        F.posexplode(format_dates(F.col("dates"))).alias("at", "paymentDate"),
    )
    return dates_df.select(
        "response_id", (F.col("at") + 1).alias("position"), "paymentDate"
    )
