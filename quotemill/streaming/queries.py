"""Queries that run each streaming job to completion on replayed input tables and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.ingest.queries import create_staging_overlay
from quotemill.ingest.staging import LOAD
from quotemill.medallion.models import PROFILE_COLUMNS, SILVER_QUOTE_SOURCES
from quotemill.medallion.queries import create_scratch_lakehouse
from quotemill.runtime import new_scratch_path
from quotemill.sources.inputs import read_input
from quotemill.sources.lake import open_table
from quotemill.streaming import loads, monitors, quote_ingestion
from quotemill.streaming.batches import (
    BATCH_COLUMN,
    PERIOD_COLUMN,
    StreamSettings,
    replay_input,
)
from quotemill.tables import QUOTES


def _replay_settings(spark: SparkSession) -> StreamSettings:
    """Return settings that partition by month, because each replayed batch spans the full history."""
    return StreamSettings(new_scratch_path(spark, "progress"), grain="month")


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame,
    *static_loaders: loads.StockListingLoader
) -> DataFrame:
    spark = stream.sparkSession
    path = new_scratch_path(spark, "streamed")
    start_query(
        stream, *static_loaders, path, _replay_settings(spark)
    ).awaitTermination()
    result_df = open_table(spark, path).read()
    return result_df.drop(
        BATCH_COLUMN,
        PERIOD_COLUMN,
        *[name for name in result_df.columns if name.startswith("_")]
    )


def _make_listing_loader(
    spark: SparkSession, data_dir: str
) -> loads.StockListingLoader:
    return lambda: read_input(spark, data_dir, "stock")


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that streaming ingestion adds to the history, each with its source response id."""
    staging = create_staging_overlay(spark, data_dir)
    responses = replay_input(spark, data_dir, "quote_responses")
    listing_loader = _make_listing_loader(spark, data_dir)
    quote_ingestion.start_quote_ingestion(
        responses, listing_loader, staging, _replay_settings(spark)
    ).awaitTermination()
    new_quotes = staging.with_loads(QUOTES).filter(
        F.col(LOAD).startswith(quote_ingestion.STREAM_LABEL_PREFIX)
    )
    return new_quotes.select(
        "response_id", "position", "symbol", "regularMarketTime", "regularMarketPrice"
    )


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into the bronze tables and return per-file statistics."""
    bronze = loads.StreamingBronzeTables(spark, new_scratch_path(spark, "bronze"))
    bronze.start(
        replay_input(spark, data_dir, "export_files"), _replay_settings(spark)
    ).awaitTermination()
    return bronze.contents()


def stream_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver quotes, enriched and deduplicated as they arrive."""
    quotes = replay_input(
        spark, data_dir, "stock_quotes", ["id", *SILVER_QUOTE_SOURCES.values()]
    )
    return _run_stream_to_completion(
        loads.start_silver_quotes, quotes, _make_listing_loader(spark, data_dir)
    )


def stream_gold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold stock table, updated incrementally without rescanning the history."""
    quotes = replay_input(
        spark,
        data_dir,
        "stock_quotes",
        ["symbol", "regularMarketTime", *PROFILE_COLUMNS],
    )
    lake = create_scratch_lakehouse(spark)
    loads.start_gold_stock(
        quotes, _make_listing_loader(spark, data_dir), lake, _replay_settings(spark)
    ).awaitTermination()
    return lake.read("gold.stock")


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price bars, including updates from late-arriving quotes."""
    quotes = replay_input(
        spark, data_dir, "stock_quotes", ["id", *QUOTES.key, "regularMarketPrice"]
    )
    return _run_stream_to_completion(monitors.start_hourly_bars, quotes)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per symbol, day and direction for price moves of 5% or more."""
    quotes = replay_input(
        spark,
        data_dir,
        "stock_quotes",
        ["id", *QUOTES.key, "regularMarketChangePercent"],
    )
    return _run_stream_to_completion(monitors.start_price_alerts, quotes)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote feed's failure metrics over 15-minute sliding windows."""
    return _run_stream_to_completion(
        monitors.start_feed_health, replay_input(spark, data_dir, "quote_responses")
    )
