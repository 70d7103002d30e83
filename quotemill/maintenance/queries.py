"""Maintenance jobs over a directory of input tables. Each leaves its inputs unchanged and returns its result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.ingest.feeds import QUOTE_FEED
from quotemill.ingest.queries import NEW_LOAD, checked_feed
from quotemill.ingest.responses import ARRIVAL_ORDER
from quotemill.maintenance import versions
from quotemill.maintenance.merges import (
    apply_dividend_revisions,
    merge_export,
    deduplicate_dividends,
)
from quotemill.maintenance.quote_history import DailyQuoteHistory, compact_quotes
from quotemill.medallion.bronze import with_lake_types
from quotemill.operators.keys import get_rows_to_insert, deduplicate
from quotemill.runtime import run_concurrently, new_scratch_path
from quotemill.sources.inputs import read_input, read_inputs
from quotemill.sources.lake import create_scratch_table
from quotemill.sources.raw_zone import parse_export_lines
from quotemill.tables import QUOTES


def merge_export_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the partial CSV export into the bronze quotes and return them with the merge action for each id."""
    quotes, files = read_inputs(spark, data_dir, "stock_quotes", "export_files")
    bronze = create_scratch_table(
        spark,
        "bronze_quotes",
        copy_of=with_lake_types(deduplicate(quotes, "id"), QUOTES),
    )
    merged = merge_export(
        bronze,
        QUOTES,
        parse_export_lines(files),
        quarantine=create_scratch_table(spark, "quarantine"),
    )
    return merged.select(
        "id", "symbol", "regularMarketPrice", "marketCap", "regularMarketTime", "action"
    )


def upsert_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's revised amounts into the deduplicated dividend table and return the result."""
    dividends, responses, stock = read_inputs(
        spark, data_dir, "stock_dividends", "dividend_responses", "stock"
    )
    target = create_scratch_table(
        spark, "corrected_dividends", copy_of=deduplicate_dividends(dividends)
    )
    return apply_dividend_revisions(target, responses, stock)


def refresh_gold_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly ingested quotes to the gold history and return daily row counts before and after the load."""
    existing = read_input(spark, data_dir, "stock_quotes")
    history = DailyQuoteHistory(spark, new_scratch_path(spark, "gold_quotes"))
    _, checked = run_concurrently(
        spark,
        [
            partial(history.rebuild, existing),
            partial(checked_feed, spark, data_dir, QUOTE_FEED),
        ],
    )
    history.add(
        get_rows_to_insert(
            QUOTE_FEED.valid(checked), existing, QUOTES.key, ARRIVAL_ORDER, sieve=True
        ),
        NEW_LOAD,
    )
    return history.effect_of(NEW_LOAD)


def compact_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the quote history and return the deduplicated quotes with their source row counts."""
    history = create_scratch_table(
        spark, "quote_history", copy_of=read_input(spark, data_dir, "stock_quotes")
    )
    return compact_quotes(history).select(
        "id", "symbol", "quote_time", "regularMarketPrice", "copies"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table of each symbol's names and logo."""
    history = versions.build_profile_versions(
        read_input(spark, data_dir, "stock_quotes")
    )
    return create_scratch_table(spark, "profile_history").overwrite(history).read()


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of company fundamentals across all runs."""
    history = versions.build_indicator_versions(
        *read_inputs(spark, data_dir, "indicator_responses", "stock")
    )
    return create_scratch_table(spark, "indicator_history").overwrite(history).read()


def indicator_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that reloading the fundamentals would make."""
    return versions.preview_indicator_reload(
        *read_inputs(
            spark, data_dir, "indicator_responses", "stock", "stock_indicators"
        )
    )


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's status in the listing feed: still listed, dropped or never listed."""
    return versions.compute_listing_periods(
        *read_inputs(spark, data_dir, "listing_responses", "stock")
    )
