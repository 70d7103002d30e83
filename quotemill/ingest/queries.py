"""Ingestion jobs that read a directory of input tables, write to shared scratch space and return their results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.ingest.extract import extract
from quotemill.ingest.feeds import (
    DIVIDEND_FEED,
    FEEDS,
    INDICATOR_FEED,
    QUOTE_FEED,
    SYMBOL_FEED,
    Feed,
)
from quotemill.ingest.replication import export_table, read_export
from quotemill.ingest.staging import LOAD, Staging
from quotemill.operators.keys import has_complete_key, drop_rare_duplicates
from quotemill.runtime import (
    run_concurrently,
    new_scratch_path,
    repartition_small_scan,
    union_all,
)
from quotemill.sources.inputs import read_input
from quotemill.tables import (
    DIVIDENDS,
    INDICATORS,
    QUOTES,
    STOCK,
    STORED_TABLES,
    TableSpec,
)

NEW_LOAD = "responses"


def create_staging_copy(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Staging:
    """Create a staging area seeded with deduplicated copies of the given stored tables."""
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    staging.start_from(
        {
            spec: drop_rare_duplicates(read_input(spark, data_dir, spec.name), "id")
            for spec in specs
        }
    )
    staging.ensure_tables()
    return staging


def checked_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Parse and validate a feed's responses for listed stocks."""
    return feed.check(
        read_input(spark, data_dir, feed.log), read_input(spark, data_dir, STOCK.name)
    )


def create_staging_overlay(spark: SparkSession, data_dir: str) -> Staging:
    """Create a staging area on top of the stored stocks, quotes and dividends without copying or modifying them."""
    archives = {
        spec: read_input(spark, data_dir, spec.name)
        for spec in STORED_TABLES
        if not spec.snapshot
    }
    staging = Staging(spark, new_scratch_path(spark, "staging"), archives)
    staging.ensure_tables()
    return staging


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> Staging:
    staging = create_staging_overlay(spark, data_dir)
    if feed.target.snapshot:
        staging.start_from({feed.target: read_input(spark, data_dir, feed.target.name)})
    staging.load(feed, read_input(spark, data_dir, feed.log), NEW_LOAD)
    return staging


def ingest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol list and return the stock table with new symbols flagged."""
    stock_df = _stage_feed(spark, data_dir, SYMBOL_FEED).with_loads(STOCK)
    return stock_df.select("id", "symbol", (F.col(LOAD) == NEW_LOAD).alias("is_new"))


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote responses and return the rows appended to the quote history."""
    return _stage_feed(spark, data_dir, QUOTE_FEED).read(QUOTES, NEW_LOAD)


def ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run's indicator responses and return the resulting fundamentals snapshot."""
    return _stage_feed(spark, data_dir, INDICATOR_FEED).read(INDICATORS)


def ingest_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dividend series and return the rows appended to the dividend history."""
    return _stage_feed(spark, data_dir, DIVIDEND_FEED).read(DIVIDENDS, NEW_LOAD)


def collect_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed responses and rejected records with their failure stage and reason.

    Covers all runs and includes unlisted stocks.
    """
    staging = create_staging_copy(spark, data_dir)

    def write_rejects(feed: Feed) -> None:
        staging.keep_rejects(
            feed, feed.check_all(read_input(spark, data_dir, feed.log)), NEW_LOAD
        )

    run_concurrently(spark, [partial(write_rejects, feed) for feed in FEEDS])
    return staging.read_rejects()


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects and affected responses by target table, run and stage to help spot feed failures."""
    grouped_rejects = collect_rejects(spark, data_dir).groupBy(
        "target", "run_id", "stage"
    )
    return grouped_rejects.agg(
        F.count("*").alias("rejects"),
        F.count_distinct("response_id").alias("responses"),
    )


def run_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion and report each staging table's row counts before and after."""
    staging = create_staging_copy(spark, data_dir, *STORED_TABLES)
    tables_before = {spec: staging.read(spec) for spec in STORED_TABLES}
    extract(data_dir, staging)

    def summarize_table(spec: TableSpec) -> DataFrame:
        after_df = staging.read(spec).select(
            "symbol", (~has_complete_key(spec.key)).alias("null_key")
        )
        return union_all(
            [tables_before[spec].select(F.lit(True).alias("old")), after_df]
        ).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("old").alias("rows_before"),
            F.count("null_key").alias("rows_after"),
            F.count_distinct("symbol").alias("symbols_after"),
            F.count_if("null_key").alias("null_keys_after"),
        )

    return union_all(map(summarize_table, STORED_TABLES))


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four stored tables to gzip CSV and return the quotes read back from the export."""
    raw_root = new_scratch_path(spark, "raw")

    def export(spec: TableSpec) -> None:
        export_table(
            repartition_small_scan(read_input(spark, data_dir, spec.name)),
            spec,
            raw_root,
        )

    run_concurrently(spark, [partial(export, spec) for spec in STORED_TABLES])
    return read_export(spark, raw_root, QUOTES)
