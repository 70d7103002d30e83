"""Data quality audits over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.quality import coverage, feed_audits, quote_audits, raw_files
from quotemill.sources.csv_types import infer_column_types
from quotemill.sources.inputs import read_input, read_inputs
from quotemill.sources.lake import create_scratch_table
from quotemill.sources.raw_zone import (
    parse_export_lines,
    partition_lines_by_folder,
    filter_to_stored_tables,
)
from quotemill.tables import STORED_TABLES


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each raw CSV dataset from its contents."""
    return infer_column_types(
        parse_export_lines(read_input(spark, data_dir, "export_files")), "folder"
    )


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the raw CSV files, and write the invalid lines to a quarantine table."""
    quarantine = create_scratch_table(spark, "quarantine").overwrite(
        raw_files.find_invalid_lines(
            parse_export_lines(read_input(spark, data_dir, "export_files"))
        )
    )
    return quarantine.read().select("file_id", "line_no", F.inline("faults"), "folder")


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, extra, changed and matching ids in the raw export, and write the mismatched ids to a table."""
    lines_by_folder = partition_lines_by_folder(
        filter_to_stored_tables(read_input(spark, data_dir, "export_files"))
    )
    tables = {spec: read_input(spark, data_dir, spec.name) for spec in STORED_TABLES}
    return raw_files.reconcile(
        lines_by_folder, tables, mismatches=create_scratch_table(spark, "mismatches")
    )


def quote_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields, renames and type changes in the quote feed, any of which can cause quotes to be rejected."""
    return feed_audits.detect_schema_drift(
        read_input(spark, data_dir, "quote_responses")
    )


def ignored_quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price corrections discarded by the first-write-wins load."""
    return feed_audits.find_ignored_corrections(
        *read_inputs(spark, data_dir, "quote_responses", "stock", "stock_quotes")
    )


def quote_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's quote responses and items by load outcome, so that every record is accounted for."""
    return feed_audits.compute_load_funnel(
        *read_inputs(spark, data_dir, "quote_responses", "stock", "stock_quotes")
    )


def feed_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of failed quote requests per symbol, and whether each is ongoing."""
    return feed_audits.find_failure_streaks(
        read_input(spark, data_dir, "quote_responses")
    )


def market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format feed times into timestamps and exchange local time, and compute each quote's delay."""
    return quote_audits.normalize_quote_times(
        read_input(spark, data_dir, "stock_quotes")
    )


def quote_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored quotes with invalid or mutually inconsistent fields."""
    return quote_audits.find_rule_violations(
        read_input(spark, data_dir, "stock_quotes")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose price is an outlier among quotes adjacent in time, e.g. from a misplaced decimal point."""
    return quote_audits.detect_price_spikes(read_input(spark, data_dir, "stock_quotes"))


def profile_quote_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the quote history."""
    return quote_audits.profile_columns(read_input(spark, data_dir, "stock_quotes"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables contain each symbol, to identify orphan records and stocks without data."""
    return coverage.compute_symbol_coverage(
        *read_inputs(spark, data_dir, *[spec.name for spec in STORED_TABLES])
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing trading days per listed stock, for planning backfills and detecting stale stocks."""
    return coverage.find_quote_gaps(
        *read_inputs(spark, data_dir, "stock", "stock_quotes")
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of quoted symbols per day, per month and overall."""
    return coverage.estimate_active_symbols(read_input(spark, data_dir, "stock_quotes"))
