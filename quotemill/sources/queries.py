"""Queries that run the readers and writers on a directory of input tables. Write queries return the data read back."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.runtime import (
    generate_unique_label,
    new_scratch_path,
    repartition_small_scan,
)
from quotemill.sources.files import read_files, write_files
from quotemill.sources.inputs import input_path, read_input
from quotemill.sources.lake import create_scratch_table


def _round_trip(df: DataFrame, file_format: str) -> DataFrame:
    output_path = new_scratch_path(df.sparkSession, file_format)
    write_files(repartition_small_scan(df), output_path, file_format)
    return read_files(df.sparkSession, output_path, file_format, df.schema)


def stored_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dividend table using the schema stored in its Parquet files."""
    return read_files(spark, input_path(data_dir, "stock_dividends"), "parquet")


def dividends_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dividend table as gzip CSV and read it back."""
    return _round_trip(read_input(spark, data_dir, "stock_dividends"), "csv")


def quotes_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote history as a Parquet dataset and read it back."""
    return _round_trip(read_input(spark, data_dir, "stock_quotes"), "parquet")


def published_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fundamentals to a lake table, register it in the catalog and read it back by name."""
    table = create_scratch_table(spark, "stock_indicators").overwrite(
        read_input(spark, data_dir, "stock_indicators")
    )
    return table.publish(f"lake_{generate_unique_label()}.stock_indicators")
