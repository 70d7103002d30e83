"""Lakehouse jobs that read a folder of input tables. Each writes to its own lakehouse in the shared scratch folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.ingest.queries import create_staging_copy
from quotemill.medallion.bronze import clean, export_log_source, with_lake_types
from quotemill.medallion.csv_sets import (
    convert_datasets,
    describe_tables,
    read_export_log_datasets,
)
from quotemill.medallion.end_to_end import run_pipeline
from quotemill.medallion.lakehouse import BRONZE_TABLES, Lakehouse
from quotemill.medallion.models import MODELS, SILVER_QUOTE_SOURCES
from quotemill.runtime import generate_unique_label, run_concurrently, new_scratch_path
from quotemill.sources.inputs import read_input
from quotemill.sources.raw_zone import raw_folder
from quotemill.tables import DIVIDENDS, INDICATORS, QUOTES, STOCK, STORED_TABLES


def create_scratch_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse with a unique catalog database to avoid replacing published tables."""
    return Lakehouse(
        spark,
        new_scratch_path(spark, "lakehouse"),
        database=f"gold_{generate_unique_label()}",
    )


def _build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a table and its upstream silver tables, using the typed input tables as the bronze layer."""
    lake = create_scratch_lakehouse(spark)

    def resolve_table(name: str) -> DataFrame:
        if spec := BRONZE_TABLES.get(name):
            return with_lake_types(read_input(spark, data_dir, spec.name), spec)
        return lake.write(
            name, MODELS[name].build(*map(resolve_table, MODELS[name].inputs))
        )

    return resolve_table(name)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four raw CSV datasets into bronze and return the quotes table."""
    lake = create_scratch_lakehouse(spark)
    lake.refresh(
        export_log_source(read_input(spark, data_dir, "export_files")),
        layers=["bronze"],
    )
    return lake.read("bronze.stock_quotes").selectExpr(QUOTES.columns)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw stocks and quotes with only the columns silver needs, and return the quotes."""
    columns_by_spec = {STOCK: ["symbol"], QUOTES: list(SILVER_QUOTE_SOURCES.values())}
    source = export_log_source(
        read_input(spark, data_dir, "export_files"), list(columns_by_spec)
    )
    root = new_scratch_path(spark, "processing")
    jobs = [
        partial(clean, source, spec, columns, f"{root}/{spec.name}")
        for spec, columns in columns_by_spec.items()
    ]
    return run_concurrently(spark, jobs)[-1]


def convert_csv_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw folder to a bronze table and return column statistics.

    Only fundamentals and dividends have declared schemas; the rest are inferred.
    """
    schemas = {raw_folder(spec): spec.fields for spec in (INDICATORS, DIVIDENDS)}
    datasets = read_export_log_datasets(read_input(spark, data_dir, "export_files"))
    return describe_tables(
        spark,
        convert_datasets(spark, datasets, new_scratch_path(spark, "bronze"), schemas),
        schemas,
    )


def silver_stocks_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver quotes table for listed stocks."""
    return _build_table(spark, data_dir, "silver.stocks_quotes")


def silver_stock_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver fundamentals table, adding the symbol without its exchange suffix."""
    return _build_table(spark, data_dir, "silver.stock_indicators")


def silver_stock_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver dividends table, adding the symbol without its exchange suffix."""
    return _build_table(spark, data_dir, "silver.stock_dividends")


def gold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold stock table, with names and logos from each stock's latest and undated quotes."""
    return _build_table(spark, data_dir, "gold.stock")


def gold_stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold quote history table."""
    return _build_table(spark, data_dir, "gold.stock_quotes")


def gold_stock_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold company fundamentals table."""
    return _build_table(spark, data_dir, "gold.stock_indicators")


def gold_stock_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold dividend history table."""
    return _build_table(spark, data_dir, "gold.stock_dividends")


def run_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from raw CSV and return row and symbol counts for all eleven tables."""
    lake = create_scratch_lakehouse(spark)
    lake.refresh(export_log_source(read_input(spark, data_dir, "export_files")))
    return lake.inventory()


def feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the feed responses and return the published gold stock table."""
    lake = create_scratch_lakehouse(spark)
    run_pipeline(
        data_dir,
        create_staging_copy(spark, data_dir, *STORED_TABLES),
        new_scratch_path(spark, "raw"),
        lake,
    )
    return spark.table(f"{lake.database}.stock")
