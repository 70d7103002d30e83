"""Convert raw CSV folders to typed bronze tables, with or without a declared schema."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql_text import quoted
from quotemill.runtime import create_local_dataframe, run_concurrently, union_all
from quotemill.sources.csv_types import parse_records_with_inferred_types
from quotemill.sources.lake import LakeTable, open_table
from quotemill.sources.raw_zone import read_folder_lines, partition_lines_by_folder
from quotemill.tables import Field

MAX_CONCURRENT_DATASETS = 8
# A table needs at least one column, so datasets whose headers define none get this all-null placeholder.
PLACEHOLDER_COLUMN = "(no column named)"

# Normalise values before casting to string for distinct counts, so the session time zone is ignored and -0.0 == 0.0.
_DISTINCT_KEY_TEMPLATES = {"timestamp": "unix_micros({})", "double": "{} + 0D"}

CsvDatasets = Mapping[str, DataFrame]
Schemas = Mapping[str, Sequence[Field]]


def read_export_log_datasets(files_df: DataFrame) -> CsvDatasets:
    """Return the CSV lines of an export log, keyed by folder."""
    read_lines = partition_lines_by_folder(files_df)
    # Safe to collect: one row per target table.
    return {
        folder: read_lines(folder)
        for (folder,) in files_df.select("folder").distinct().collect()
    }


def read_folder_datasets(
    spark: SparkSession, root: str, folders: Sequence[str], multiline: bool = False
) -> CsvDatasets:
    """Return the CSV lines of the given folders under ``root``, keyed by folder."""
    return {
        folder: read_folder_lines(spark, f"{root}/{folder}", multiline)
        for folder in folders
    }


def convert_datasets(
    spark: SparkSession, datasets: CsvDatasets, root: str, schemas: Schemas
) -> dict[str, LakeTable]:
    """Overwrite one table per folder under ``root``, merging schemas. A failed load leaves its table unchanged.

    No records are dropped. Columns not declared in ``schemas`` get the narrowest type that fits all their values.
    """

    def convert(folder: str) -> LakeTable:
        df = parse_records_with_inferred_types(
            datasets[folder], schemas.get(folder, ())
        )
        df = (
            df
            if df.columns
            else df.withColumn(PLACEHOLDER_COLUMN, F.lit(None).cast("string"))
        )
        return open_table(spark, f"{root}/{table_name(folder)}").overwrite(df)

    tables = {}
    for folders in batched(datasets, MAX_CONCURRENT_DATASETS):
        tables.update(
            zip(
                folders,
                run_concurrently(spark, [partial(convert, name) for name in folders]),
                strict=True,
            )
        )
    return tables


def table_name(folder: str) -> str:
    """One harmless path segment that only this folder has: ``stocks/stock`` gives ``csv-stocks+stock``."""
    return "csv-" + quote(folder).replace("/", "+").replace("%", "@")


def describe_tables(
    spark: SparkSession, tables: Mapping[str, LakeTable], schemas: Schemas
) -> DataFrame:
    """Profile each column of the written tables: data type, row count, non-null count and distinct count."""
    column_metadata = []
    value_dfs = [
        create_local_dataframe(spark, [], "folder string, place int, value string")
    ]
    for folder, table in tables.items():
        df, declared = table.read().drop(PLACEHOLDER_COLUMN), {
            field.name.lower() for field in schemas.get(folder, ())
        }
        for position, (name, dtype) in enumerate(df.dtypes):
            column_metadata.append(
                (folder, position, name.lower(), name.lower() in declared, dtype)
            )
        key_exprs = [
            f"string({_DISTINCT_KEY_TEMPLATES.get(dtype, '{}').format(quoted(name))})"
            for name, dtype in df.dtypes
        ]
        exploded_values = F.posexplode(F.expr(f"array({', '.join(key_exprs)})")).alias(
            "place", "value"
        )
        value_dfs.append(df.select(exploded_values).withColumn("folder", F.lit(folder)))

    counts = (
        union_all(value_dfs)
        .groupBy("folder", "place", "value")
        .count()
        .groupBy("folder", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
    )
    schema = "folder string, place int, column_name string, declared boolean, data_type string"
    return (
        create_local_dataframe(spark, column_metadata, schema)
        .join(counts, ["folder", "place"], "left")
        .drop("place")
        .fillna(0)
    )
