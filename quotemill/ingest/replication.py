"""Export staging tables to the raw zone as gzip CSV and read the exports back."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import read_files, write_files
from quotemill.sources.folders import HadoopFolder
from quotemill.sources.raw_zone import MULTILINE_MARKER, raw_folder
from quotemill.tables import TableSpec


def export_table(df: DataFrame, spec: TableSpec, raw_root: str) -> None:
    """Overwrite the table's raw zone folder. Values round-trip exactly, except that empty strings become null."""
    folder = f"{raw_root}/{raw_folder(spec)}"
    write_files(df.selectExpr(spec.columns), folder, "csv")
    HadoopFolder(df.sparkSession, folder).add_text(MULTILINE_MARKER, "")


def read_export(spark: SparkSession, raw_root: str, spec: TableSpec) -> DataFrame:
    """Read the output of :func:`export_table` using the staging schema."""
    return read_files(
        spark, f"{raw_root}/{raw_folder(spec)}", "csv", spec.staging_schema
    )
