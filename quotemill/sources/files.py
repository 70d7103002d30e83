"""Read and write plain directories of gzip CSV or Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

MODES = ("overwrite", "append", "ignore", "errorifexists")

# Spark's defaults trim whitespace and treat backslashes as escapes, which corrupts strings on a round trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so each file is read by a single task and must stay small.
RECORDS_PER_GZIP_FILE = 1_000_000

_WRITE_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "compression": "gzip",
        "lineSep": "\n",
        "maxRecordsPerFile": RECORDS_PER_GZIP_FILE,
    },
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "multiLine": True,
        "inferSchema": True,
        "enforceSchema": False,
    },
    "parquet": {},
}


def write_files(
    df: DataFrame, path: str, file_format: str, mode: str = "overwrite"
) -> None:
    """Write a DataFrame to a directory. CSV files are gzip-compressed and each starts with a header."""
    options = _get_format_options(_WRITE_OPTIONS, file_format)
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}")
    df.write.format(file_format).mode(mode).options(**options).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read a directory of files with a common schema. If omitted, the schema is inferred (an extra pass for CSV).

    A mismatched CSV header raises an error instead of silently misaligning columns.
    """
    return spark.read.load(
        path, file_format, schema, **_get_format_options(_READ_OPTIONS, file_format)
    )


def write_raw_records(
    spark: SparkSession,
    records: DataFrame | Sequence,
    path: str,
    mode: str = "overwrite",
    schema: str | StructType | None = None,
    file_format: str = "csv",
) -> None:
    """Write records to the raw zone: a DataFrame, a list of records with their schema, or a list of strings.

    Plain strings are written to a single ``value`` column.
    """
    if not isinstance(records, DataFrame):
        records = spark.createDataFrame(records, schema or StringType())
    write_files(records, path, file_format, mode)


def _get_format_options(options_by_format: dict[str, dict], file_format: str) -> dict:
    if file_format not in options_by_format:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(options_by_format)}"
        )
    return options_by_format[file_format]
