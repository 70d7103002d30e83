"""Bronze layer sources. A source returns a typed DataFrame for any of the four stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql_text import quoted
from quotemill.functions.values import read_as
from quotemill.ingest.replication import read_export
from quotemill.sources import raw_zone
from quotemill.sources.csv_types import parse_records_with_inferred_types
from quotemill.sources.files import read_files, write_files
from quotemill.sources.raw_zone import (
    EXTRA_FIELDS_COLUMN,
    extra_fields_map,
    raw_folder,
    parse_typed_records,
)
from quotemill.tables import STORED_TABLES, TableSpec

Source = Callable[[TableSpec], DataFrame]


def with_lake_types(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse staged timestamp and date strings. Unparseable values become null."""
    cast_fields = [
        field
        for field in spec.fields
        if field != field.staged and field.name in staged_df.columns
    ]
    return staged_df.withColumns(
        {field.name: read_as(F.col(field.name), field.type) for field in cast_fields}
    )


def export_log_source(
    files_df: DataFrame,
    specs: Sequence[TableSpec] = STORED_TABLES,
    infer_added: bool = False,
) -> Source:
    """Create a source for the given tables from an export log with one CSV file per row, scanning it once.

    Extra columns found in only some headers are kept as strings in the ``added`` map. With ``infer_added``, each
    becomes its own column with an inferred type instead. This is intended for folders where every file has a header.
    """
    return _csv_source(
        raw_zone.partition_lines_by_folder(
            raw_zone.filter_to_stored_tables(files_df, specs)
        ),
        infer_added,
    )


def raw_folder_source(
    spark: SparkSession,
    raw_root: str,
    multiline: bool = False,
    infer_added: bool = False,
) -> Source:
    """Create a source like ``export_log_source`` that reads CSV files from folders under ``raw_root``."""
    return _csv_source(
        lambda folder: raw_zone.read_folder_lines(
            spark, f"{raw_root}/{folder}", multiline
        ),
        infer_added,
    )


def _csv_source(read_lines: raw_zone.LinesByFolder, infer_added: bool) -> Source:
    def read_table(spec: TableSpec) -> DataFrame:
        lines = read_lines(raw_folder(spec))
        return (
            parse_records_with_inferred_types(lines, spec.fields)
            if infer_added
            else parse_typed_records(lines, spec, [extra_fields_map(spec)])
        )

    return read_table


def replica_source(spark: SparkSession, raw_root: str) -> Source:
    """Create a source for folders exported by this library. Their headers are known, so no discovery pass is needed."""
    specs_by_name = {spec.name: spec for spec in STORED_TABLES}
    return lambda spec: with_lake_types(
        read_export(spark, raw_root, specs_by_name[spec.name]), spec
    )


def staged_source(read_table: Callable[[TableSpec], DataFrame]) -> Source:
    """Create a source that reads staging tables directly, bypassing the CSV export."""
    return lambda spec: with_lake_types(read_table(spec), spec)


def clean(
    source: Source, spec: TableSpec, columns: Sequence[str], target: str
) -> DataFrame:
    """Write the selected columns of every record to plain Parquet and read them back. Other columns are not cast.

    Selecting a missing column raises an error before anything is written.
    """
    selected = {name.lower() for name in columns}
    df = source(
        replace(
            spec,
            attributes=tuple(
                field for field in spec.attributes if field.name.lower() in selected
            ),
        )
    )
    if (EXTRA_FIELDS_COLUMN, "map<string,string>") in df.dtypes:
        for name in selected - set(map(str.lower, df.columns)):
            if not df.filter(F.map_contains_key(EXTRA_FIELDS_COLUMN, name)).isEmpty():
                df = df.withColumn(name, F.col(EXTRA_FIELDS_COLUMN)[name])
    return write_selected_columns(df, columns, target)


def write_selected_columns(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Overwrite a plain Parquet dataset with the selected columns of ``df`` and read it back."""
    selected_df = df.select(*map(quoted, columns))
    write_files(selected_df, target, "parquet")
    return read_files(selected_df.sparkSession, target, "parquet", selected_df.schema)
