"""Validation and reconciliation of CSV files in the raw zone."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import let, evaluate_once, get_value_by_name
from quotemill.functions.sql_text import text_array
from quotemill.functions.values import read_as
from quotemill.medallion.bronze import with_lake_types
from quotemill.operators.records import align_values
from quotemill.runtime import materialize, union_all
from quotemill.sources.lake import LakeTable
from quotemill.sources.raw_zone import (
    LinesByFolder,
    filter_to_stored_tables,
    raw_folder,
    parse_typed_records,
)
from quotemill.tables import STORED_TABLES, Field, TableSpec

_CHECKED_TYPES = ("double", "timestamp", "bigint", "int", "date")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would produce nulls in the bronze load, each with its source file and ``faults`` array."""
    names = F.col("names")
    columns = _map_table_fields(lambda field: field.name.lower())
    header_faults = F.concat(
        F.transform(
            F.array_except(names, columns),
            lambda name: _build_fault("unknown_column", name),
        ),
        F.transform(
            F.array_except(columns, names),
            lambda name: _build_fault("missing_column", name),
        ),
    )
    faults = (
        F.when(F.col("is_empty"), F.array(_build_fault("empty_file")))
        .when(F.col("line_no") == 1, header_faults)
        .when(F.size("values") != F.size(names), F.array(_build_fault("cell_count")))
        .otherwise(_find_cell_faults(columns))
    )
    line_no = F.when(F.col("is_empty"), 0).otherwise(F.col("line_no"))
    return (
        filter_to_stored_tables(lines)
        .select(
            "file_id",
            "folder",
            "file_name",
            line_no.alias("line_no"),
            "line",
            evaluate_once(faults).alias("faults"),
        )
        .filter(F.size("faults") > 0)
    )


def _find_cell_faults(columns: Column) -> Column:
    """Return a record's faults for empty required cells and non-empty cells that fail to parse."""
    required = sorted(
        {
            field.name
            for spec in STORED_TABLES
            for field in spec.fields
            if field.required
        }
    )

    def is_unparseable(data_type: Column, cell: Column) -> Column:
        checks = [
            F.when(data_type == name, F.isnull(read_as(cell, name)))
            for name in _CHECKED_TYPES
        ]
        return F.when(cell != "", F.coalesce(*checks))

    invalid_flags = F.zip_with(
        _map_table_fields(lambda field: field.type),
        align_values(columns),
        is_unparseable,
    )
    invalid = let(
        invalid_flags,
        lambda is_invalid: F.filter(columns, lambda _, index: is_invalid[index]),
    )
    empty = F.filter(
        text_array(required),
        lambda name: get_value_by_name(F.col("names"), F.col("values"), name) == "",
    )
    return F.concat(
        F.transform(empty, lambda name: _build_fault("required", name)),
        F.transform(invalid, lambda name: _build_fault("bad_value", name)),
    )


def _build_fault(fault_type: str, column_name: str | Column = "") -> Column:
    return F.struct(
        F.lit(fault_type).alias("fault"), F.lit(column_name).alias("column_name")
    )


def _map_table_fields(mapper: Callable[[Field], str]) -> Column:
    """Apply ``mapper`` to each field of the table matching a line's folder and return a string array."""
    arrays = {
        raw_folder(spec): text_array([mapper(field) for field in spec.fields])
        for spec in STORED_TABLES
    }
    return F.coalesce(
        *[
            F.when(F.col("folder") == folder, values)
            for folder, values in arrays.items()
        ]
    )


def reconcile(
    read_lines: LinesByFolder,
    tables: Mapping[TableSpec, DataFrame],
    mismatches: LakeTable,
) -> DataFrame:
    """Compare an export with the stored tables, write the mismatched ids, and summarize all ids by table and status."""
    diffs = (
        compare_export_rows(read_lines(raw_folder(spec)), stored_df, spec)
        for spec, stored_df in tables.items()
    )
    status_df = materialize(union_all(diffs))
    mismatches.overwrite(status_df.filter("status <> 'same'"))
    return status_df.groupBy("table_name", "status").agg(
        F.count("*").alias("ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def compare_export_rows(
    lines: DataFrame, stored_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Classify each id in a table or its export as stored_only, export_only, same or different.

    Rows from both sides are grouped by all columns, and an id present in both matches if it has exactly one group.
    Both steps are aggregations, so duplicate ids do not cause skew.
    """
    str_cols = [field.name for field in spec.fields if field.type == "string"]
    sides = {
        "stored": with_lake_types(stored_df, spec).replace("", None, str_cols),
        "export": parse_typed_records(lines, spec),
    }
    combined_df = union_all(
        df.select(
            evaluate_once(F.col("id")).alias("id"),
            *spec.columns[1:],
            F.lit(side == "stored").alias("is_stored")
        )
        for side, df in sides.items()
    )
    presence_flags = F.some("is_stored").alias("in_store"), (
        ~F.every("is_stored")
    ).alias("in_export")
    distinct_df = (
        combined_df.filter("id IS NOT NULL").groupBy(spec.columns).agg(*presence_flags)
    )
    status = (
        F.when(~F.some("in_export"), "stored_only")
        .when(~F.some("in_store"), "export_only")
        .when(F.count("*") == 1, "same")
        .otherwise("different")
    )
    return distinct_df.groupBy(F.lit(spec.name).alias("table_name"), "id").agg(
        status.alias("status")
    )
