"""Readers for raw CSV datasets in which each file has its own header.

Spark's CSV reader maps the columns of all files in a folder by position, so a reordered header silently swaps columns.
Here each line carries its file's header ``names`` alongside its ``values``, and columns are resolved by name. Files are
read either from the filesystem or from an export log with one file per row; both are parsed by the same expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.functions.csv_lines import (
    first_line,
    parse_header,
    split_blocks,
    split_cells,
    split_lines,
)
from quotemill.functions.sql_text import quoted, text_array
from quotemill.functions.values import read_as
from quotemill.operators.records import conform
from quotemill.runtime import (
    create_local_dataframe,
    materialize_as_table,
    new_scratch_path,
    union_all,
)
from quotemill.sources.files import CSV_DIALECT
from quotemill.sources.folders import HadoopFolder
from quotemill.tables import STORED_TABLES, TableSpec

EXTRA_FIELDS_COLUMN = "added"
LINES_PER_BLOCK = 512
MAX_BROADCAST_HEADER_BYTES = 32 << 20
# Marker file indicating that a folder contains well-formed CSV whose quoted fields may span lines.
MULTILINE_MARKER = "_multiline"

_FILE_COLUMNS = ("file_id", "folder", "file_name", "written_at", "is_empty")

LinesByFolder = Callable[[str], DataFrame]


def raw_folder(spec: TableSpec) -> str:
    """Return a table's folder path relative to the raw zone root."""
    return f"stocks/{spec.name}"


def filter_to_stored_tables(
    df: DataFrame, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Filter files or lines to those in the stored tables' folders."""
    return df.filter(F.col("folder").isin([raw_folder(spec) for spec in specs]))


def parse_export_lines(files: DataFrame) -> DataFrame:
    """Return the header (``line_no`` 1) and every non-empty ``line`` of each distinct file in an export log."""
    return _explode_blocks(_split_into_blocks(files))


def parse_export_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's records from an export log, excluding headers."""
    return parse_export_lines(filter_to_stored_tables(files, [spec])).filter(
        "NOT is_header"
    )


def partition_lines_by_folder(files: DataFrame) -> LinesByFolder:
    """Partition an export log by folder in one scan. Return a per-folder reader of :func:`parse_export_lines` rows."""
    spark = files.sparkSession
    blocks = _split_into_blocks(files).withColumn("slot", F.xxhash64("folder"))
    scratch_path = new_scratch_path(spark, "blocks")
    blocks.write.partitionBy("slot").parquet(scratch_path)
    df = spark.read.schema(blocks.schema).parquet(scratch_path)
    return lambda folder: _explode_blocks(
        df.filter((df.slot == F.xxhash64(F.lit(folder))) & (df.folder == folder))
    )


def read_folder_lines(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a folder of plain or compressed CSV files as ``is_header, names, values`` rows.

    By default each line is one record regardless of quoting, and large uncompressed files are split across tasks. With
    ``multiline``, or in a folder exported by this library, quoted fields may contain line breaks; each file is then
    read by a single task.
    """
    if multiline or HadoopFolder(spark, path).has(MULTILINE_MARKER):
        return _read_multiline_records(spark, path)
    return _read_numbered_lines(spark, path).select("is_header", "names", "values")


def read_raw_zone_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the four raw zone folders with the :func:`parse_export_lines` schema, for file- and line-level reports."""

    def read_table_lines(spec: TableSpec) -> DataFrame:
        path = f"{root}/{raw_folder(spec)}"
        folder = F.lit(raw_folder(spec))
        file_metadata = {"file_id": F.xxhash64(folder, "file_name"), "folder": folder}
        file_rows = [
            (name, mtime, "")
            for name, mtime in HadoopFolder(spark, path).files()
            if not name.startswith(("_", "."))
        ]
        files = create_local_dataframe(
            spark, file_rows, "file_name string, written_at timestamp, csv_text string"
        )
        lines = _read_numbered_lines(spark, path).withColumns(
            {**file_metadata, "is_empty": F.lit(False)}
        )
        empty_files = files.join(lines.filter("is_header"), "file_name", "left_anti")
        return parse_export_lines(empty_files.withColumns(file_metadata)).unionByName(
            lines
        )

    return union_all(map(read_table_lines, STORED_TABLES))


def parse_typed_records(
    lines: DataFrame, spec: TableSpec, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return each record's declared columns cast to their lake types, followed by the ``keep`` columns of ``lines``.

    Missing, empty and unparseable values become null.
    """
    return conform(lines.filter("NOT is_header"), spec.fields, read_as).select(
        *map(quoted, spec.columns), *keep
    )


def extra_fields_map(spec: TableSpec) -> Column:
    """Build a map of header name to value for the fields that ``spec`` does not declare.

    A map needs no list of field names, so a file with a missing header cannot add spurious columns to the table.
    """

    def deduplicate_by_name(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda field, i: ~field["name"].eqNullSafe(F.get(fields, i - 1)["name"]),
        )

    def to_map_entry(field: Column) -> Column:
        return F.struct(field["name"], read_as(F.get("values", field["at"]), "string"))

    declared_names = [name.lower() for name in spec.columns]
    header_fields = F.transform(
        "names", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )
    extra_fields = F.sort_array(
        F.filter(header_fields, lambda field: ~field["name"].isin("", *declared_names))
    )
    field_map = F.map_from_entries(
        F.transform(let(extra_fields, deduplicate_by_name), to_map_entry)
    )
    return (
        F.when(F.col("names") == text_array(declared_names), F.create_map())
        .otherwise(field_map)
        .alias(EXTRA_FIELDS_COLUMN)
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ``file``, its input ``split`` offset and ``tick``, a sequence number within the split."""
    text = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_name",
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("tick"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each file split's header ``names`` and the ``shift`` that converts ``tick`` to a line number."""
    file_window = Window.partitionBy("file").orderBy("split")
    agg_exprs = (
        F.count("*").alias("size"),
        F.max("tick").alias("last_tick"),
        F.min_by("line", "tick").alias("first"),
    )
    header_names = parse_header(F.first("first").over(file_window)).alias("names")
    line_offset = (F.sum("size").over(file_window) - F.col("last_tick")).alias("shift")
    by_split = lines.withColumn(
        "line", F.when(F.col("split") == 0, F.col("line"))
    ).groupBy("file", "split")
    splits = materialize_as_table(
        by_split.agg(*agg_exprs).select("file", "split", header_names, line_offset)
    )
    size_bytes = splits.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(",", "file", "names"))))
    ).first()[0]
    return F.broadcast(splits) if size_bytes <= MAX_BROADCAST_HEADER_BYTES else splits


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them per file. The scan is materialized so both of its uses see the same ``tick``."""
    lines = materialize_as_table(_scan_lines(spark, path))
    numbered_lines = lines.join(
        _compute_split_metadata(lines), ["file", "split"]
    ).withColumn("line_no", F.col("tick") + F.col("shift"))
    return _with_parsed_values(numbered_lines, "file_name", "written_at")


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    headers = _compute_split_metadata(_scan_lines(spark, path)).filter("split = 0")
    # An extra, unselected column makes the parser pad or truncate ragged rows instead of treating them as malformed.
    column_names = [
        f"c{i}"
        for i in range((headers.agg(F.max(F.size("names"))).first()[0] or 1) + 1)
    ]
    csv_df = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in column_names),
        multiLine=True,
        **CSV_DIALECT,
    )
    records = csv_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.array(*column_names[:-1]).alias("values"),
    )
    header_lines = headers.selectExpr("true AS is_header", "names", "names AS values")
    return header_lines.union(
        records.join(headers, "file").selectExpr("false", "names", "values")
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks of lines, so the deduplication shuffle also distributes large files across tasks."""
    text = F.col("csv_text")
    return (
        files.withColumns({"is_empty": text == "", "header": first_line(text)})
        .select(
            *_FILE_COLUMNS,
            "header",
            F.posexplode(split_blocks(text, LINES_PER_BLOCK)).alias(
                "block", "csv_text"
            ),
        )
        .dropDuplicates(["folder", "file_id", "block"])
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    numbered_lines = (
        blocks.withColumn("names", parse_header(F.col("header")))
        .select(
            *_FILE_COLUMNS,
            "names",
            "block",
            F.posexplode(split_lines(F.col("csv_text"))).alias("offset", "line"),
        )
        .withColumn("line_no", F.col("block") * LINES_PER_BLOCK + F.col("offset") + 1)
    )
    return _with_parsed_values(numbered_lines, *_FILE_COLUMNS)


def _with_parsed_values(numbered_lines: DataFrame, *keep: str) -> DataFrame:
    lines = numbered_lines.withColumn("is_header", F.col("line_no") == 1).filter(
        "is_header OR line <> ''"
    )
    return lines.select(
        *keep,
        "line_no",
        "is_header",
        "line",
        "names",
        split_cells(F.col("line")).alias("values"),
    )
