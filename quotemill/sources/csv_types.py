"""Schema inference for undeclared columns in raw CSV datasets, based on all records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql_text import text_array
from quotemill.functions.values import read_as
from quotemill.operators.records import select_typed_columns
from quotemill.tables import Field

# Each numeric type widens the ones before it; the other types are mutually exclusive, apart from the string fallback.
NUMBER_TYPES = ("int", "bigint", "double")
INFERABLE_TYPES = (*NUMBER_TYPES, "date", "timestamp", "boolean", "string")


def infer_column_types(lines: DataFrame, *group_by: str) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty cells, and count its files and non-empty cells."""
    is_header = F.col("is_header")
    narrowest, widest = F.min("rank"), F.max("rank")
    common_type = F.when(
        (narrowest == widest) | (widest < len(NUMBER_TYPES)),
        text_array(INFERABLE_TYPES)[widest],
    )
    return (
        lines.select(
            *group_by, is_header, _null_duplicate_headers().alias("names"), "values"
        )
        .select(
            *group_by,
            is_header,
            F.inline(F.arrays_zip("names", "values")).alias("column_name", "cell")
        )
        .filter("column_name <> '' AND cell <> ''")
        .withColumn("rank", F.when(~is_header, _narrowest_type_index(F.col("cell"))))
        .groupBy(*group_by, "column_name", "rank", is_header)
        .count()
        .groupBy(*group_by, "column_name")
        .agg(
            F.coalesce(common_type, F.lit("string")).alias("inferred_type"),
            F.sum(F.when(is_header, F.col("count")).otherwise(0)).alias("files"),
            F.sum(F.when(is_header, 0).otherwise(F.col("count"))).alias("filled"),
        )
    )


def parse_records_with_inferred_types(
    lines: DataFrame, declared: Sequence[Field] = ()
) -> DataFrame:
    """Parse records into the ``declared`` columns, followed by all other header columns with inferred types."""
    declared_names = {field.name.lower() for field in declared}
    # Safe to collect: there is only one row per output column.
    inferred_types = sorted(
        infer_column_types(lines).select("column_name", "inferred_type").collect()
    )
    fields = [
        *declared,
        *(
            Field(name, data_type)
            for name, data_type in inferred_types
            if name not in declared_names
        ),
    ]
    return select_typed_columns(lines.filter("NOT is_header"), fields, read_as)


def _null_duplicate_headers() -> Column:
    """Return the header names, keeping the first occurrence of each and replacing duplicates with null."""
    deduplicated = F.transform(
        "names",
        lambda name, index: F.when(F.array_position("names", name) == index + 1, name),
    )
    return F.when(
        F.size(F.array_distinct("names")) < F.size("names"), deduplicated
    ).otherwise(F.col("names"))


def _narrowest_type_index(cell: Column) -> Column:
    """Return the index of the first type in ``INFERABLE_TYPES`` that the cell can be parsed as."""
    overflows_int32 = ~F.shiftright(read_as(cell, "bigint"), 31).isin(-1, 0)
    fallbacks = [
        F.when(F.isnotnull(read_as(cell, name)), i)
        for i, name in enumerate(INFERABLE_TYPES)
        if i > 1
    ]
    return F.coalesce(overflows_int32.cast("int"), *fallbacks)
