"""Conform semi-structured records to a declared schema and validate its column constraints.

A record is a pair of array columns, ``names`` and ``values``: the keys and values of a JSON object, or the header and
cells of a CSV line. Names are lowercase.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import get_value_by_name
from quotemill.functions.sql_text import literal, quoted, text_array
from quotemill.tables import Field

Reader = Callable[[Column, str], Column]


def conform(
    records: DataFrame, fields: Sequence[Field], parse_value: Reader
) -> DataFrame:
    """Add one typed column per field, plus ``misfits``: a comma-separated list of fields that failed conversion.

    Fields missing from a record are null.
    """
    converted_df, select_exprs = _convert_by_type(records, fields, parse_value)
    failure_conditions = {
        f.name: f"{quoted(f.name)} IS NULL AND {_raw_value_sql(index)} IS NOT NULL"
        for index, f in enumerate(fields)
    }
    helper_cols = converted_df.columns[len(records.columns) :]
    return (
        converted_df.selectExpr("*", *select_exprs)
        .withColumn("misfits", _concat_matching_labels(failure_conditions, ","))
        .drop(*helper_cols)
    )


def select_typed_columns(
    records: DataFrame, fields: Sequence[Field], parse_value: Reader
) -> DataFrame:
    """Select only the typed columns of :func:`conform`, so field names cannot collide with other columns."""
    converted_df, select_exprs = _convert_by_type(records, fields, parse_value)
    return converted_df.selectExpr(select_exprs)


def _convert_by_type(
    records: DataFrame, fields: Sequence[Field], parse_value: Reader
) -> tuple[DataFrame, list[str]]:
    """Return the records with one array of converted values per type, and the SQL expressions that extract each field.

    Converting fields of the same type together keeps the query plan small regardless of table width.
    """
    exprs_by_type: dict[str, list[str]] = {}
    select_exprs = []
    for index, field in enumerate(fields):
        same_type_exprs = exprs_by_type.setdefault(field.type, [])
        select_exprs.append(
            f"_as_{field.type}[{len(same_type_exprs)}] AS {quoted(field.name)}"
        )
        same_type_exprs.append(_raw_value_sql(index))

    def convert_values(data_type: str) -> Column:
        return F.transform(
            F.expr(f"array({', '.join(exprs_by_type[data_type])})"),
            lambda value: parse_value(value, data_type),
        )

    aligned_df = records.withColumn("_aligned", align_values(_field_names(fields)))
    return (
        aligned_df.withColumns(
            {
                f"_as_{data_type}": convert_values(data_type)
                for data_type in exprs_by_type
            }
        ),
        select_exprs,
    )


def _raw_value_sql(index: int) -> str:
    return f"get(_aligned, {index})"


def align_values(target_names: Column) -> Column:
    """Return a record's values in ``target_names`` order. Most records already match and skip the lookup by name."""
    names, values = F.col("names"), F.col("values")
    return F.when(names == target_names, values).otherwise(
        F.transform(target_names, lambda name: get_value_by_name(names, values, name))
    )


def find_unknown_fields(fields: Sequence[Field]) -> Column:
    """Return the distinct names in a record that are not declared in ``fields``."""
    declared_names = _field_names(fields)
    return F.when(F.col("names") == declared_names, F.array()).otherwise(
        F.array_except("names", declared_names)
    )


def has_duplicate_fields(fields: Sequence[Field]) -> Column:
    """Return a predicate that is true when a record contains a declared field more than once."""
    declared_names = _field_names(fields)
    match_count = F.size(
        F.filter("names", lambda name: F.array_contains(declared_names, name))
    )
    return (F.col("names") != declared_names) & (
        match_count > F.size(F.array_intersect("names", declared_names))
    )


def violations(fields: Sequence[Field]) -> Column:
    """Return a typed row's not-null, maximum length and finite number violations as a string, or null if valid."""
    rules = {}
    for field in fields:
        column = quoted(field.name)
        if field.required:
            rules[f"{field.name} is required"] = f"{column} IS NULL"
        if field.max_length is not None:
            rules[f"{field.name} is over {field.max_length} long"] = (
                f"length({column}) > {field.max_length}"
            )
        if field.type == "double":
            rules[f"{field.name} is not finite"] = f"abs({column}) >= double('inf')"
    return F.nullif(_concat_matching_labels(rules, "; "), F.lit(""))


def _field_names(fields: Sequence[Field]) -> Column:
    return text_array([field.name.lower() for field in fields])


def _concat_matching_labels(conditions: Mapping[str, str], separator: str) -> Column:
    """Concatenate the labels whose SQL condition is true."""
    label_exprs = [
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return F.expr(f"concat_ws({', '.join([literal(separator), *label_exprs])})")
