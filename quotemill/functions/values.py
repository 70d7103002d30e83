"""Strict parsing of strings into typed values. Malformed input becomes null and never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.times import read_date, read_time

_NUMBER = r"^[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_INTEGER = r"^[+-]?\d++\z"


def finite_or_null(number: Column) -> Column:
    """Return the number if finite, else null. Modulo infinity maps non-finite values to NaN in a single evaluation."""
    return F.nanvl(number % math.inf, F.lit(None))


def is_positive(number: Column) -> Column:
    """Check whether a number is finite and positive. Both comparisons can be pushed down to a Parquet scan."""
    return (number > 0) & (number < math.inf)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, else null."""
    return F.when(is_positive(number), number)


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation. Return null for padded strings, decimal commas, NaN and infinities."""
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def read_as(text: Column, data_type: str) -> Column:
    """Parse a string as one of the lake's data types. Empty strings become null for every type."""
    match data_type:
        case "string":
            return F.when(text != "", text)
        case "int" | "bigint":
            return F.when(text.rlike(_INTEGER), text).try_cast(data_type)
        case "double":
            return parse_double(text)
        case "date":
            return read_date(text)
        case "timestamp":
            return read_time(text)
        case "boolean":
            return F.when(text.rlike(r"(?i)^(?:true|false)\z"), text).try_cast(
                "boolean"
            )
    raise ValueError(f"Text cannot be read as {data_type}")
