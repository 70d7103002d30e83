"""Array helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Block predicate pushdown past an expensive expression, which Spark would otherwise recompute per reference."""
    return F.explode(F.array(value))


def get_value_by_name(names: Column, values: Column, name: Column) -> Column:
    """Return the value at the index where ``name`` first occurs in ``names``, or null if there is none."""
    return F.get(values, (F.array_position(names, name) - 1).cast("int"))


def zip_shortest(left: str, right: str) -> Column:
    """Zip two array columns, truncating to the shorter one. Return null if either is null."""
    return F.slice(
        F.arrays_zip(left, right), 1, F.least(F.array_size(left), F.array_size(right))
    )


def median_of(numbers: Column) -> Column:
    """Return the median of a small, non-empty array, averaging the two middle values if its length is even."""

    def compute_median(sorted_values: Column) -> Column:
        count = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(count - 1, 1)) / 2
            + F.get(sorted_values, F.shiftright(count, 1)) / 2
        )

    return let(F.sort_array(numbers), compute_median)
