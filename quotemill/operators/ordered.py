"""Skew-tolerant running aggregates, row numbers and ranks for groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the rows into
partitions (*slices*) of roughly equal size, splitting skewed groups as needed. Windows run within each partition and
are combined with per-partition summaries of the rest of the group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.runtime import materialize

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined by ``aggregate`` or pairwise by ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum that ignores nulls. For structs starting with the sort columns, gives the last value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum that ignores nulls. For structs starting with the sort columns, gives the first value."""
    return RunningAggregate(value, F.min, F.least)


def partition_by_range(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add the partition id. Materialized because the range boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*group, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def aggregate_preceding(
    partitioned_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all strictly earlier rows of the group. Group columns must not be null."""
    return _aggregate_in_direction(partitioned_df, group, order, F.asc, columns)


def aggregate_following(
    partitioned_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all strictly later rows of the group. Group columns must not be null."""
    return _aggregate_in_direction(partitioned_df, group, order, F.desc, columns)


def _aggregate_in_direction(
    partitioned_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    cross_partition_window = _preceding_frame(
        Window.partitionBy(*group).orderBy(direction(SLICE_COLUMN))
    )
    local_window = _preceding_frame(
        Window.partitionBy(*group, SLICE_COLUMN).orderBy(*map(direction, order))
    )
    partition_totals = partitioned_df.groupBy(*group, SLICE_COLUMN).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    prefix_totals = partition_totals.select(
        *group,
        SLICE_COLUMN,
        F.count("*").over(cross_partition_window).alias("_other_slices"),
        *[
            spec.aggregate(F.col(name))
            .over(cross_partition_window)
            .alias(f"_carried_{name}")
            for name, spec in columns.items()
        ],
    )
    # At most one group spans each partition boundary, so the broadcast size is bounded by the partition count.
    prefix_totals = prefix_totals.filter("_other_slices > 0").drop("_other_slices")
    return partitioned_df.join(
        F.broadcast(prefix_totals), [*group, SLICE_COLUMN], "left"
    ).select(
        *partitioned_df.columns,
        *[
            spec.merge(
                spec.aggregate(spec.value).over(local_window), F.col(f"_carried_{name}")
            ).alias(name)
            for name, spec in columns.items()
        ],
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Prepend a consecutive, 1-based global row number. ``order`` must be a total ordering.

    One range shuffle sorts the rows. They are numbered within each partition, then offset by the row count of the
    preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_tick": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = indexed_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max("_tick").alias("last_tick")
    )
    offsets = partition_sizes.select(
        SLICE_COLUMN,
        (F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - F.col("last_tick")).alias(
            "_shift"
        ),
    )
    # Safe to broadcast: one row per partition.
    joined_df = indexed_df.join(F.broadcast(offsets), SLICE_COLUMN)
    return joined_df.select(
        (F.col("_tick") + F.col("_shift")).alias(output_col), "*"
    ).drop(SLICE_COLUMN, "_tick", "_shift")


def compute_value_ranks(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``tied`` with and ``above`` each distinct non-null value in a group.

    Exact ranks, percentiles and medians can be derived from these three counts.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("tied"))
    )
    partitioned_df = partition_by_range(counts, group, [value_col])

    def sum_preceding_and_following(
        count_col: str, window: WindowSpec
    ) -> tuple[Column, Column]:
        running_total = F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total = F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return running_total - F.col(count_col), total - running_total

    preceding_count, following_count = sum_preceding_and_following(
        "size", Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    )
    local_below, local_above = sum_preceding_and_following(
        "tied", Window.partitionBy(*group, SLICE_COLUMN).orderBy(value_col)
    )
    partition_sizes = partitioned_df.groupBy(*group, SLICE_COLUMN).agg(
        F.sum("tied").alias("size")
    )
    offsets = partition_sizes.select(
        *group,
        SLICE_COLUMN,
        preceding_count.alias("_earlier"),
        following_count.alias("_later"),
    )
    # At most two groups cross a partition's boundaries, so the broadcast size is bounded by the partition count.
    nonzero_offsets = offsets.filter("_earlier + _later > 0")
    return partitioned_df.join(
        F.broadcast(nonzero_offsets), [*group, SLICE_COLUMN], "left"
    ).select(
        *group,
        value_col,
        (local_below + F.zeroifnull("_earlier")).alias("below"),
        "tied",
        (local_above + F.zeroifnull("_later")).alias("above"),
    )


def compute_exact_median(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``median`` of each group with non-null values, averaging the middle two for even counts."""
    is_middle_value = F.abs(F.col("below") - F.col("above")) <= F.col("tied")
    return (
        compute_value_ranks(df, group, value_col)
        .filter(is_middle_value)
        .groupBy(*group)
        .agg(F.avg(value_col).alias("median"))
    )


def assign_ordinals(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` with their 0-based ``ordinal`` and the overall ``last_ordinal``.

    A single task sorts the values, so use this only for low-cardinality columns such as days and runs. The result is
    materialized so that repeated joins scan ``df`` only once.
    """
    distinct_values = df.agg(F.sort_array(F.collect_set(column)).alias("values"))
    with_last_ordinal = distinct_values.withColumn("last_ordinal", F.size("values") - 1)
    return materialize(
        with_last_ordinal.select(
            F.posexplode("values").alias("ordinal", column), "last_ordinal"
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
