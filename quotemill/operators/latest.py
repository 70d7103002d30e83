"""Operators that select the latest rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_max_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the maximum non-null value of ``column`` for each key."""
    return df.groupBy(key).agg(F.max(column).alias(column))


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, using map-side partial aggregation. ``order`` must be a total ordering."""
    value_cols = [name for name in df.columns if name not in (*key, *order)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last")
    )
    return latest_df.select(*key, "_last.*").select(df.columns)


def get_latest_and_undated(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest rows for each key, including ties, plus all rows with a null timestamp.

    Older rows are dropped before the shuffle, and rows with a null timestamp are salted with a row hash to avoid skew.
    Only rows tied at a key's latest timestamp have to share a task.
    """
    null_time_salt = F.when(F.col(time_col).isNull(), F.xxhash64(*df.columns))
    recency_rank = F.rank().over(
        Window.partitionBy(key, null_time_salt).orderBy(F.desc(time_col))
    )
    return (
        df.withColumn("_recency", recency_rank).filter("_recency = 1").drop("_recency")
    )
