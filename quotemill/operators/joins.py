"""Join patterns that Spark does not provide: upserts, as-of joins and lookups against per-key aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.sql_text import quoted
from quotemill.runtime import materialize, union_all


def look_up(
    df: DataFrame, aggregates: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to aggregates grouped by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregation on the join key prevents. Materializing the aggregates first restores skew join handling.
    """
    return df.join(materialize(aggregates), list(key_cols), how)


def asof_join(
    df: DataFrame,
    history: DataFrame,
    key_col: str,
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key strictly before ``date_col``.

    ``history`` must have one row per key and date. Only the distinct dates of ``df`` enter the window, so its size
    is bounded by the number of dates, regardless of how many rows a key has.
    """
    value_cols = [name for name in history.columns if name != key_col]
    lookup_keys = df.select(key_col, date_col).distinct()
    history_records = history.select(
        key_col,
        F.col(history_date_col).alias(date_col),
        F.struct(*value_cols).alias("_known"),
    )
    asof_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, F.isnotnull("_known"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_all([lookup_keys, history_records]).withColumn(
        "_latest", F.last("_known", ignorenulls=True).over(asof_window)
    )
    return df.join(
        timeline.filter("_known IS NULL").select(key_col, date_col, "_latest.*"),
        [key_col, date_col],
        "left",
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    update_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted. Both must have one row per key.

    An update overwrites a column, even with null, unless its condition in ``update_conditions`` is not met. Conditions
    can reference the update as the struct ``new``. The result includes the previous row, ``old``, and the ``action``.
    """
    value_cols = [name for name in target.columns if name not in key_cols]
    old_rows = target.select(*key_cols, F.struct(*map(quoted, value_cols)).alias("old"))
    new_rows = updates.select(
        *key_cols,
        F.struct(
            *[quoted(name) for name in updates.columns if name not in key_cols]
        ).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    has_update = new.isNotNull()

    def merge_column(name: str) -> Column:
        if name not in updates.columns:
            return old[name].alias(name)
        return (
            F.when((update_conditions or {}).get(name, has_update), new[name])
            .otherwise(old[name])
            .alias(name)
        )

    action = upsert_action(old.isNotNull(), has_update)
    return old_rows.join(new_rows, list(key_cols), "full").select(
        *key_cols, *map(merge_column, value_cols), "old", action.alias("action")
    )


def upsert_action(in_target: Column, has_update: Column) -> Column:
    """Return the upsert action for a key: ``inserted``, ``matched`` or ``kept``."""
    return F.when(~has_update, "kept").when(in_target, "matched").otherwise("inserted")
