"""Unique key enforcement without an index: the first write wins, and keys containing a null never conflict."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import fold_key
from quotemill.operators.ordered import with_global_row_number
from quotemill.runtime import materialize_as_table

SIEVE_SLOTS = 1 << 20
BROADCAST_IDS = 1 << 20


def normalize_key(key: Sequence[str]) -> dict[str, Column]:
    """Return helper columns with the key normalized for case, accents and trailing spaces."""
    return {f"_key_{name}": fold_key(F.col(name)) for name in key}


def has_complete_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def first_per_group(
    rows: DataFrame, group: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group. Spark also applies the limit map-side, so skewed groups shuffle few rows."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate(rows: DataFrame, *identity: str) -> DataFrame:
    """Keep one row per ``identity``. Over twice as fast on wide rows as the aggregation in ``dropDuplicates``."""
    return first_per_group(rows, identity, identity)


def drop_rare_duplicates(table: DataFrame, identity: str) -> DataFrame:
    """Deduplicate a wide stored table like :func:`deduplicate`, but shuffle only the duplicated rows.

    Duplicates are detected from the ``identity`` column alone. Falls back to a full shuffle if more than
    ``BROADCAST_IDS`` values are duplicated.
    """
    counts = table.groupBy(F.col(identity).alias("_repeated")).count()
    duplicate_ids = materialize_as_table(
        counts.filter("count > 1 AND _repeated IS NOT NULL").select("_repeated")
    )
    if duplicate_ids.count() > BROADCAST_IDS:
        return deduplicate(table, identity)
    flagged_df = table.join(
        F.broadcast(duplicate_ids), F.col(identity) == F.col("_repeated"), "left"
    )
    is_unique = F.isnotnull(identity) & F.isnull("_repeated")
    return (
        flagged_df.filter(is_unique)
        .unionByName(deduplicate(flagged_df.filter(~is_unique), identity))
        .drop("_repeated")
    )


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], arrival: Sequence[str], *tiebreakers: Column
) -> DataFrame:
    """Keep the earliest row for each key, plus all rows whose key contains a null.

    The ``arrival`` columns both order and identify rows, so a row delivered twice is kept once. ``tiebreakers`` orders
    those duplicates, and the first is kept.
    """
    null_key_row_id = F.when(~has_complete_key(key), F.struct(*arrival))
    return first_per_group(
        rows, [*normalize_key(key).values(), null_key_row_id], [*arrival, *tiebreakers]
    )


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter out most stored rows with no matching key in ``incoming`` before they are shuffled.

    A load covers few of the timestamps in a long history, so this semi-joins on hash buckets of the last key column.
    ``SIEVE_SLOTS`` bounds the broadcast size; if a load fills every bucket, all rows simply pass the filter.
    """
    bucket = F.pmod(F.xxhash64(fold_key(F.col(key[-1]))), F.lit(SIEVE_SLOTS))
    incoming_buckets = F.broadcast(incoming.select(bucket.alias("_slot")).distinct())
    return stored.join(incoming_buckets, bucket == F.col("_slot"), "left_semi")


def get_rows_to_insert(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    arrival: Sequence[str],
    sieve: bool = False,
) -> DataFrame:
    """Return the ``incoming`` rows that a row-by-row insert in arrival order would add to ``stored``.

    Only the key columns of ``stored`` are read, and deduplication and the anti-join share one shuffle of ``incoming``.
    Rows whose key contains a null bypass both, as they would all hash to one task per symbol. ``sieve`` enables
    :func:`prefilter_stored_rows`, which helps when loading recent data into a long history.
    """
    normalized_key = normalize_key(key)

    def with_normalized_key(rows: DataFrame) -> DataFrame:
        return rows.filter(has_complete_key(key)).withColumns(normalized_key)

    existing_keys = (
        with_normalized_key(
            prefilter_stored_rows(stored, incoming, key) if sieve else stored
        )
        .select(*normalized_key)
        .distinct()
    )
    new_rows = first_per_group(
        with_normalized_key(incoming), list(normalized_key), arrival
    ).join(existing_keys, list(normalized_key), "left_anti")
    return new_rows.drop(*normalized_key).unionByName(
        incoming.filter(~has_complete_key(key))
    )


def get_max_id(stored: DataFrame) -> int:
    """Return the highest id in use, or 0 if there is no positive id."""
    return max(stored.agg(F.max("id")).first()[0] or 0, 0)


def assign_ids(rows: DataFrame, arrival: Sequence[str], above: int) -> DataFrame:
    """Prepend a sequential ``id`` column in ``arrival`` order, starting at ``above + 1``.

    A lower id therefore always means an earlier write. The numbering is materialized to shared storage, so a retried
    task assigns the same ids.
    """
    return with_global_row_number(rows, arrival, "id").withColumn(
        "id", F.col("id") + above
    )
