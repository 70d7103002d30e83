"""Incremental loads and compaction for the quote history, the only table too large to rebuild on every load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import fold_key
from quotemill.functions.times import market_day, read_time
from quotemill.ingest.staging import INITIAL_LOAD, LOAD
from quotemill.medallion.bronze import with_lake_types
from quotemill.medallion.models import quote_history
from quotemill.operators.keys import BROADCAST_IDS, first_per_group
from quotemill.runtime import materialize_as_table
from quotemill.sources.lake import LakeTable, open_table
from quotemill.tables import QUOTES

UNDATED = "undated"


class DailyQuoteHistory:
    """The gold quote history table, partitioned by market ``day`` and then by load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = open_table(spark, path, ["day", LOAD])

    def rebuild(self, staged_quotes: DataFrame) -> None:
        self.table.overwrite(self._by_day(staged_quotes, INITIAL_LOAD))

    def add(self, staged_quotes: DataFrame, load: str) -> None:
        """Write a load's quotes to their day partitions, however old. Idempotent, and reads no existing files."""
        self.table.replace_partitions(self._by_day(staged_quotes, load))

    def effect_of(self, load: str) -> DataFrame:
        """Return daily row counts excluding and including the given load."""
        is_in_load = F.col(LOAD) == load
        symbol_counts = (
            self.table.read()
            .groupBy("day", "symbol")
            .agg(F.count_if(~is_in_load).alias("old"), F.count("*").alias("all"))
        )
        daily_counts = symbol_counts.groupBy("day").agg(
            F.sum("old").alias("rows_before"),
            F.sum("all").alias("rows_after"),
            F.count("symbol").alias("symbols_after"),
        )
        return daily_counts.withColumn(
            "touched", F.col("rows_after") > F.col("rows_before")
        )

    @staticmethod
    def _by_day(staged_quotes: DataFrame, load: str) -> DataFrame:
        """Build gold rows with partition columns, rebalanced so small days get one file and large days span tasks."""
        day = F.coalesce(
            market_day(F.col("regularMarketTime")).cast("string"), F.lit(UNDATED)
        )
        gold = quote_history(with_lake_types(staged_quotes, QUOTES))
        return (
            gold.withColumn("day", day)
            .hint("rebalance", "day")
            .withColumn(LOAD, F.lit(load))
        )


def compact_quotes(history: LakeTable) -> DataFrame:
    """Deduplicate staged quotes by normalized symbol and parsed timestamp, and overwrite the table.

    Keeps the row with the lowest id; undated quotes are duplicates only if their ids also match. Returns the remaining
    rows with their ``quote_time`` and source row count, ``copies``.

    Duplicates are detected using only the id, symbol and timestamp, and full rows are shuffled only for duplicate keys.
    This requires broadcasting up to ``BROADCAST_IDS`` key hashes; above that threshold, all rows are shuffled.
    """
    quote_time = read_time(F.col("regularMarketTime"))
    dedup_key = [
        fold_key(F.col("symbol")),
        F.col("quote_time"),
        F.when(F.isnull("quote_time"), F.col("id")),
    ]
    quotes = history.read().withColumn("quote_time", quote_time)
    duplicate_counts = materialize_as_table(_count_duplicates(quotes, dedup_key))
    if duplicate_counts.count() > BROADCAST_IDS:
        deduplicated = first_per_group(quotes, dedup_key, ["id"])
    else:
        hashes = F.broadcast(duplicate_counts.select("_hash"))
        join_cond = F.xxhash64(*dedup_key) == F.col("_hash")
        unique = quotes.join(hashes, join_cond, "left_anti")
        duplicates = quotes.join(hashes, join_cond, "left_semi")
        deduplicated = unique.unionByName(
            first_per_group(duplicates, dedup_key, ["id"])
        )
    history.overwrite(deduplicated.drop("quote_time"))
    return (
        history.read()
        .filter(F.isnotnull("id"))
        .join(duplicate_counts.drop("_hash"), "id", "left")
        .withColumn(
            "quote_time",
            F.when(F.isnull("copies"), quote_time).otherwise(F.col("quote_time")),
        )
        .withColumn("copies", F.coalesce("copies", F.lit(1)))
    )


def _count_duplicates(quotes: DataFrame, dedup_key: list[Column]) -> DataFrame:
    """Return ``id, quote_time, copies`` for groups that have duplicates or share their lowest id with another group.

    Groups with duplicates also get a ``_hash`` of their key. It only selects candidate rows, so collisions are safe.
    """
    key_cols = ["symbol", "quote_time", "undated_id"]
    has_duplicates = F.col("copies") > 1
    groups = (
        quotes.groupBy(dedup_key)
        .agg(F.min("id"), F.count("*"))
        .toDF(*key_cols, "id", "copies")
    )
    counts = groups.select(
        "id",
        "quote_time",
        "copies",
        F.when(has_duplicates, F.xxhash64(*key_cols)).alias("_hash"),
    )
    # Partition groups with a null id by their hash to avoid skew.
    id_window = Window.partitionBy(F.coalesce("id", "_hash"))
    flagged = counts.filter(has_duplicates | F.isnotnull("id")).withColumn(
        "_shared", F.count("*").over(id_window) > 1
    )
    return flagged.filter(has_duplicates | F.col("_shared")).drop("_shared")
