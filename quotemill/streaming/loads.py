"""Streaming loads that incrementally update the bronze, silver and gold tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import market_day
from quotemill.medallion.bronze import with_lake_types
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.medallion.models import (
    PROFILE_COLUMNS,
    SILVER_QUOTE_SOURCES,
    listed_quotes,
    get_profiles_last_seen,
    build_stock_directory,
)
from quotemill.operators.keys import deduplicate
from quotemill.operators.latest import get_latest_and_undated
from quotemill.runtime import materialize, run_concurrently, union_all
from quotemill.sources.lake import LakeTable, open_table
from quotemill.sources.raw_zone import (
    extra_fields_map,
    parse_export_records,
    filter_to_stored_tables,
    parse_typed_records,
)
from quotemill.streaming.batches import (
    BATCH_COLUMN,
    PERIOD_COLUMN,
    StreamSettings,
    append_new_rows,
    collect_periods,
    start_foreach_batch,
)
from quotemill.tables import QUOTES, STORED_TABLES, TableSpec

# Reads the stock table. Called for every batch so that a running stream picks up newly listed stocks.
StockListingLoader = Callable[[], DataFrame]


class StreamingBronzeTables:
    """The four incrementally loaded bronze tables and a manifest of the files loaded into them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.loaded_files = open_table(spark, f"{root}/loaded_files", [BATCH_COLUMN])

    def table(self, spec: TableSpec) -> LakeTable:
        return open_table(self.spark, f"{self.root}/{spec.name}", [BATCH_COLUMN])

    def start(self, files: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start appending each file's typed records to the table for its folder, skipping duplicate deliveries."""
        self.loaded_files.create(
            files.drop("csv_text").withColumn(BATCH_COLUMN, F.lit("")).schema
        )
        return start_foreach_batch(
            filter_to_stored_tables(files), self._append, settings
        )

    def _append(self, batch_df: DataFrame, label: str) -> None:
        loaded_files = self.loaded_files.read().filter(F.col(BATCH_COLUMN) != label)
        new_files = materialize(
            deduplicate(batch_df, "file_id").join(loaded_files, "file_id", "left_anti")
        )

        def append_to_table(spec: TableSpec) -> None:
            records = parse_export_records(new_files, spec).withColumn(
                BATCH_COLUMN, F.lit(label)
            )
            self.table(spec).replace_partitions(
                parse_typed_records(
                    records, spec, [extra_fields_map(spec), "file_id", BATCH_COLUMN]
                )
            )

        run_concurrently(
            self.spark, [partial(append_to_table, spec) for spec in STORED_TABLES]
        )
        self.loaded_files.replace_partitions(
            new_files.drop("csv_text")
            .withColumn(BATCH_COLUMN, F.lit(label))
            .hint("rebalance")
        )

    def contents(self) -> DataFrame:
        """Return the table name, record count, distinct symbol count and maximum id for each loaded file."""
        records = union_all(
            self.table(spec).read().select("file_id", "id", "symbol")
            for spec in STORED_TABLES
        )
        file_stats = records.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_distinct("symbol").alias("symbols"),
            F.max("id").alias("max_id"),
        )
        files = self.loaded_files.read().select(
            "file_id", F.substring_index("folder", "/", -1).alias("table_name")
        )
        return files.join(file_stats, "file_id", "left").fillna(
            0, ["records", "symbols"]
        )


def start_silver_quotes(
    quotes: DataFrame, stock: StockListingLoader, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the quotes of listed stocks to the silver table at ``path``, deduplicated by id."""
    table = open_table(quotes.sparkSession, path, [PERIOD_COLUMN, BATCH_COLUMN])

    def append_batch(batch_df: DataFrame, label: str) -> None:
        append_new_rows(
            table,
            listed_quotes(stock(), batch_df, "id", PERIOD_COLUMN),
            ["id"],
            label,
            collect_periods(batch_df),
        )

    typed_quotes = with_lake_types(
        quotes.select("id", *SILVER_QUOTE_SOURCES.values()), QUOTES
    )
    quotes_with_period = typed_quotes.withColumn(
        PERIOD_COLUMN, settings.period_of(market_day(F.col("regularMarketTime")))
    )
    return start_foreach_batch(quotes_with_period, append_batch, settings)


def start_gold_stock(
    quotes: DataFrame,
    stock: StockListingLoader,
    lake: Lakehouse,
    settings: StreamSettings,
) -> StreamingQuery:
    """Republish the gold stock table after each batch.

    A state table in the checkpoint directory holds only the current profiles of each symbol. It includes unlisted
    symbols, which may be listed later. Merging a batch into the state is idempotent.
    """
    profile_updates = with_lake_types(quotes, QUOTES).select(
        "symbol", *PROFILE_COLUMNS, "regularMarketTime"
    )
    state_table = open_table(quotes.sparkSession, f"{settings.checkpoint}/profiles")
    state_table.create(get_profiles_last_seen(profile_updates).schema)

    def merge_and_publish(batch_df: DataFrame, _: str) -> None:
        profiles = get_profiles_last_seen(batch_df.union(state_table.read()))
        state_table.overwrite(get_latest_and_undated(profiles, "symbol", "last_seen"))
        lake.write("gold.stock", build_stock_directory(stock(), state_table.read()))

    return start_foreach_batch(profile_updates, merge_and_publish, settings)
