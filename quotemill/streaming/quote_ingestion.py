"""Streaming ingestion of quote responses, using the same rules as the batch load.

Each batch writes its new quotes to its own partitions, one per period of the dates in their keys, and reads only those
periods. Streamed quotes record their source response because responses can arrive out of order. A late-arriving quote
that was fetched earlier replaces the stored quote with the same key, and only that quote's partition is rewritten.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.symbols import fold_key
from quotemill.functions.times import market_day, written_date
from quotemill.ingest.feeds import QUOTE_FEED
from quotemill.ingest.responses import ARRIVAL_ORDER, select_rejects
from quotemill.ingest.staging import LOAD, Staging
from quotemill.operators.keys import (
    assign_ids,
    normalize_key,
    get_max_id,
    has_complete_key,
    get_rows_to_insert,
)
from quotemill.runtime import materialize, run_concurrently, new_scratch_path, union_all
from quotemill.sources.lake import open_table
from quotemill.streaming.batches import (
    PERIOD_COLUMN,
    StreamSettings,
    WriteAheadLog,
    collect_periods,
    start_foreach_batch,
)
from quotemill.streaming.loads import StockListingLoader
from quotemill.tables import QUOTES

STREAM_LABEL_PREFIX = "stream_"


def start_quote_ingestion(
    responses: DataFrame,
    stock: StockListingLoader,
    staging: Staging,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start the ingestion stream.

    The history is scanned only once, at startup, so batch loads must not add quotes while the stream is running.
    """
    staging.ensure_tables()
    return start_foreach_batch(
        responses, _QuoteSink(stock, staging, settings).load, settings
    )


class _QuoteSink:
    def __init__(
        self, stock: StockListingLoader, staging: Staging, settings: StreamSettings
    ) -> None:
        self._stock = stock
        self._staging = staging
        self._write_ahead = WriteAheadLog(staging.spark, settings)
        self._by_fetch = _load_prefix(market_day(F.col("fetched_at")), settings)
        self._by_key = _load_prefix(
            written_date(fold_key(F.col("regularMarketTime"))).cast("date"), settings
        )

        quotes = staging.with_loads(QUOTES)
        batch_loaded_quotes = quotes.filter(
            ~F.col(LOAD).startswith(STREAM_LABEL_PREFIX) & has_complete_key(QUOTES.key)
        )
        keys = batch_loaded_quotes.select(
            *QUOTES.key, self._by_key.alias(PERIOD_COLUMN)
        ).hint("rebalance", PERIOD_COLUMN)
        self._settled_keys = open_table(
            staging.spark, new_scratch_path(staging.spark, "keys"), [PERIOD_COLUMN]
        ).overwrite(keys)
        self._last_id = get_max_id(quotes)

    def load(self, batch_df: DataFrame, label: str) -> None:
        checked_df = QUOTE_FEED.check(batch_df, self._stock())
        write_tasks = [
            partial(write, checked_df, label)
            for write in (self._add_quotes, self._add_rejects)
        ]
        run_concurrently(self._staging.spark, write_tasks)

    def _add_quotes(self, checked_df: DataFrame, label: str) -> None:
        changed_df = self._write_ahead.result_of(
            label, lambda: self._changed_partitions(QUOTE_FEED.valid(checked_df), label)
        )
        self._staging.table(QUOTES).replace_partitions(
            changed_df.hint("rebalance", LOAD)
        )
        self._last_id = max(self._last_id, get_max_id(changed_df))

    def _changed_partitions(self, valid_df: DataFrame, label: str) -> DataFrame:
        has_key = has_complete_key(QUOTES.key)
        valid_df = valid_df.drop("run_id").withColumn(
            PERIOD_COLUMN, F.when(has_key, self._by_key).otherwise(self._by_fetch)
        )
        periods = collect_periods(valid_df)
        candidates_df = get_rows_to_insert(
            valid_df,
            self._settled_keys.read_partitions(PERIOD_COLUMN, periods),
            QUOTES.key,
            ARRIVAL_ORDER,
        )
        existing_df = self._staging.table(QUOTES).read_partitions(LOAD, periods)
        existing_df = union_all([existing_df, valid_df.drop(PERIOD_COLUMN).limit(0)])

        # A quote without a timestamp matches only a redelivery of the same record.
        join_key = F.struct(
            *[expr.alias(name) for name, expr in normalize_key(QUOTES.key).items()]
        )
        join_key = join_key.withField(
            "origin", F.when(~has_key, F.struct(*ARRIVAL_ORDER))
        ).alias("claim")
        existing_keys = existing_df.select(
            join_key, "id", LOAD, F.struct(*ARRIVAL_ORDER).alias("held_since")
        )
        joined_df = materialize(
            candidates_df.select("*", join_key)
            .join(existing_keys, "claim", "left")
            .drop("claim")
        )

        new_df = assign_ids(
            joined_df.filter("id IS NULL").drop("id"), ARRIVAL_ORDER, self._last_id
        )
        updates_df = joined_df.filter(F.struct(*ARRIVAL_ORDER) < F.col("held_since"))
        affected_partitions = existing_df.filter(
            F.col(LOAD).isin(collect_periods(updates_df, LOAD))
        )
        unchanged_df = affected_partitions.join(
            updates_df.select("id"), "id", "left_anti"
        )
        inserts_df = new_df.withColumn(LOAD, F.concat(PERIOD_COLUMN, F.lit(label)))
        return union_all([inserts_df, updates_df, unchanged_df]).drop(
            PERIOD_COLUMN, "held_since"
        )

    def _add_rejects(self, checked_df: DataFrame, label: str) -> None:
        batch_rejects = select_rejects(
            checked_df, QUOTES.name, self._by_fetch.alias(PERIOD_COLUMN)
        )
        existing_rejects = self._staging.rejects.read_partitions(
            LOAD, collect_periods(batch_rejects)
        ).filter(~F.col(LOAD).endswith(label))
        new_rejects = batch_rejects.join(
            existing_rejects, ["target", "response_id", "position"], "left_anti"
        )
        labelled_rejects = new_rejects.withColumn(
            LOAD, F.concat(PERIOD_COLUMN, F.lit(label))
        ).drop(PERIOD_COLUMN)
        self._staging.rejects.replace_partitions(
            labelled_rejects.hint("rebalance", LOAD)
        )


def _load_prefix(day: Column, settings: StreamSettings) -> Column:
    """Return the load label prefix shared by all streamed partitions in the period containing ``day``."""
    period = F.coalesce(settings.period_of(day).cast("string"), F.lit("undated"))
    return F.concat(F.lit(STREAM_LABEL_PREFIX), period, F.lit("_"))
