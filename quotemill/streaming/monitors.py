"""Streaming aggregates for dashboards: hourly bars, price alerts and feed health. Late data updates earlier results.

Each event is first projected to a single-event partial aggregate. A batch then merges these into the stored rows with
the same key, so earlier events are never reprocessed. Underscore-prefixed columns hold internal state for the merge.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import market_day
from quotemill.ingest.responses import parse_valid_elements
from quotemill.market.series import dated, priced
from quotemill.runtime import materialize
from quotemill.sources.lake import open_table
from quotemill.streaming.batches import (
    BATCH_COLUMN,
    PERIOD_COLUMN,
    StreamSettings,
    WriteAheadLog,
    append_new_rows,
    collect_periods,
    start_foreach_batch,
)

ALERT_THRESHOLD_PERCENT = 5.0


def start_hourly_bars(
    quotes: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one OHLC price bar per symbol and UTC hour."""
    ticks = priced(quotes).select(
        "id",
        "symbol",
        F.window("quote_time", "1 hour").start.alias("hour_start"),
        *[F.col("price").alias(name) for name in ("open", "high", "low", "close")],
        F.lit(1).cast("bigint").alias("quotes"),
        *[F.struct("quote_time", "id").alias(name) for name in ("_opened", "_closed")],
    )
    merge_exprs = {
        "open": F.min_by("open", "_opened"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", "_closed"),
        "quotes": F.sum("quotes"),
        "_opened": F.min("_opened"),
        "_closed": F.max("_closed"),
    }
    events = ticks.withColumn(
        PERIOD_COLUMN, settings.period_of(market_day(F.col("hour_start")))
    )
    return _start_merge_stream(
        events, ["symbol", "hour_start"], merge_exprs, path, settings, identity=["id"]
    )


def start_feed_health(
    responses: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain feed failure counts over 15-minute windows that slide every 5 minutes.

    A window with a failure rate of 50% or more is flagged as an outage.
    """
    flagged_responses = responses.withColumns(
        {
            "outage": F.isnull(parse_valid_elements("results")),
            "unanswered": F.isnotnull("fetch_error"),
        }
    )
    outcomes = flagged_responses.select(
        "response_id",
        F.window("fetched_at", "15 minutes", "5 minutes").start.alias("period_start"),
        F.lit(1).cast("bigint").alias("responses"),
        F.col("outage").cast("bigint").alias("failed"),
        F.col("unanswered").cast("bigint").alias("transport_failed"),
        "outage",
    )
    merge_exprs = {
        name: F.sum(name) for name in ("responses", "failed", "transport_failed")
    }
    merge_exprs["outage"] = merge_exprs["failed"] * 2 >= merge_exprs["responses"]
    events = outcomes.withColumn(
        PERIOD_COLUMN, settings.period_of(market_day(F.col("period_start")))
    )
    return _start_merge_stream(
        events,
        ["period_start"],
        merge_exprs,
        path,
        settings,
        identity=["response_id", "period_start"],
    )


def start_price_alerts(
    quotes: DataFrame,
    path: str,
    settings: StreamSettings,
    percent: float = ALERT_THRESHOLD_PERCENT,
) -> StreamingQuery:
    """Maintain one alert per symbol, market day and direction in which the price moved by ``percent`` or more.

    Alerts use only min and max aggregates, so the merge is idempotent and needs no deduplication by id.
    """
    change_percent = F.col("regularMarketChangePercent")
    events = dated(
        quotes.filter((change_percent >= percent) | (change_percent <= -percent))
    ).select(
        "symbol",
        "market_day",
        F.when(change_percent > 0, "up").otherwise("down").alias("direction"),
        F.col("id").alias("first_id"),
        F.col("quote_time").alias("first_time"),
        change_percent.alias("peak_percent"),
        settings.period_of(F.col("market_day")).alias(PERIOD_COLUMN),
    )
    first_quote = F.min(F.struct("first_time", "first_id"))
    peak_change = F.max_by("peak_percent", F.abs("peak_percent"))
    merge_exprs = {
        "first_id": first_quote.first_id,
        "first_time": first_quote.first_time,
        "peak_percent": peak_change,
    }
    return _start_merge_stream(
        events, ["symbol", "market_day", "direction"], merge_exprs, path, settings
    )


def _start_merge_stream(
    events: DataFrame,
    key_columns: Sequence[str],
    merge_exprs: Mapping[str, Column],
    path: str,
    settings: StreamSettings,
    identity: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that merges events into the aggregate table at ``path``.

    If ``identity`` is given, events are deduplicated on those columns against an event log stored under ``path``.
    """
    spark = events.sparkSession
    columns = [*key_columns, *merge_exprs, PERIOD_COLUMN]
    table = open_table(spark, path, [PERIOD_COLUMN])
    event_log = open_table(spark, f"{path}/_events", [PERIOD_COLUMN, BATCH_COLUMN])
    table.create(events.select(columns).schema)
    wal = WriteAheadLog(spark, settings)

    def merge_batch(batch_df: DataFrame, label: str) -> DataFrame:
        new_events = materialize(batch_df)
        periods = collect_periods(new_events)
        if identity:
            append_new_rows(event_log, new_events, identity, label, periods)
            new_events = event_log.read_partitions(PERIOD_COLUMN, periods).filter(
                F.col(BATCH_COLUMN) == label
            )
        combined_df = new_events.select(columns).unionByName(
            table.read_partitions(PERIOD_COLUMN, periods)
        )
        return combined_df.groupBy(*key_columns, PERIOD_COLUMN).agg(
            *[expr.alias(name) for name, expr in merge_exprs.items()]
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.replace_partitions(
            wal.result_of(label, lambda: merge_batch(batch_df, label)).hint(
                "rebalance", PERIOD_COLUMN
            )
        )

    return start_foreach_batch(events, upsert_batch, settings)
