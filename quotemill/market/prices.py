"""Price series for charts: daily bars, forward-filled prices, monthly returns, moving averages and momentum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.functions.values import positive_or_null
from quotemill.market.series import symbol_day_window, closes, priced, quote_order
from quotemill.operators.ordered import assign_ordinals, compute_value_ranks
from quotemill.runtime import materialize


def build_daily_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one OHLCV bar per symbol and market day."""
    ticks = priced(quotes).select(
        "symbol",
        "market_day",
        "quote_time",
        "id",
        "price",
        positive_or_null(F.col("regularMarketOpen")).alias("open"),
        positive_or_null(F.col("regularMarketDayHigh")).alias("high"),
        positive_or_null(F.col("regularMarketDayLow")).alias("low"),
        F.col("regularMarketVolume").alias("volume"),
    )
    sort_key = F.col("quote_order")
    first_open = F.min_by("open", F.when(F.col("open").isNotNull(), sort_key))
    return (
        ticks.distinct()
        .withColumn("quote_order", quote_order())
        .groupBy("symbol", "market_day")
        .agg(
            F.coalesce(first_open, F.min_by("price", sort_key)).alias("open"),
            # The feed sometimes swaps high and low.
            F.max(F.greatest("price", "high", "low")).alias("high"),
            F.min(F.least("price", "high", "low")).alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.max("volume").alias("volume"),
            F.count("*").alias("quotes"),
        )
    )


def forward_fill_prices(quotes: DataFrame) -> DataFrame:
    """Forward-fill prices over every trading day between each symbol's first and last close."""
    daily_closes = materialize(closes(quotes))
    # The calendar has one row per trading day, so it is small enough to broadcast.
    calendar = F.broadcast(
        assign_ordinals(daily_closes, "market_day").drop("last_ordinal")
    )
    end_ordinal = F.coalesce(F.lead("ordinal").over(symbol_day_window()) - 1, "ordinal")
    fill_ranges = daily_closes.join(calendar, "market_day").withColumn(
        "until", end_ordinal
    )
    filled_prices = fill_ranges.select(
        "symbol",
        "close",
        F.col("market_day").alias("price_day"),
        F.explode(F.sequence("ordinal", "until")).alias("ordinal"),
    )
    return filled_prices.join(calendar, "ordinal").select(
        "symbol",
        "market_day",
        "close",
        "price_day",
        (F.col("price_day") < F.col("market_day")).alias("is_filled"),
    )


def compute_monthly_returns(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's month-end close, month-over-month return and market-wide rank by return."""
    month_window = Window.partitionBy("symbol").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    monthly_returns = materialize(
        closes(quotes)
        .groupBy("symbol", F.trunc("market_day", "month").alias("month"))
        .agg(
            F.count("*").alias("closes"),
            F.max_by("close", "market_day").alias("last_close"),
        )
        .withColumn(
            "month_return",
            F.when(
                is_consecutive,
                F.col("last_close") / F.lag("last_close").over(month_window) - 1,
            ),
        )
    )
    ranked = monthly_returns.join(
        compute_value_ranks(monthly_returns, ["month"], "month_return"),
        ["month", "month_return"],
        "left",
    )
    return ranked.select(
        *monthly_returns.columns, (F.col("above") + 1).alias("month_rank")
    )


def compute_rolling_statistics(quotes: DataFrame) -> DataFrame:
    """Compute price and volume moving averages and the 52-week range at each close from the stored history."""
    window_52w = symbol_day_window().rangeBetween(-363, 0)
    return closes(quotes, "regularMarketVolume").select(
        "symbol",
        "market_day",
        "close",
        F.avg("close")
        .over(symbol_day_window().rowsBetween(-199, 0))
        .alias("avg_close_200"),
        F.avg("regularMarketVolume")
        .over(symbol_day_window().rowsBetween(-9, 0))
        .alias("avg_volume_10"),
        F.avg("regularMarketVolume")
        .over(symbol_day_window().rangeBetween(-89, 0))
        .alias("avg_volume_3m"),
        F.min("close").over(window_52w).alias("low_52w"),
        F.max("close").over(window_52w).alias("high_52w"),
    )


def compute_trend_indicators(quotes: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages and the 14-day relative strength index at each close."""
    price_history = (
        closes(quotes)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("market_day", "close"))).alias("days")
        )
    )
    close = F.col("close")
    price_changes = F.transform(
        F.slice(close, 2, F.size(close)),
        lambda price, prev_index: price - close[prev_index],
    )

    def smooth_changes(sign: int) -> Column:
        magnitudes = F.transform(
            "moves", lambda change: F.greatest(change * sign, F.lit(0.0))
        )
        return F.array_prepend(
            smooth_exponentially(magnitudes, 1 / 14, F.size(close)),
            F.lit(None).cast("double"),
        )

    series = (
        price_history.select("symbol", "days.market_day", "days.close")
        .withColumn("moves", price_changes)
        .withColumns(
            {
                f"ema_{period}": smooth_exponentially(
                    close, 2 / (period + 1), F.size(close)
                )
                for period in (12, 26)
            }
        )
        .withColumns({"gain": smooth_changes(1), "loss": smooth_changes(-1)})
    )
    daily = series.select(
        "symbol",
        F.inline(
            F.arrays_zip("market_day", "close", "ema_12", "ema_26", "gain", "loss")
        ),
    )
    return daily.withColumn(
        "rsi_14", 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    ).drop("gain", "loss")


def smooth_exponentially(values: Column, alpha: float, max_length: Column) -> Column:
    """Apply exponential smoothing to an array of at most ``max_length`` values, seeded with its first value.

    The recurrence is solved as a prefix scan: each step doubles how many earlier values every element includes.
    """
    offsets = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(max_length))),
        lambda step: F.pow(2, step).cast("int"),
    )
    weighted_values = F.transform(
        values, lambda value, i: F.when(i == 0, value).otherwise(value * alpha)
    )

    def scan_step(acc: Column, offset: Column) -> Column:
        def add_lagged_sums(decay: Column) -> Column:
            return F.transform(
                acc,
                lambda value, i: value
                + decay * F.coalesce(F.get(acc, i - offset), F.lit(0.0)),
            )

        return let(F.pow(1 - alpha, offset), add_lagged_sums)

    return F.aggregate(offsets, weighted_values, scan_step)
