"""Sector classification from daily stock returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.market.series import (
    closes,
    get_fundamentals_by_symbol,
    returns,
    filter_by_min_rows,
)
from quotemill.models.validation import is_held_out
from quotemill.models.vectors import MIN_RETURNS
from quotemill.runtime import materialize

CLIP_DEVIATIONS = 3.0


def classify_sectors(indicators: DataFrame, quotes: DataFrame) -> DataFrame:
    """Assign each stock the sector whose centroid is most similar to its market-adjusted daily returns.

    A sector's centroid is the daily mean over its training stocks. A stock with no days in common with any training
    stock falls back to the most common sector.
    """
    symbol_window = Window.partitionBy("symbol")
    scaled = F.try_divide(
        "daily_return", F.sqrt(F.avg(F.pow("daily_return", 2)).over(symbol_window))
    )
    clipped = F.greatest(
        F.least(F.coalesce(scaled, F.lit(0.0)), F.lit(CLIP_DEVIATIONS)),
        F.lit(-CLIP_DEVIATIONS),
    )
    scaled_returns = materialize(
        filter_by_min_rows(returns(closes(quotes)), MIN_RETURNS)
        .select(
            "symbol",
            "market_day",
            clipped.alias("move"),
            is_held_out(F.col("symbol")).alias("held_out"),
        )
        .join(get_fundamentals_by_symbol(indicators, "sector"), "symbol", "left")
    )
    is_training_row = F.col("sector").isNotNull() & ~F.col("held_out")

    # Small enough to broadcast: one row per trading day.
    market_returns = F.broadcast(
        scaled_returns.groupBy("market_day").agg(F.avg("move").alias("market"))
    )
    beta = F.try_divide(
        F.sum(F.col("move") * F.col("market")).over(symbol_window),
        F.sum(F.pow("market", 2)).over(symbol_window),
    )
    residuals = scaled_returns.join(market_returns, "market_day").withColumn(
        "move", F.col("move") - F.coalesce(beta, F.lit(0.0)) * F.col("market")
    )
    # Adding one to the count shrinks the mean toward zero on days when few of a sector's stocks traded.
    centroids = (
        residuals.filter(is_training_row)
        .groupBy(F.col("sector").alias("candidate"), "market_day")
        .agg((F.sum("move") / (F.count("*") + 1)).alias("typical"))
    )
    similarity = F.try_divide(
        F.sum(F.col("move") * F.col("typical")), F.sqrt(F.sum(F.pow("typical", 2)))
    )
    best_matches = (
        residuals.join(centroids, "market_day", "left")
        .groupBy("symbol", "sector", "held_out", "candidate")
        .agg(similarity.alias("fit"))
        .groupBy("symbol", "sector", "held_out")
        .agg(F.max(F.struct("fit", "candidate"))["candidate"].alias("candidate"))
    )
    most_common_sector = (
        scaled_returns.filter(is_training_row)
        .groupBy("sector")
        .count()
        .agg(F.max(F.struct("count", "sector"))["sector"])
    )
    return best_matches.select(
        "symbol",
        "sector",
        "held_out",
        F.coalesce("candidate", most_common_sector.scalar()).alias("predicted_sector"),
    )
