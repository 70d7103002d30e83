"""Risk metrics: volatility, drawdown, market beta and peer correlations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.values import is_positive
from quotemill.market.series import (
    symbol_day_window,
    closes,
    daily_return,
    get_fundamentals_by_symbol,
    returns,
    so_far,
)
from quotemill.runtime import materialize, materialize_as_table

TRADING_DAYS_PER_YEAR = 252


def compute_risk_metrics(quotes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each symbol's annualized volatility, 5th-percentile daily return and maximum drawdown."""
    log_wealth = F.col("log_wealth")
    running_peak = F.greatest(F.max(log_wealth).over(so_far()), F.lit(0.0))
    p05_index = F.ceil(F.count("*") / 20).cast("int")
    return (
        returns(closes(quotes))
        .withColumn("log_wealth", F.sum(F.log1p("daily_return")).over(so_far()))
        .withColumn("drawdown", 1 - F.exp(log_wealth - running_peak))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.element_at(F.sort_array(F.collect_list("daily_return")), p05_index).alias(
                "worst_5pct"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("returns") >= min_returns)
    )


def compute_betas(quotes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each symbol's daily returns on the equal-weighted market return."""
    daily_returns = materialize(returns(closes(quotes)).drop("close"))
    # Market returns have one row per trading day, so they are small enough to broadcast.
    market_returns = F.broadcast(
        daily_returns.groupBy("market_day").agg(
            F.avg("daily_return").alias("market_return")
        )
    )
    slope = F.try_divide(
        F.covar_pop("daily_return", "market_return"), F.var_pop("market_return")
    )
    beta = F.when(_has_variance("market_return"), slope)
    return (
        daily_returns.join(market_returns, "market_day")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            beta.alias("beta"),
            (F.avg("daily_return") - beta * F.avg("market_return")).alias("alpha"),
            _correlation("daily_return", "market_return"),
        )
        .filter(F.col("returns") >= min_returns)
    )


def compute_peer_correlations(
    indicators: DataFrame, quotes: DataFrame, top_n: int = 10, min_days: int = 30
) -> DataFrame:
    """Correlate each stock's returns with those of the largest stocks in its industry by market cap.

    The join key is (industry, day), which spreads a large industry across partitions. Each row matches at most
    ``top_n`` rows.
    """
    industries = get_fundamentals_by_symbol(indicators, "industry").filter(
        "industry IS NOT NULL"
    )
    daily_closes = materialize(
        closes(quotes, "marketCap")
        .join(industries, "symbol")
        .withColumns(
            {
                "daily_return": daily_return(),
                "is_last": F.isnull(F.lead("market_day").over(symbol_day_window())),
            }
        )
        .withColumn(
            "returns", F.count("daily_return").over(Window.partitionBy("symbol"))
        )
    )
    rank_window = Window.partitionBy("industry").orderBy(F.desc("marketCap"), "symbol")
    industry_leaders = materialize_as_table(
        daily_closes.filter(F.col("is_last") & is_positive(F.col("marketCap")))
        .select("symbol", F.row_number().over(rank_window).alias("place"))
        .filter(F.col("place") <= top_n)
    )
    eligible_returns = daily_closes.filter(
        F.isnotnull("daily_return") & (F.col("returns") >= min_days)
    )
    leader_returns = eligible_returns.join(
        industry_leaders, "symbol", "left_semi"
    ).select(
        "industry",
        "market_day",
        F.col("symbol").alias("leader"),
        F.col("daily_return").alias("leader_return"),
    )
    return (
        eligible_returns.join(leader_returns, ["industry", "market_day"])
        .filter("symbol <> leader")
        .groupBy("symbol", "leader", "industry")
        .agg(F.count("*").alias("days"), _correlation("daily_return", "leader_return"))
        .filter(F.col("days") >= min_days)
    )


def _has_variance(column: str) -> Column:
    """Check that the values differ using min and max, since the computed variance of equal values may be nonzero."""
    return F.min(column) < F.max(column)


def _correlation(left: str, right: str) -> Column:
    pearson = F.try_divide(
        F.covar_pop(left, right), F.sqrt(F.var_pop(left) * F.var_pop(right))
    )
    return F.when(_has_variance(left) & _has_variance(right), pearson).alias(
        "correlation"
    )
