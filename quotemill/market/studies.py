"""Analyses of the full price history: momentum backtest, dividend event study and stock split detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.market.series import (
    symbol_day_window,
    closes,
    get_paid_dividends,
    returns,
)
from quotemill.operators.ordered import assign_ordinals, with_global_row_number
from quotemill.runtime import materialize, materialize_as_table

NUM_PORTFOLIOS = 5
LOOKBACK_MONTHS = 3
MIN_LOOKBACK_RETURNS = 30
EVENT_WINDOW_DAYS = 10
MEDIAN_WINDOW_CLOSES = 5


def build_momentum_portfolios(quotes: DataFrame) -> DataFrame:
    """Build monthly quintile portfolios ranked by trailing three-month return, with the highest in portfolio 5.

    Return one row per month and portfolio with the member count, new member count (``entered``), mean growth
    factor and cumulative growth factor (``wealth``).
    """
    return _compute_portfolio_history(
        _assign_portfolios(_get_momentum_candidates(quotes))
    )


def _get_momentum_candidates(quotes: DataFrame) -> DataFrame:
    """Return lookback and current-month growth factors per symbol and month.

    Symbols with too few lookback returns and months with no returns for any symbol are excluded.
    """
    factors = F.sort_array(
        F.collect_list(
            F.struct("market_day", (1 + F.col("daily_return")).alias("factor"))
        )
    )
    by_month = returns(closes(quotes)).groupBy(
        "symbol", F.trunc("market_day", "month").alias("month")
    )
    monthly = materialize_as_table(by_month.agg(factors["factor"].alias("factors")))

    month_lag = F.col("age")
    exploded = monthly.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_MONTHS)))
    )
    prior = F.flatten(
        F.sort_array(
            F.collect_list(F.when(month_lag > 0, F.struct(-month_lag, "factors")))
        )["factors"]
    )
    current = F.flatten(F.collect_list(F.when(month_lag == 0, F.col("factors"))))
    candidates = exploded.groupBy(
        "symbol", F.add_months("month", month_lag).alias("month")
    ).agg(
        F.size(prior).alias("returns"),
        F.round(_product(prior), 9).alias("momentum"),
        _product(current).alias("growth"),
    )
    # Safe to broadcast: one row per calendar month.
    months = F.broadcast(monthly.select("month").distinct())
    return candidates.filter(F.col("returns") >= MIN_LOOKBACK_RETURNS).join(
        months, "month"
    )


def _product(factors: Column) -> Column:
    return F.aggregate(factors, F.lit(1.0), lambda acc, factor: acc * factor)


def _assign_portfolios(candidates: DataFrame) -> DataFrame:
    """Assign monthly momentum quintiles using one range sort, so a month's rows need not fit in a single task."""
    ranked = with_global_row_number(candidates, ["month", "momentum", "symbol"])
    # Safe to broadcast: one row per calendar month.
    month_stats = F.broadcast(
        ranked.groupBy("month").agg(
            F.min("position").alias("first"), F.count("*").alias("n")
        )
    )
    portfolio = F.expr(
        f"int(({NUM_PORTFOLIOS} * (position - first + 1) + n - 1) DIV n)"
    )
    return ranked.join(month_stats, "month").withColumn("portfolio", portfolio)


def _compute_portfolio_history(members: DataFrame) -> DataFrame:
    previous = F.lag(F.struct("month", "portfolio")).over(
        Window.partitionBy("symbol").orderBy("month")
    )
    is_retained = (F.add_months(previous.month, 1) == F.col("month")) & (
        previous.portfolio == F.col("portfolio")
    )
    monthly = (
        members.withColumn("stayed", is_retained)
        .groupBy("month", "portfolio")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") - F.count_if("stayed")).alias("entered"),
            F.avg("growth").alias("month_factor"),
        )
    )
    return monthly.withColumn(
        "wealth",
        F.product("month_factor").over(
            Window.partitionBy("portfolio").orderBy("month")
        ),
    )


def compute_dividend_event_returns(
    dividends: DataFrame, quotes: DataFrame, days: int = EVENT_WINDOW_DAYS
) -> DataFrame:
    """Compute the mean excess return over the market per trading-day offset within ``days`` of the ex-dividend date."""
    daily_returns = materialize_as_table(returns(closes(quotes)).drop("close"))
    market_returns = daily_returns.groupBy("market_day").agg(
        F.avg("daily_return").alias("market_return")
    )
    calendar = materialize(
        market_returns.join(assign_ordinals(daily_returns, "market_day"), "market_day")
    )

    # Both broadcast DataFrames have at most one row per calendar day.
    start_date = F.coalesce(
        F.lag("market_day").over(Window.orderBy("ordinal")) + 1, "market_day"
    )
    next_trading_day = calendar.withColumn("since", start_date).selectExpr(
        "explode(sequence(since, market_day)) AS paymentDate", "ordinal"
    )
    events = (
        get_paid_dividends(dividends)
        .join(F.broadcast(next_trading_day), "paymentDate")
        .select("symbol", "ordinal")
    )
    excess_returns = daily_returns.join(F.broadcast(calendar), "market_day").selectExpr(
        "symbol", "ordinal", "daily_return - market_return AS excess"
    )

    event_windows = events.distinct().withColumn(
        "day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days)))
    )
    by_offset = (
        event_windows.withColumn("ordinal", F.col("ordinal") + F.col("day_offset"))
        .join(excess_returns, ["symbol", "ordinal"])
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("events"),
            F.avg("excess").alias("mean_excess"),
            F.std("excess").alias("stddev_excess"),
        )
    )
    return by_offset.withColumn(
        "cumulative_excess", F.sum("mean_excess").over(Window.orderBy("day_offset"))
    )


def detect_splits(quotes: DataFrame) -> DataFrame:
    """Return suspected splits: closes that start a sustained price change by a near-integer ``ratio``.

    The price levels before and after are each the median of five closes, making them robust to a single outlier.
    """
    return _with_split_ratios(closes(quotes)).filter("ratio IS NOT NULL")


def adjust_prices_for_splits(quotes: DataFrame) -> DataFrame:
    """Divide each close by ``shares``, the cumulative factor of all later splits."""
    split_factor = F.when(F.col("kind") == "split", F.col("ratio")).otherwise(
        1 / F.col("ratio")
    )
    later_days = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("market_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_factor = F.coalesce(
        F.product(split_factor).over(later_days), F.lit(1.0)
    ).alias("shares")
    daily_closes = _with_split_ratios(closes(quotes)).select(
        "symbol", "market_day", "close", cumulative_factor
    )
    return daily_closes.withColumn("adjusted_close", F.col("close") / F.col("shares"))


def _with_split_ratios(daily_closes: DataFrame) -> DataFrame:
    """Add the previous close, the median closes before and after, and a ``ratio`` for sustained price jumps."""

    def rolling_median(start: int) -> Column:
        prices = F.collect_list("close").over(
            symbol_day_window().rowsBetween(start, start + MEDIAN_WINDOW_CLOSES - 1)
        )
        return F.when(
            F.size(prices) == MEDIAN_WINDOW_CLOSES,
            F.sort_array(prices)[MEDIAN_WINDOW_CLOSES // 2],
        )

    is_price_drop = F.col("close") < F.col("previous_close")

    def price_ratio(before: str, after: str) -> Column:
        return F.when(is_price_drop, F.col(before) / F.col(after)).otherwise(
            F.col(after) / F.col(before)
        )

    close_ratio = price_ratio("previous_close", "close")
    median_ratio = price_ratio("level_before", "level_after")
    split_ratio = F.when(
        (close_ratio >= 1.5) & (close_ratio < 1000.5),
        F.floor(close_ratio + 0.5).cast("int"),
    )
    window_columns = {
        "previous_day": F.lag("market_day").over(symbol_day_window()),
        "previous_close": F.lag("close").over(symbol_day_window()),
        "level_before": rolling_median(-MEDIAN_WINDOW_CLOSES),
        "level_after": rolling_median(0),
    }
    is_split = (close_ratio / split_ratio).between(0.9, 1.1) & (
        median_ratio / split_ratio
    ).between(0.8, 1.2)
    return daily_closes.withColumns(window_columns).select(
        "symbol",
        "market_day",
        "previous_day",
        F.when(is_price_drop, "split").otherwise("reverse").alias("kind"),
        F.when(is_split, split_ratio).alias("ratio"),
        "previous_close",
        "close",
        "level_before",
        "level_after",
    )
