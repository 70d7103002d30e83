"""Dividend analytics: yields, annual totals, adjusted prices and internal rate of return (IRR)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import add_suffix
from quotemill.market.series import symbol_day_window, closes, get_paid_dividends
from quotemill.operators.joins import asof_join
from quotemill.runtime import materialize, union_all

DAYS_PER_YEAR = 365
NEWTON_STEPS = 60
RATE_TOLERANCE = 1e-10


def compute_yields_at_payment(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each dividend's yield relative to the stock's last close before the payment date."""
    return _with_prior_close(get_paid_dividends(dividends), closes(quotes)).select(
        "id",
        "ticker",
        "paymentDate",
        "amount",
        "price_day",
        "close",
        (F.col("amount") / F.col("close")).alias("dividend_yield"),
    )


def compute_trailing_yields(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the trailing 12-month dividend yield at each close.

    Closes and daily dividend totals are unioned into one timeline per symbol to avoid a range join.
    """
    trailing_window = symbol_day_window().rangeBetween(1 - DAYS_PER_YEAR, 0)
    timeline = union_all([closes(quotes), _sum_daily_dividends(dividends)]).select(
        "symbol",
        "market_day",
        "close",
        F.coalesce(F.sum("payments").over(trailing_window), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("amount").over(trailing_window), F.lit(0.0)).alias(
            "dividends_12m"
        ),
    )
    return timeline.filter("close IS NOT NULL").withColumn(
        "trailing_yield", F.col("dividends_12m") / F.col("close")
    )


def compute_annual_dividends(dividends: DataFrame) -> DataFrame:
    """Aggregate dividends by ticker and year, with year-over-year growth and the count of consecutive paying years."""
    year_window = Window.partitionBy("ticker").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) == F.col("year") - 1
    annual_totals = (
        get_paid_dividends(dividends)
        .groupBy("ticker", F.year("paymentDate").alias("year"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total"))
        .withColumn(
            "year_before", F.when(is_consecutive, F.lag("total").over(year_window))
        )
    )
    streak_start = F.max(F.when(F.col("year_before").isNull(), F.col("year"))).over(
        year_window
    )
    return annual_totals.withColumns(
        {
            "growth_factor": F.col("total") / F.col("year_before"),
            "streak_years": F.col("year") - streak_start + 1,
        }
    ).drop("year_before")


def adjust_prices_for_dividends(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Back-adjust closes for all subsequent dividends so that the series reflects total return."""
    daily_closes = materialize(closes(quotes))
    amount, close = F.col("amount"), F.col("close")
    payment_counts = (
        get_paid_dividends(dividends)
        .groupBy("symbol", "ticker", "paymentDate", "amount")
        .count()
    )
    adjustments = (
        _with_prior_close(payment_counts, daily_closes)
        .filter(amount < close)
        .groupBy("symbol", F.col("price_day").alias("market_day"))
        .agg(F.product(F.pow((close - amount) / close, "count")).alias("multiplier"))
    )
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("market_day"))
    # Skip dividends paid after the latest close, since no price reflects them yet.
    effective_multiplier = F.when(
        F.row_number().over(latest_first_window) > 1, F.col("multiplier")
    )
    return (
        daily_closes.join(adjustments, ["symbol", "market_day"], "left")
        .withColumn("multiplier", F.coalesce(effective_multiplier, F.lit(1.0)))
        .select(
            "symbol",
            "market_day",
            "close",
            F.product("multiplier").over(latest_first_window).alias("factor"),
        )
        .withColumn("adjusted_close", close * F.col("factor"))
    )


def compute_holding_returns(
    dividends: DataFrame, quotes: DataFrame, min_days: int = 90
) -> DataFrame:
    """Compute the annualized IRR of buying at the first close, collecting dividends and selling at the last close."""
    holdings = (
        closes(quotes)
        .groupBy("symbol")
        .agg(
            F.min("market_day").alias("first_day"),
            F.max("market_day").alias("last_day"),
            F.min_by("close", "market_day").alias("bought_at"),
            F.max_by("close", "market_day").alias("sold_at"),
        )
        .filter(F.datediff("last_day", "first_day") >= min_days)
    )

    def build_cash_flow(date_col: str, amount_col: str) -> Column:
        years = F.datediff(date_col, "first_day") / DAYS_PER_YEAR
        return F.struct(
            years.alias("years"),
            (F.log(amount_col) - F.log("bought_at")).alias("log_share"),
        )

    in_holding_period = (F.col("market_day") > F.col("first_day")) & (
        F.col("market_day") <= F.col("last_day")
    )
    # The collected array is bounded: each symbol has at most one dividend cash flow per day.
    cash_flows = (
        holdings.join(_sum_daily_dividends(dividends), "symbol", "left")
        .groupBy(holdings.columns)
        .agg(
            F.coalesce(
                F.sum(F.when(in_holding_period, F.col("payments"))), F.lit(0)
            ).alias("dividends"),
            F.sort_array(
                F.collect_list(
                    F.when(in_holding_period, build_cash_flow("market_day", "amount"))
                )
            ).alias("receipts"),
        )
        .withColumn(
            "receipts",
            F.concat("receipts", F.array(build_cash_flow("last_day", "sold_at"))),
        )
    )
    annual_factor = F.exp(_solve_continuous_irr(F.col("receipts")))
    return cash_flows.select(
        "symbol",
        "first_day",
        "last_day",
        "dividends",
        annual_factor.alias("annual_factor"),
    )


def _solve_continuous_irr(cash_flows: Column) -> Column:
    """Solve for the continuous rate at which discounted cash flows, normalized by the purchase price, sum to one.

    The log of that sum is convex and decreasing in the rate, so Newton's method converges from any point below the
    root. The initial guess is the highest rate at which a single cash flow repays the price, so no term can overflow.
    """

    def newton_step(state: Column, _: Column) -> Column:
        def accumulate(acc: Column, cash_flow: Column) -> Column:
            present_value = F.exp(cash_flow.log_share - state.rate * cash_flow.years)
            return F.array(
                acc[0] + present_value, acc[1] + present_value * cash_flow.years
            )

        def update_rate(sums: Column) -> Column:
            step = F.log(sums[0]) * sums[0] / sums[1]
            return F.struct((state.rate + step).alias("rate"), step.alias("step"))

        return F.when(
            state.step > 1e-14,
            F.aggregate(cash_flows, F.lit([0.0, 0.0]), accumulate, update_rate),
        ).otherwise(state)

    def get_rate_or_raise(state: Column) -> Column:
        error = F.raise_error(
            F.lit(f"A rate of return did not converge in {NEWTON_STEPS} steps")
        )
        return F.when(F.abs(state.step) <= RATE_TOLERANCE, state.rate).otherwise(error)

    initial_rate = F.array_max(
        F.transform(cash_flows, lambda cash_flow: cash_flow.log_share / cash_flow.years)
    )
    iterations = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    return F.aggregate(
        iterations,
        F.struct(initial_rate.alias("rate"), F.lit(1.0).alias("step")),
        newton_step,
        get_rate_or_raise,
    )


def _sum_daily_dividends(dividends: DataFrame) -> DataFrame:
    return (
        get_paid_dividends(dividends)
        .filter("symbol IS NOT NULL")
        .groupBy("symbol", F.col("paymentDate").alias("market_day"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )


def _with_prior_close(paid_dividends: DataFrame, daily_closes: DataFrame) -> DataFrame:
    price_history = daily_closes.select(
        add_suffix(F.col("symbol")).alias("ticker"),
        F.col("market_day").alias("price_day"),
        "close",
    )
    return asof_join(
        paid_dividends, price_history, "ticker", "paymentDate", "price_day"
    )
