"""Per-stock trading volume forecasts, one quoted day ahead."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import median_of
from quotemill.functions.values import is_positive
from quotemill.market.series import symbol_day_window, closes
from quotemill.runtime import materialize

FIRST_FORECAST_DAY = date(2024, 1, 1)
MIN_HISTORY = 5
NUM_FEATURES = 7
# L2 penalty. It does not scale with the row count, so small training sets give weights near zero.
RIDGE_PENALTY = 10.0
MAX_LOG_VOLUME = 700.0


def compute_volume_forecasts(
    quotes: DataFrame, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each observed volume from ``start_date`` onward, using one ridge regression trained on earlier days.

    Features and labels are log volumes relative to the stock's recent median, so one model fits stocks of any size.
    Medians are robust to partial days: the last poll may come hours before the close and understate the day's volume.
    """
    examples = materialize(_build_examples(quotes))
    train_df = examples.filter(F.col("market_day") < start_date)
    forecast_df = examples.filter(F.col("market_day") >= start_date)

    correction = sum(
        weight * F.col("signals")[i]
        for i, weight in enumerate(_fit_ridge_weights(train_df))
    )
    # Using the median residual as the intercept minimises absolute error. Rounding keeps cardinality low.
    correction += train_df.agg(
        F.zeroifnull(F.median(F.round(F.col("label") - correction, 2)))
    ).first()[0]

    # Round to nine decimals to mask nondeterministic summation order in the regression aggregates.
    log_forecast = F.round(F.col("level") + correction, 9)
    clipped = F.greatest(
        F.least(log_forecast, F.lit(MAX_LOG_VOLUME)), F.lit(-MAX_LOG_VOLUME)
    )
    return forecast_df.select(
        "symbol",
        "market_day",
        "volume",
        "previous_volume",
        F.exp(clipped).alias("predicted_volume"),
    )


def _fit_ridge_weights(examples: DataFrame) -> list[float]:
    """Fit the feature weights by solving the ridge normal equations, built in a single aggregation."""
    terms = ["1", *(f"signals[{i}]" for i in range(NUM_FEATURES))]
    sum_exprs = [
        f"zeroifnull(sum({left} * {right}))"
        for left in terms
        for right in (*terms, "label")
    ]
    products = np.reshape(examples.selectExpr(sum_exprs).first(), (len(terms), -1))
    return np.linalg.solve(
        products[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)), products[:, -1]
    )[1:].tolist()


def _build_examples(quotes: DataFrame) -> DataFrame:
    """Build a labelled example for each observation with enough history. ``signals`` uses only earlier days."""
    daily_volumes = closes(quotes, "regularMarketVolume").withColumnRenamed(
        "regularMarketVolume", "volume"
    )
    recent, level = F.col("recent"), F.col("level")

    def most_recent(n: int) -> Column:
        return F.slice(recent, 1, n)

    features = [
        recent[0],
        recent[1],
        F.array_max(most_recent(2)),
        F.array_max(most_recent(3)),
        median_of(most_recent(5)),
        median_of(recent),
        F.col("long_run"),
    ]
    return (
        daily_volumes.filter(is_positive(F.col("volume")))
        .withColumn("log_volume", F.log("volume"))
        .withColumns(
            {
                "previous_volume": F.lag("volume").over(symbol_day_window()),
                "recent": F.reverse(
                    F.collect_list("log_volume").over(
                        symbol_day_window().rowsBetween(-30, -1)
                    )
                ),
                "long_run": F.avg("log_volume").over(
                    symbol_day_window().rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter(F.size(recent) >= MIN_HISTORY)
        .withColumn("level", median_of(most_recent(10)))
        .select(
            "symbol",
            "market_day",
            "volume",
            "previous_volume",
            level,
            F.transform(F.array(*features), lambda feature: feature - level).alias(
                "signals"
            ),
            (F.col("log_volume") - level).alias("label"),
        )
    )
