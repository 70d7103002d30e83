"""Anomaly scoring of quotes against per-stock baselines."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import read_time
from quotemill.functions.values import positive_or_null, is_positive
from quotemill.operators.ordered import with_global_row_number
from quotemill.runtime import materialize

SIGNALS = ("price", "volume", "range")
QUARTILES = [0.25, 0.5, 0.75]

PRIOR_QUOTES = 10
MIN_SPREAD = 1e-4
INTERQUARTILE_RANGE_OF_NORMAL = 1.349
MAX_INLIER_DEVIATION = 4.0
SLOT_SECONDS = 300
SLOTS_PER_DAY = 288


def compute_anomaly_scores(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote with a positive price, its ``score`` and its ``review_rank``, most anomalous first.

    Each stock's baseline is the median and interquartile range of its price changes, volumes and day ranges; both
    statistics are robust to outliers. The score is the Mahalanobis norm of a quote's three deviations, so a rare
    combination, such as heavy volume in a narrow range, scores higher than the individual deviations would suggest.
    ``signal`` names the largest deviation.
    """
    deviations = _compute_deviations(materialize(_extract_log_signals(quotes)))
    imputed = {name: F.coalesce(f"{name}_deviation", F.lit(0.0)) for name in SIGNALS}
    whitened = [
        sum(
            float(weight) * value
            for weight, value in zip(row, imputed.values(), strict=True)
        )
        for row in _fit_whitening_matrix(deviations, list(imputed.values()))
    ]
    magnitudes = [
        F.struct(F.abs(value).alias("size"), F.lit(name).alias("signal"))
        for name, value in imputed.items()
    ]
    score = F.round(F.sqrt(sum(component**2 for component in whitened)), 6)
    scored = deviations.withColumns(
        {"score": score, "signal": F.greatest(*magnitudes)["signal"]}
    )
    return with_global_row_number(scored, [F.desc("score"), "id"], "review_rank")


def _compute_deviations(log_signals: DataFrame) -> DataFrame:
    """Compute each signal's robust z-score against its stock's baseline, adjusted for time of day.

    Volume and range accumulate over the session, so quotes near the open would otherwise all look anomalous.
    """
    slot = F.pmod(
        F.floor(F.unix_seconds("quote_time") / SLOT_SECONDS), F.lit(SLOTS_PER_DAY)
    )
    offsets = {name: F.col(name) - F.col(f"{name}_middle") for name in SIGNALS}
    centred = materialize(
        log_signals.join(_compute_baselines(log_signals), "symbol").withColumns(
            {**offsets, "slot": slot}
        )
    )

    def shrunk_median(name: str) -> Column:
        weight = F.count(name) / (F.count(name) + PRIOR_QUOTES)
        return (weight * F.percentile_approx(name, 0.5)).alias(f"{name}_usual")

    # Small enough to broadcast: one row per time-of-day slot.
    slot_baselines = F.broadcast(
        centred.groupBy("slot").agg(*map(shrunk_median, SIGNALS))
    )
    return centred.join(slot_baselines, "slot", "left").selectExpr(
        "id",
        "symbol",
        "quote_time",
        "regularMarketPrice",
        *[
            f"({name} - zeroifnull({name}_usual)) / {name}_spread AS {name}_deviation"
            for name in SIGNALS
        ],
    )


def _extract_log_signals(quotes: DataFrame) -> DataFrame:
    """Extract log-scale price, volume and range signals, null where an input is missing or not positive."""

    def safe_log(column: str) -> Column:
        return F.log(positive_or_null(F.col(column)))

    return (
        quotes.filter(is_positive(F.col("regularMarketPrice")))
        .select(
            "id",
            "symbol",
            read_time(F.col("regularMarketTime")).alias("quote_time"),
            "regularMarketPrice",
            (
                safe_log("regularMarketPrice") - safe_log("regularMarketPreviousClose")
            ).alias("price"),
            safe_log("regularMarketVolume").alias("volume"),
            (safe_log("regularMarketDayHigh") - safe_log("regularMarketDayLow")).alias(
                "range"
            ),
        )
        .distinct()
    )


def _compute_baselines(log_signals: DataFrame) -> DataFrame:
    """Compute each stock's median and spread per signal. Small-sample spreads shrink toward the cross-stock median."""

    def signal_aggregates(name: str) -> list[Column]:
        quartiles = F.percentile_approx(name, QUARTILES)
        spread = (quartiles[2] - quartiles[0]) / INTERQUARTILE_RANGE_OF_NORMAL
        return [
            F.count(name).alias(f"{name}_count"),
            quartiles[1].alias(f"{name}_middle"),
            spread.alias(f"{name}_spread"),
        ]

    stock_stats = materialize(
        log_signals.groupBy("symbol").agg(
            *[expr for name in SIGNALS for expr in signal_aggregates(name)]
        )
    )
    median_spreads = stock_stats.agg(
        *[
            F.percentile_approx(positive_or_null(F.col(f"{name}_spread")), 0.5).alias(
                name
            )
            for name in SIGNALS
        ]
    ).first()

    def shrunk_spread(name: str) -> Column:
        count = F.col(f"{name}_count")
        spread = (
            count * F.col(f"{name}_spread")
            + PRIOR_QUOTES * (median_spreads[name] or 0.0)
        ) / (count + PRIOR_QUOTES)
        return F.greatest(spread, F.lit(MIN_SPREAD))

    return stock_stats.withColumns(
        {f"{name}_spread": shrunk_spread(name) for name in SIGNALS}
    )


def _fit_whitening_matrix(deviations: DataFrame, columns: list[Column]) -> np.ndarray:
    """Fit a whitening matrix that decorrelates the deviations of inlier quotes."""
    inliers = deviations.filter(
        F.greatest(*map(F.abs, columns)) <= MAX_INLIER_DEVIATION
    )
    products = inliers.agg(
        *[F.avg(left * right) for left in columns for right in columns]
    ).first()
    moments = np.array([product or 0.0 for product in products]).reshape(
        len(columns), len(columns)
    )
    return np.linalg.inv(np.linalg.cholesky(0.9 * moments + 0.1 * np.eye(len(columns))))
