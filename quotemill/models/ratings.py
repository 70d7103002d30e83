"""Prediction of analyst buy ratings from stock fundamentals."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.models.validation import is_held_out
from quotemill.runtime import materialize

BUY_RATINGS = ("strong_buy", "buy")
OTHER_RATINGS = ("hold", "underperform", "sell")
CATEGORICAL_COLUMNS = ("country", "sector", "industry")
NUMERIC_COLUMNS = ("employes", "dy", "pegRatio", "ebitda", "debt", "earningsGrowth")

NUM_HASHED_FEATURES = 1 << 12
PRIOR_STRENGTH = 4.0
CLIP_IQRS = 3.0


def predict_buy_probabilities(indicators: DataFrame) -> DataFrame:
    """Score every stock with a logistic regression trained on the rated stocks outside the holdout set.

    Categorical features are hashed, so the model size is fixed regardless of their cardinality.
    """
    rating = F.col("recomendation")
    numeric_features = _build_numeric_features()
    stocks = indicators.select(
        F.col("symbol").alias("ticker"),
        F.when(rating.isin(*BUY_RATINGS), 1)
        .when(rating.isin(*OTHER_RATINGS), 0)
        .alias("label"),
        is_held_out(F.col("symbol")).alias("held_out"),
        *CATEGORICAL_COLUMNS,
        *[value.alias(name) for name, value in numeric_features.items()],
    )
    is_training_row = F.col("label").isNotNull() & ~F.col("held_out")
    # Rounding keeps cardinality low, and exact percentiles, unlike a sketch, do not depend on partitioning.
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in numeric_features
    ]
    train_stats = (
        stocks.filter(is_training_row)
        .agg(
            F.count("*").alias("rated"),
            F.count_if(F.col("label") == 1).alias("buys"),
            *quartiles,
        )
        .first()
    )
    if train_stats.buys in (0, train_stats.rated):
        return _format_predictions(
            stocks, F.lit((train_stats.buys + 1) / (train_stats.rated + 2))
        )

    inputs = {
        name: _robust_scale(F.col(name), train_stats[name]) for name in numeric_features
    }
    inputs |= {
        f"{name}_missing": F.col(name).isNull().cast("double")
        for name in numeric_features
    }
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_COLUMNS, *inputs],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    encoded = materialize(
        hasher.transform(stocks.withColumns(inputs)).select(
            "ticker", "label", "held_out", "features"
        )
    )
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / train_stats.rated, standardization=False
    )
    model = regression.fit(encoded.filter(is_training_row))
    return _format_predictions(
        model.transform(encoded), vector_to_array("probability")[1]
    )


def _build_numeric_features() -> dict[str, Column]:
    """Build numeric features, applying ``asinh`` because values span many orders of magnitude and can be negative."""
    return {name: F.asinh(name) for name in NUMERIC_COLUMNS} | {
        "leverage": F.asinh(F.try_divide("debt", "ebitda"))
    }


def _robust_scale(value: Column, quartiles: list[float] | None) -> Column:
    """Centre on the median and scale by the interquartile range, clipping so that outliers cannot dominate the fit."""
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    scaled = (F.coalesce(value, F.lit(median)) - median) / (q3 - q1 or 1.0)
    return F.greatest(F.least(scaled, F.lit(CLIP_IQRS)), F.lit(-CLIP_IQRS))


def _format_predictions(stocks: DataFrame, probability: Column) -> DataFrame:
    """Select the output columns, rounding to six decimals to mask nondeterministic gradient summation order."""
    return stocks.select(
        "ticker", "label", "held_out", F.round(probability, 6).alias("buy_probability")
    )
