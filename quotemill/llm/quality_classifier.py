"""Score document quality with positive-unlabelled learning, for when only good examples are labelled.

Spark extracts features from a bounded sample of trusted and unlabelled documents, and the model is fitted on the
driver. Scoring is a single pass over all texts, without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import to_list_array
from quotemill.llm.frames import make_text_udf, text_or_empty
from quotemill.llm.pu_learning import estimate_prior, minimise_risk, sigmoid
from quotemill.llm.text_features import NUM_FEATURES, extract_text_features

PASS_SCORE = 0.7
# Lower bound on the standard deviation used for scaling, so low-variance features are not over-amplified.
MIN_SPREAD = 0.2


class QualityModel(NamedTuple):
    """A linear model over :func:`extract_text_features`. ``prior`` is the estimated fraction of good documents."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias
            )
        )


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, sample_size: int = 10_000
) -> QualityModel:
    """Train a model on ``docs``, using those with a ``doc_id`` in ``trusted_ids`` as positive examples.

    Up to ``sample_size`` documents each are sampled from the trusted set and the full corpus by hashing their ids.
    Null ids are excluded and duplicate rows count once. With no trusted documents there is nothing to learn from,
    so the model scores every text as 1.
    """
    sampled_ids = _sample_rows(trusted_ids, sample_size, True).unionByName(
        _sample_rows(docs, sample_size, False)
    )
    features_udf = make_text_udf(_extract_feature_lists, "array<float>")
    # Safe to broadcast: at most 2 * sample_size rows.
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    features_df = sampled_docs.withColumn("features", features_udf(F.col("text")))
    examples = (
        features_df.groupBy("lot", "trusted")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("lot")
    )

    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    is_trusted = examples["trusted"].to_numpy()
    return fit_quality_model(features[is_trusted], features[~is_trusted])


def fit_quality_model(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model on feature matrices from :func:`extract_text_features`."""
    if not len(positives):
        return QualityModel(np.zeros(NUM_FEATURES), np.inf, 1.0)
    mean = positives.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), MIN_SPREAD)
    positives, unlabelled = (
        np.insert((rows - mean) / scale, 0, 1, axis=1)
        for rows in (positives, unlabelled)
    )
    prior = estimate_prior(positives, unlabelled)
    bias, *coefficients = minimise_risk(positives, unlabelled, prior)
    weights = np.array(coefficients, np.float64) / scale
    return QualityModel(weights, float(bias - mean @ weights), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, pass_score: float = PASS_SCORE
) -> DataFrame:
    """Add a quality ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= pass_score`` and 0 otherwise.

    The score depends only on the row's full ``text``, so duplicate rows score the same. Null text is treated as empty,
    and empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    scored = docs.withColumn(
        "score", make_text_udf(model.scores, "double")(text_or_empty())
    )
    return scored.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, pass_score: float = PASS_SCORE
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, without adding columns."""
    return docs.filter(
        make_text_udf(model.scores, "double")(text_or_empty()) >= pass_score
    )


def _sample_rows(df: DataFrame, size: int, trusted: bool) -> DataFrame:
    ids = df.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
    hashed_ids = ids.withColumns(
        {"lot": F.xxhash64(F.lit(trusted), "doc_id"), "trusted": F.lit(trusted)}
    )
    # Pre-filter on the hash so that tasks do not each send a full-size sample to the final merge task.
    fraction = min(
        2 * size / max(df.agg(F.approx_count_distinct("doc_id")).first()[0], 1), 1.0
    )
    return (
        hashed_ids.filter(F.col("lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("lot")
        .limit(size)
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
    )
