"""Machine learning and graph queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    clusters,
    factors,
    issuers,
    neighbours,
    ratings,
    sector_guess,
    volume,
)
from quotemill.sources.inputs import read_input, read_inputs


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group share classes and renamed or merged tickers by issuer."""
    return issuers.group_by_issuer(
        *read_inputs(spark, data_dir, "stock", "stock_quotes", "stock_indicators")
    )


def similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five nearest neighbours by daily return similarity."""
    return neighbours.find_nearest_stocks(read_input(spark, data_dir, "stock_quotes"))


def predict_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's probability of an analyst buy rating from its fundamentals."""
    return ratings.predict_buy_probabilities(
        read_input(spark, data_dir, "stock_indicators")
    )


def predict_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's sector from its daily returns."""
    return sector_guess.classify_sectors(
        *read_inputs(spark, data_dir, "stock_indicators", "stock_quotes")
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's trading volume one quoted day ahead."""
    return volume.compute_volume_forecasts(read_input(spark, data_dir, "stock_quotes"))


def cluster_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by return and risk."""
    return clusters.cluster_by_risk_return(read_input(spark, data_dir, "stock_quotes"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variation in daily returns."""
    return factors.compute_factor_loadings(read_input(spark, data_dir, "stock_quotes"))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all priced quotes by how anomalous their price, volume and range are for their stock."""
    return anomalies.compute_anomaly_scores(read_input(spark, data_dir, "stock_quotes"))
