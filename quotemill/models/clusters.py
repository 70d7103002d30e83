"""K-means clustering of stocks by return and risk."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.market.series import closes, returns
from quotemill.runtime import materialize

FEATURE_COLUMNS = ("mean_return", "volatility")


def cluster_by_risk_return(
    quotes: DataFrame, num_clusters: int = 5, min_returns: int = 30
) -> DataFrame:
    """Return each symbol's mean return, volatility and k-means ``cluster``, fitted on unit-variance features."""
    stock_stats = materialize(
        returns(closes(quotes))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    stddevs = stock_stats.agg(*map(F.stddev_pop, FEATURE_COLUMNS)).first()
    if not any(stddevs):
        return stock_stats.withColumn("cluster", F.lit(0))
    scaled = F.array(
        *[
            F.col(name) / (stddev or 1.0)
            for name, stddev in zip(FEATURE_COLUMNS, stddevs, strict=True)
        ]
    )
    features = stock_stats.withColumn("features", array_to_vector(scaled))
    model = KMeans(
        k=num_clusters, predictionCol="cluster", seed=0, maxIter=300, tol=1e-3
    ).fit(features)
    return model.transform(features).drop("features")
