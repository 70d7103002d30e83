from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.market.sql import SERIES_CTES
from quotemill.models import queries
from quotemill.models.anomalies import compute_anomaly_scores
from quotemill.models.factors import BASIS_WIDTH, compute_top_singular_vectors
from quotemill.models.neighbours import find_nearest_vectors
from quotemill.models.ratings import predict_buy_probabilities
from quotemill.models.sector_guess import classify_sectors
from quotemill.models.validation import is_held_out
from quotemill.models.vectors import build_return_vectors
from quotemill.models.volume import compute_volume_forecasts
from quotemill.runtime import create_local_dataframe
from quotemill.sources.inputs import read_input, read_inputs
from tests.comparison import assert_rows_equal, to_sorted_rows, run_sql
from tests.rows import make_daily_quotes, make_dataframe, quote, stored


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    returns_sql = f"WITH {SERIES_CTES} SELECT symbol, market_day, gain FROM move QUALIFY count(*) OVER (PARTITION BY symbol) >= 60"
    return (
        run_sql(data_dir, returns_sql)
        .to_pandas()
        .pivot(index="symbol", columns="market_day", values="gain")
        .fillna(0)
    )


def compute_exact_neighbours(data_dir: str) -> tuple[pd.DataFrame, list[tuple]]:
    matrix = build_return_matrix(data_dir)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0).fillna(0)
    similarities = unit_vectors @ unit_vectors.T
    neighbours = [
        (symbol, rank, neighbour, float(similarity))
        for symbol in similarities
        for rank, (neighbour, similarity) in enumerate(
            similarities[symbol].drop(symbol).nlargest(5).items(), 1
        )
    ]
    return similarities, neighbours


def test_neighbours_are_exact_when_one_pass_covers_all_blocks(spark, data_dir):
    assert_rows_equal(
        queries.similar_stocks(spark, data_dir), compute_exact_neighbours(data_dir)[1]
    )


def test_approximate_neighbours_are_close_to_exact_across_many_blocks(spark, sample):
    similarities, exact = compute_exact_neighbours(sample)
    approximate = to_sorted_rows(
        find_nearest_vectors(
            build_return_vectors(read_input(spark, sample, "stock_quotes")),
            5,
            block_size=16,
        )
    )
    assert [row[:2] for row in approximate] == [row[:2] for row in sorted(exact)]
    assert len(
        {
            (symbol, neighbour)
            for symbol, _, neighbour, _ in approximate
            if symbol != neighbour
        }
    ) == len(exact)
    assert all(
        abs(similarity - similarities[symbol][neighbour]) < 1e-9
        for symbol, _, neighbour, similarity in approximate
    )
    assert (
        np.mean([row[3] for row in approximate])
        > np.mean([row[3] for row in exact]) - 0.02
    )


def test_neighbour_approximation_error_stays_small_across_hundreds_of_blocks(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(60, 40))[rng.integers(60, size=3200)] + rng.normal(
        size=(3200, 40)
    )
    rows = [
        (f"S{i}", list(range(40)), vector.tolist()) for i, vector in enumerate(matrix)
    ]
    vectors = create_local_dataframe(
        spark, rows, "symbol string, days array<int>, returns array<double>"
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_mean_similarity = np.sort(unit_vectors @ unit_vectors.T)[:, -6:-1].mean()
    stats = (
        find_nearest_vectors(vectors, 5, block_size=16)
        .agg(F.count("*"), F.avg("similarity"))
        .first()
    )
    assert stats[0] == 5 * len(rows)
    assert stats[1] > exact_mean_similarity - 0.02


@pytest.mark.parametrize("width", [BASIS_WIDTH, 24])
def test_factors_are_orthonormal_and_match_top_singular_values(spark, data_dir, width):
    matrix = build_return_matrix(data_dir)
    factors = compute_top_singular_vectors(
        build_return_vectors(read_input(spark, data_dir, "stock_quotes")), 3, width
    ).toPandas()
    loadings = factors.pivot(index="market_day", columns="factor", values="loading")
    assert list(loadings.index) == list(matrix.columns)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        ((matrix @ loadings) ** 2).sum(), np.linalg.svdvals(matrix)[:3] ** 2, rtol=1e-4
    )


def test_clusters_converge_with_low_inertia(spark, data_dir):
    stocks = queries.cluster_stocks(spark, data_dir)
    features_sql = f"""
        WITH {SERIES_CTES}
        SELECT symbol, avg(gain), stddev_samp(gain) FROM move GROUP BY symbol HAVING count(*) >= 30"""
    assert_rows_equal(
        stocks.drop("cluster"), to_sorted_rows(run_sql(data_dir, features_sql))
    )
    points = stocks.toPandas().set_index("cluster")[["mean_return", "volatility"]]
    points /= points.std()
    squared_distances = pd.DataFrame(
        {
            cluster: ((points - members.mean()) ** 2).sum(axis=1)
            for cluster, members in points.groupby("cluster")
        }
    )
    assert set(points.index) == set(range(5))
    assert (squared_distances.idxmin(axis=1) == points.index).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_rating_model_generalizes_without_label_leakage(spark, sample):
    indicators = read_input(spark, sample, "stock_indicators")
    scores = predict_buy_probabilities(indicators).toPandas().sort_values("ticker")
    positives, negatives = (
        scores[scores.held_out & (scores.label == label)].buy_probability.to_numpy()
        for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= 0.75
    assert len(scores) == indicators.count()
    assert scores.buy_probability.between(0, 1).all()

    masked_rating = F.when(is_held_out(F.col("symbol")), "sell").otherwise(
        F.col("recomendation")
    )
    masked_scores = (
        predict_buy_probabilities(indicators.withColumn("recomendation", masked_rating))
        .toPandas()
        .sort_values("ticker")
    )
    assert list(masked_scores.buy_probability) == list(scores.buy_probability)


@pytest.mark.parametrize("ratings", [[None], ["buy", "buy"], ["buy", "sell", None]])
def test_rating_model_scores_stocks_without_features_or_training_data(spark, ratings):
    indicators = make_dataframe(
        spark,
        "stock_indicators",
        [stored(f"A{n}.SA", recomendation=rating) for n, rating in enumerate(ratings)],
    )
    assert predict_buy_probabilities(indicators).where(
        "buy_probability BETWEEN 0.1 AND 0.9"
    ).count() == len(ratings)


def test_sector_classifier_generalizes_without_label_leakage(spark, sample):
    indicators, quotes = read_inputs(spark, sample, "stock_indicators", "stock_quotes")
    predictions = classify_sectors(indicators, quotes).toPandas().sort_values("symbol")
    assert list(predictions.symbol) == list(build_return_matrix(sample).index)
    holdout = predictions[predictions.held_out].dropna(subset="sector")
    assert (holdout.sector == holdout.predicted_sector).mean() >= 0.7

    masked_predictions = (
        classify_sectors(indicators.where(~is_held_out(F.col("symbol"))), quotes)
        .toPandas()
        .sort_values("symbol")
    )
    assert list(masked_predictions.predicted_sector) == list(
        predictions.predicted_sector
    )


def test_sector_classifier_falls_back_to_majority_class_or_null(spark):
    quotes = make_dataframe(
        spark,
        "stock_quotes",
        make_daily_quotes("AAAA3", [10.0, 11.0] * 31)
        + make_daily_quotes("DDDD3", [5.0] * 62, date(2020, 1, 1)),
    )
    for sectors, expected_sector in [
        ({"AAAA3.SA": "Finance", "DDDD3.SA": "Mining"}, "Finance"),
        ({"DDDD3.SA": "Mining"}, None),
    ]:
        indicators = make_dataframe(
            spark,
            "stock_indicators",
            [stored(ticker, sector=sector) for ticker, sector in sectors.items()],
        )
        assert_rows_equal(
            classify_sectors(indicators, quotes).select("predicted_sector"),
            [(expected_sector,)] * 2,
        )


def test_volume_forecasts_outperform_naive_baseline(spark, sample):
    forecasts = queries.forecast_volume(spark, sample)
    observations_sql = f"""
        WITH {SERIES_CTES}
        SELECT symbol, market_day, volume, lag(volume) OVER own FROM closing WHERE volume > 0
        WINDOW own AS (PARTITION BY symbol ORDER BY market_day)
        QUALIFY row_number() OVER own > 5 AND market_day >= '2024-01-01'"""
    assert_rows_equal(
        forecasts.drop("predicted_volume"),
        to_sorted_rows(run_sql(sample, observations_sql)),
    )
    log_volumes = np.log(
        forecasts.select("volume", "previous_volume", "predicted_volume").toPandas()
    )
    assert (log_volumes.predicted_volume - log_volumes.volume).abs().mean() <= 0.9 * (
        log_volumes.previous_volume - log_volumes.volume
    ).abs().mean()


def test_volume_forecast_has_no_lookahead_bias(spark):
    def get_first_forecast(holdout_volume: float) -> float:
        rows = make_daily_quotes("A", [10.0] * 400)
        volumes = [
            (
                1000.0 + 37 * (day % 11)
                if row["regularMarketTime"] < "2024"
                else holdout_volume
            )
            for day, row in enumerate(rows)
        ]
        quotes = [
            row | {"regularMarketVolume": volume}
            for row, volume in zip(rows, volumes, strict=True)
        ]
        return (
            compute_volume_forecasts(make_dataframe(spark, "stock_quotes", quotes))
            .orderBy("market_day")
            .first()
            .predicted_volume
        )

    assert get_first_forecast(1.0) == get_first_forecast(1e300)


@pytest.mark.parametrize(
    "first_day, is_learned", [(date(2023, 10, 20), True), (date(2024, 1, 1), False)]
)
def test_volume_forecasts_handle_small_or_empty_training_set(
    spark, first_day, is_learned
):
    rows = make_daily_quotes("A", [10.0] * 90, first_day)
    quotes = [
        row | {"regularMarketVolume": 1000.0 * 9 ** (day % 2)}
        for day, row in enumerate(rows)
    ]
    forecasts = compute_volume_forecasts(make_dataframe(spark, "stock_quotes", quotes))
    max_log_error = forecasts.selectExpr(
        "max(abs(log(predicted_volume / volume)))"
    ).first()[0]
    assert max_log_error < 0.3 if is_learned else max_log_error < 2.2


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    rng = np.random.default_rng(3)

    def make_random_quote(symbol: str, base_volume: float, **overrides) -> dict:
        fields = {
            "regularMarketPrice": 10 * float(rng.lognormal(0, 0.02)),
            "regularMarketPreviousClose": 10.0,
            "regularMarketVolume": base_volume * float(rng.lognormal(0, 0.3)),
            "regularMarketDayLow": 9.8,
            "regularMarketDayHigh": float(rng.uniform(10, 10.4)),
        }
        return quote(symbol, None) | fields | overrides

    anomalies = {
        "price": make_random_quote("BIG", 1e7, regularMarketPrice=100.0),
        "volume": make_random_quote("SMALL", 1e7),
        "range": make_random_quote("BIG", 1e7, regularMarketDayHigh=5.0),
    }
    rows = [
        make_random_quote(symbol, base_volume)
        for symbol, base_volume in [("BIG", 1e7), ("SMALL", 1e3)] * 100
    ] + [
        *anomalies.values(),
        quote("BARE", None),
    ]
    ranked = (
        compute_anomaly_scores(make_dataframe(spark, "stock_quotes", rows * 2))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert {row.signal: row.id for row in ranked[:3]} == {
        signal: row["id"] for signal, row in anomalies.items()
    }
