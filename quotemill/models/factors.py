"""Common factors of daily returns: the leading right singular vectors of the stocks-by-days matrix.

Factors are computed by subspace iteration. Executors multiply their partitions by the current basis and emit only
matrices of shape (days, basis width), regardless of the number of stocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.vectors import to_dense_matrix, build_return_vectors
from quotemill.runtime import create_local_dataframe, materialize

BASIS_WIDTH = 48
# Convergence threshold for the eigenvector residual norm, relative to the sum of the leading eigenvalues.
TOLERANCE = 5e-4


def compute_factor_loadings(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Compute the ``loading`` of the top ``k`` factors on each market day, strongest factor first."""
    return compute_top_singular_vectors(build_return_vectors(quotes), k)


def compute_top_singular_vectors(
    vectors: DataFrame, k: int, basis_width: int = BASIS_WIDTH
) -> DataFrame:
    """Compute the ``k`` orthonormal directions over days that maximise the vectors' sum of squared projections."""
    vectors = materialize(vectors.select("days", "returns"))
    calendar = np.array(
        vectors.select(F.explode("days").alias("day"))
        .agg(F.sort_array(F.collect_set("day")))
        .first()[0]
    )
    components = (
        _run_subspace_iteration(vectors, calendar, k, basis_width)
        if len(calendar)
        else []
    )
    loadings = [
        (factor, int(day), float(loading))
        for factor, component in enumerate(components, 1)
        for day, loading in zip(
            calendar,
            component * np.sign(component[np.abs(component).argmax()]),
            strict=True,
        )
    ]
    loadings_df = create_local_dataframe(
        vectors.sparkSession, loadings, "factor int, day int, loading double"
    )
    return loadings_df.select(
        "factor", F.date_from_unix_date("day").alias("market_day"), "loading"
    )


def _run_subspace_iteration(
    vectors: DataFrame, calendar: np.ndarray, k: int, basis_width: int
) -> np.ndarray:
    product = np.random.default_rng(0).standard_normal(
        (len(calendar), min(max(basis_width, k), len(calendar)))
    )
    while True:
        basis = np.linalg.qr(product).Q
        product = _apply_second_moments(vectors, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        residuals = (product @ eigenvectors - basis @ eigenvectors * eigenvalues)[
            :, -k:
        ]
        if np.linalg.norm(residuals) <= TOLERANCE * eigenvalues[-k:].sum():
            return (basis @ eigenvectors).T[::-1][:k]


def _apply_second_moments(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where ``X`` stacks all vectors. Partial products are summed by day in a shuffle."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            matrix = to_dense_matrix(batch, calendar)
            product += matrix.T @ (matrix @ basis)
        yield pa.record_batch({"day": calendar.astype(np.int64), "part": list(product)})

    partial_products = vectors.mapInArrow(
        compute_partial_product, "day bigint, part array<double>"
    )
    sums_by_day = dict(
        partial_products.groupBy("day")
        .agg(Summarizer.sum(array_to_vector("part")))
        .collect()
    )
    return np.array([sums_by_day[day].toArray() for day in calendar])
