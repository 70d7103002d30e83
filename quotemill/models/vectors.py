"""Sparse and dense vector representations of daily stock returns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.market.series import closes, returns

MIN_RETURNS = 60


def build_return_vectors(
    quotes: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build date-ordered ``days`` (since the Unix epoch) and ``returns`` arrays for each symbol with enough returns."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(
                F.unix_date("market_day").alias("days"),
                F.col("daily_return").alias("returns"),
            )
        )
    )
    by_symbol = returns(closes(quotes)).groupBy("symbol").agg(entries.alias("entries"))
    return by_symbol.filter(F.size("entries") >= min_returns).select(
        "symbol", "entries.days", "entries.returns"
    )


def to_dense_matrix(
    vectors: pa.RecordBatch | pa.Table, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Build a zero-filled matrix with a row per vector and a column per ``calendar`` day (default: observed days)."""
    days = pc.list_flatten(vectors["days"]).to_numpy()
    calendar = np.unique(days) if calendar is None else calendar
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["days"]).to_numpy()
    )
    matrix = np.zeros((len(vectors), len(calendar)))
    matrix[row_indices, np.searchsorted(calendar, days)] = pc.list_flatten(
        vectors["returns"]
    ).to_numpy()
    return matrix
