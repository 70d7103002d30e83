"""Approximate nearest-neighbour search over stock returns, avoiding an all-pairs comparison.

The search is a blocked form of nearest-neighbour descent (Dong, Charikar and Li, WWW 2011). Each iteration sorts stocks
by a locality-sensitive hash (LSH) and splits them into equal-sized blocks. A block's members are compared, in separate
tasks, with nearby blocks and with all neighbours found so far for any member. Blocks are assigned by row number, so a
dense cluster of similar stocks cannot skew their size.

The exact neighbours of a small sample of probe stocks are used to estimate the similarity gap. Until the gap is within
tolerance, each iteration doubles the number of blocks searched, which guarantees termination for any distribution.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.models.vectors import to_dense_matrix, build_return_vectors
from quotemill.operators.ordered import with_global_row_number
from quotemill.runtime import create_local_dataframe, materialize_as_table

BLOCK_SIZE = 128
MAX_PROBES = 256
# Maximum gap in mean similarity between exact and approximate neighbours, at three standard errors.
MAX_SIMILARITY_GAP = 0.02
SIGNATURE_BITS = 40

_PAIR_SCHEMA = "symbol string, neighbour string, similarity double"


def find_nearest_stocks(quotes: DataFrame, k: int = 5) -> DataFrame:
    """Find each stock's ``k`` nearest neighbours by cosine similarity of daily returns, most similar first."""
    return find_nearest_vectors(build_return_vectors(quotes), k)


def find_nearest_vectors(
    vectors: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours as ``symbol, place, neighbour, similarity``.

    Mean similarity is estimated to be within ``MAX_SIMILARITY_GAP`` of the optimum. Reported similarities are exact.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(f"Blocks of {block_size} are too small for {k} neighbours")
    vectors = materialize_as_table(vectors)
    num_vectors = max(vectors.count(), 1)
    num_blocks = math.ceil(num_vectors / block_size)
    ground_truth = materialize_as_table(
        _select_top_neighbours(_compute_probe_pairs(vectors, k), k)
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    neighbours = create_local_dataframe(vectors.sparkSession, [], _PAIR_SCHEMA)
    for iteration in itertools.count():
        ordered = with_global_row_number(
            vectors.select(_lsh_signature(iteration).alias("signature"), "symbol"),
            ["signature", "symbol"],
        )
        members = ordered.selectExpr(
            "symbol", f"(position - 1) * {num_blocks} DIV {num_vectors} AS block"
        )
        assignments = _assign_tiles(
            members, neighbours, num_blocks, reach=min(4 << iteration, num_blocks)
        )
        pairs = (
            assignments.join(vectors, "symbol")
            .groupBy("block", "tile")
            .applyInArrow(search, _PAIR_SCHEMA)
        )
        neighbours = materialize_as_table(
            _select_top_neighbours(pairs.unionByName(neighbours.drop("place")), k)
        )
        if _estimate_similarity_gap(neighbours, ground_truth) <= MAX_SIMILARITY_GAP:
            return neighbours


def _assign_tiles(
    members: DataFrame, neighbours: DataFrame, num_blocks: int, reach: int
) -> DataFrame:
    """Assign each tile its block's members plus candidates: up to four nearby blocks or the members' neighbours."""
    num_tiles = math.ceil(reach / 4)
    tile_members = members.selectExpr(
        "symbol",
        "block",
        f"explode(sequence(-1, {num_tiles - 1})) AS tile",
        "true AS member",
    )
    neighbour_candidates = members.join(neighbours, "symbol").selectExpr(
        "neighbour", "block", "-1", "false"
    )
    block_offsets = members.selectExpr(
        "symbol", "block", f"explode(sequence(0, {reach - 1})) AS step"
    )
    nearby_candidates = block_offsets.selectExpr(
        "symbol",
        f"pmod(block + step - {reach // 2}, {num_blocks})",
        "int(step DIV 4)",
        "false",
    )
    return (
        tile_members.union(neighbour_candidates)
        .union(nearby_candidates)
        .groupBy("symbol", "block", "tile")
        .agg(F.max("member").alias("member"))
    )


def _select_top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbour")
    )
    deduplicated = (
        pairs.repartition("symbol")
        .groupBy("symbol", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return deduplicated.select(
        "symbol", rank.alias("place"), "neighbour", "similarity"
    ).filter(F.col("place") <= k)


def _compute_probe_pairs(vectors: DataFrame, k: int) -> DataFrame:
    """Find the exact top ``k`` neighbours within every batch for up to ``MAX_PROBES`` sampled stocks."""
    probes = (
        vectors.orderBy(F.xxhash64("symbol"))
        .limit(MAX_PROBES)
        .withColumn("member", F.lit(True))
        .toArrow()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            non_probes = pa.table(
                batch.filter(pc.invert(pc.is_in(batch["symbol"], probes["symbol"])))
            )
            yield from _search_tile(
                pa.concat_tables([probes, non_probes.cast(probes.schema)]), k
            ).to_batches()

    return vectors.withColumn("member", F.lit(False)).mapInArrow(search, _PAIR_SCHEMA)


def _estimate_similarity_gap(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return an upper confidence bound on the mean similarity gap between exact and approximate neighbours."""
    # Small enough to broadcast: at most ``MAX_PROBES * k`` rows.
    exact = F.broadcast(
        ground_truth.selectExpr("symbol", "place", "similarity AS best")
    )
    gaps = (
        neighbours.join(exact, ["symbol", "place"])
        .groupBy("symbol")
        .agg(F.expr("avg(best - similarity) AS gap"))
    )
    return gaps.selectExpr(
        "zeroifnull(avg(gap) + 3 * sqrt(try_divide(var_pop(gap), count(*))))"
    ).first()[0]


def _lsh_signature(seed: int) -> Column:
    """Compute a random-hyperplane LSH signature, with one sign bit per hyperplane (Charikar, STOC 2002)."""

    @F.arrow_udf("bigint")
    def hash_vectors(days: pa.Array, returns: pa.Array) -> pa.Array:
        calendar = np.unique(days.flatten().to_numpy())
        hyperplanes = np.array(
            [
                np.random.default_rng([seed, abs(day)]).standard_normal(SIGNATURE_BITS)
                for day in calendar
            ]
        )
        sign_bits = (
            to_dense_matrix(
                pa.record_batch({"days": days, "returns": returns}), calendar
            )
            @ hyperplanes
            > 0
        )
        return pa.array(sign_bits @ (1 << np.arange(SIGNATURE_BITS)))

    return hash_vectors("days", "returns")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each member's ``k`` nearest neighbours within a tile, breaking ties by ascending symbol."""
    tile = tile.sort_by("symbol")
    matrix = to_dense_matrix(tile)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors = matrix / np.where(norms > 0, norms, 1)
    member_indices = np.flatnonzero(tile["member"].to_numpy())
    # Round so that identical vectors tie exactly, regardless of floating-point summation order.
    similarity = np.round(unit_vectors[member_indices] @ unit_vectors.T, 12)
    row_indices = np.arange(len(member_indices))
    similarity[row_indices, member_indices] = -np.inf

    num_neighbours = min(k, len(tile) - 1)
    neighbours = np.empty((num_neighbours, len(member_indices)), np.int64)
    scores = np.empty((num_neighbours, len(member_indices)))
    for rank in range(num_neighbours):
        neighbours[rank] = similarity.argmax(axis=1)
        scores[rank] = similarity[row_indices, neighbours[rank]]
        similarity[row_indices, neighbours[rank]] = -np.inf
    return pa.table(
        {
            "symbol": tile["symbol"].take(np.tile(member_indices, num_neighbours)),
            "neighbour": tile["symbol"].take(neighbours.ravel()),
            "similarity": scores.ravel(),
        }
    )
