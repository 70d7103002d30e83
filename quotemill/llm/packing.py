"""Pack documents into fixed-capacity training sequences using hierarchical best-fit bin packing.

Each task tokenizes its documents and packs them by best-fit decreasing (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Nearly full bins are final. Underfilled bins become the items of further best-fit rounds,
which merge bins from progressively more tasks. Those rounds shuffle only one small row per bin, not the token ids, and
no task holds more than a fixed number of tokens or bins.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from quotemill.llm.frames import broadcast_if_small, store, text_or_empty
from quotemill.llm.tokenization import (
    ENCODED_BYTES,
    TOKEN_DTYPE,
    DocumentEncoder,
    broadcast_encoder,
)
from quotemill.runtime import materialize_as_table

TASK_BIN_BITS = 33
# Run another merge round only if the previous one eliminated at least this fraction of its input bins.
MIN_MERGE_SAVING = 0.01


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 4096,
    min_fill_ratio: float = 0.998,
    pool_tokens: int = 8_000_000,
    merge_bins: int = 50_000,
) -> DataFrame:
    """Pack documents, returning one row per chunk: ``doc_id, piece, start, length, token_ids, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text is just ``end_id``. Only
    documents longer than ``capacity`` are split, into full chunks and a remainder. ``start`` is a chunk's position in
    its document and ``offset`` its position in its sequence, without gaps. ``token_ids`` holds little-endian unsigned
    32-bit integers.

    Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output. Chunks of equal length are placed in input order. A bin is final once it reaches
    ``min_fill_ratio``. Each task packs ``pool_tokens`` tokens at a time, or about ``merge_bins`` bins in a merge round.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _split_documents(batch, get_encoder(), capacity)
            for batch in split_batches(batches, budget=ENCODED_BYTES)
        )
        return _pack_pools(
            _batch_into_pools(chunks, pool_tokens),
            capacity,
            TaskContext.get().partitionId() << TASK_BIN_BITS,
        )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long,"
        " token_ids binary, sequence_id long, offset long, load long"
    )
    chunks = store(
        docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
            pack_partition, schema
        ),
        "pieces",
    )
    min_load = math.ceil(capacity * min_fill_ratio)
    underfilled = chunks.filter(F.col("load") < min_load)
    moves = _merge_underfilled_bins(
        underfilled.filter("offset = 0").select("sequence_id", "load"),
        capacity,
        min_load,
        merge_bins,
    )
    return (
        chunks.filter(F.col("load") >= min_load)
        .unionByName(_apply_bin_moves(underfilled, broadcast_if_small(moves)))
        .drop("load")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids``, plus ``doc_ids`` and ``lengths`` marking document boundaries."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def pack_best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing: put each item, largest first, into the fullest bin that has room.

    Returns each item's bin id (the index of the bin's first item), its offset in that bin, and the bin's final load.
    """
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        index = bisect_left(open_bins, (size, -1))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(sizes.dtype)[bin_ids]


def _split_documents(
    docs: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(docs["text"])
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(sizes[doc_indices] - chunk_indices * capacity, capacity)
    columns = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * capacity,
        "length": lengths,
        "token_ids": to_binary_array(
            token_ids, sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        ),
    }
    return pa.record_batch(columns)


def _batch_into_pools(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    """Combine batches into tables that use about as much memory as ``pool_tokens`` token ids.

    Sizing by bytes keeps the per-row overhead of very short chunks from inflating a pool.
    """
    pool, pool_bytes = [], 0
    for batch in batches:
        pool.append(batch)
        pool_bytes += batch.nbytes
        if pool_bytes >= pool_tokens * TOKEN_DTYPE.itemsize:
            yield pa.Table.from_batches(pool)
            pool, pool_bytes = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _pack_pools(
    pools: Iterable[pa.Table], capacity: int, first_id: int
) -> Iterator[pa.RecordBatch]:
    for pool in pools:
        bin_ids, offsets, loads = pack_best_fit(pool["length"].to_numpy(), capacity)
        for name, values in {
            "sequence_id": first_id + bin_ids,
            "offset": offsets,
            "load": loads,
        }.items():
            pool = pool.append_column(name, pa.array(values))
        yield from pool.to_batches()
        first_id += len(pool)


def _merge_underfilled_bins(
    bins: DataFrame, capacity: int, min_load: int, merge_bins: int
) -> DataFrame:
    """Merge underfilled bins, returning the target ``sequence_id`` and ``offset`` of each ``bin`` that moved."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        ids = group["sequence_id"].to_numpy()
        target_indices, offsets, loads = pack_best_fit(
            group["load"].to_numpy(), capacity
        )
        return pa.table(
            {
                "bin": ids,
                "sequence_id": ids[target_indices],
                "offset": offsets,
                "load": loads,
            }
        )

    moves, num_bins = None, bins.count()
    for level in count():
        num_groups = max(math.ceil(num_bins / merge_bins), 1)
        grouped_bins = bins.withColumn(
            "group", F.pmod(F.xxhash64(F.lit(level), "sequence_id"), F.lit(num_groups))
        )
        assignments = materialize_as_table(
            grouped_bins.groupBy("group").applyInArrow(
                merge_group, "bin long, sequence_id long, offset long, load long"
            )
        )
        new_moves = assignments.filter("offset > 0").drop("load")
        moves = (
            new_moves
            if moves is None
            else materialize_as_table(
                _apply_bin_moves(moves, new_moves).unionByName(new_moves)
            )
        )
        if num_groups == 1 or new_moves.count() < MIN_MERGE_SAVING * num_bins:
            return moves
        bins = assignments.filter(
            (F.col("offset") == 0) & (F.col("load") < min_load)
        ).select("sequence_id", "load")
        num_bins = bins.count()


def _apply_bin_moves(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``sequence_id`` and ``offset`` for rows whose bin was merged into another."""
    targets = moves.select(
        F.col("bin").alias("sequence_id"),
        F.struct("sequence_id", "offset").alias("target"),
    )
    updates = {
        "sequence_id": F.coalesce("target.sequence_id", "sequence_id"),
        "offset": F.col("offset") + F.zeroifnull("target.offset"),
    }
    return (
        df.join(targets, "sequence_id", "left").withColumns(updates).select(df.columns)
    )
