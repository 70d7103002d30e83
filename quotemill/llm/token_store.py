"""Parquet storage for a tokenized corpus, laid out for column pruning and page skipping.

``tokens/`` holds one row per document in ascending ``doc_id`` order, one file per shard. Token ids are a
dictionary-encoded list column, which bit-packs them to the width of the vocabulary in use; the ascending id and offset
columns are delta-encoded. Row group and page sizes are configurable, and the page index lets filters on ids or offsets
skip to individual pages. ``shards/`` is a manifest with one row per shard. It is written last, so a store without it
is incomplete.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotemill.llm.batches import to_list_array, sizes_to_offsets, split_batches
from quotemill.llm.frames import text_or_empty
from quotemill.llm.tokenization import ENCODED_BYTES, TOKEN_DTYPE, broadcast_encoder


class TokenStore:
    """A token store rooted at ``folder``. A document's ``start`` is its offset in the global token stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tokens = f"{folder}/tokens"
        self._shards = f"{folder}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        shards: int | None = None,
        row_group_bytes: int = 32 << 20,
        page_bytes: int = 256 << 10,
        page_rows: int = 256,
    ) -> "TokenStore":
        """Tokenize each row and write its token ids followed by ``end_id``. Never overwrites an existing store.

        Null or empty text is stored as just ``end_id``, and texts are never truncated. Null ``doc_id`` values sort
        first; rows that share a ``doc_id`` are all stored, ordered by text hash. Other columns are ignored, and empty
        input yields an empty store. If ``shards`` is omitted, Spark chooses the number of range partitions, and each
        becomes a shard.
        """
        get_encoder = broadcast_encoder(self._spark, tokenizer_file, end_id)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
            tokens_written = 0
            for batch in split_batches(batches, budget=ENCODED_BYTES):
                ids, offsets = get_encoder().encode(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard, len(batch)),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "token_ids": to_list_array(ids.view("<i4"), offsets),
                }
                tokens_written += len(ids)
                yield pa.record_batch(columns)

        sort_keys = ["doc_id", "tie"]
        texts = docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            F.xxhash64(text_or_empty()).alias("tie"),
        )
        partitioned = (
            texts.repartitionByRange(shards, *sort_keys)
            if shards
            else texts.repartitionByRange(*sort_keys)
        )
        schema = (
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
            " shard int, shard_offset long, n_tokens long, token_ids array<int>"
        )
        parquet_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": True,
            "parquet.dictionary.page.size": 2 << 20,
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": page_bytes,
            "parquet.page.row.count.limit": page_rows,
            # Document sizes vary widely, so the writer must check its buffered page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }
        encoded = (
            partitioned.sortWithinPartitions(*sort_keys)
            .drop("tie")
            .mapInArrow(encode_shard, schema)
        )
        encoded.write.options(**parquet_options).parquet(
            self._tokens, compression="zstd"
        )
        self._list_shards()
        return self

    def shards(self) -> DataFrame:
        """Return one row per shard: ``shard, shard_start, shard_tokens, shard_documents``."""
        return self._spark.read.parquet(self._shards)

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, token_ids``. Filters on ``doc_id`` skip row groups and pages."""
        return _locate_documents(self._spark.read.parquet(self._tokens), self.shards())

    def metadata(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` without reading the token ids."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the slice of each document that overlaps ``[start, stop)`` in the global token stream."""
        shard_start = F.col("shard_start")
        shard_tokens = F.col("shard_tokens")
        shards = self.shards().filter(
            (shard_start < stop) & (shard_start + shard_tokens > start)
        )
        tokens = self._spark.read.parquet(self._tokens)
        overlaps = (
            (F.col("start") < stop)
            & (F.col("start") + F.col("n_tokens") > start)
            & F.lit(start < stop)
        )
        position = F.struct("shard", "shard_offset")
        low, high = (
            _with_global_offsets(tokens, shards)
            .filter(overlaps)
            .agg(F.min(position), F.max(position))
            .first()
        )
        if low is None:
            return self.documents().filter(F.lit(False))
        # Use literal bounds: unlike a join condition, they can be pushed down to the page index.
        shard = F.col("shard")
        offset = F.col("shard_offset")
        lower_filter = (shard > low.shard) | (shard == low.shard) & (
            offset >= low.shard_offset
        )
        upper_filter = (shard < high.shard) | (shard == high.shard) & (
            offset <= high.shard_offset
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        matching_docs = _locate_documents(
            tokens.filter(lower_filter & upper_filter), shards
        )
        return matching_docs.withColumns(
            {
                "start": slice_start,
                "n_tokens": slice_end - slice_start,
                "token_ids": ids,
            }
        )

    def _list_shards(self) -> None:
        totals = F.sum("n_tokens").alias("shard_tokens"), F.count("*").alias(
            "shard_documents"
        )
        sizes = self._spark.read.parquet(self._tokens).groupBy("shard").agg(*totals)
        start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        sizes.select(
            "shard", start.alias("shard_start"), "shard_tokens", "shard_documents"
        ).write.parquet(self._shards)


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_lists = batch["token_ids"]
            ids = token_lists.flatten().to_numpy().view(TOKEN_DTYPE)
            offsets = sizes_to_offsets(
                pc.list_value_length(token_lists).to_numpy()
            ).tolist()
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                pa.int64(),
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    documents = documents.drop("ids_crc32")
    fields = [*documents.drop("token_ids").schema, StructField("ids_crc32", LongType())]
    return documents.mapInArrow(compute_checksums, StructType(fields))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: one small row per shard, i.e. per write partition.
    shard_starts = F.broadcast(shards.select("shard", "shard_start"))
    return tokens.join(shard_starts, "shard").withColumn(
        "start", F.col("shard_start") + F.col("shard_offset")
    )


def _locate_documents(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return _with_global_offsets(tokens, shards).select(
        "doc_id", "start", "n_tokens", "token_ids"
    )
