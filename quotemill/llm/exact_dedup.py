"""Exact deduplication by most-significant-digit (MSD) radix partitioning. Equality is decided on bytes, not hashes.

Documents are bucketed by the leading bytes of their text. An oversized bucket is split again across the cluster by the
following bytes, and so on; bucket sizes come from partial aggregates keyed on those bytes only. Each bucket that is
small enough goes to one task, which continues partitioning in memory until each group has a single row or no bytes
left. An oversized bucket with no bytes left is terminal: it is one duplicate group, resolved by an aggregation without
collecting its rows in one task. Most texts are therefore shuffled exactly once.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quotemill.llm.batches import find_group_offsets, rebatch_by_group
from quotemill.llm.frames import (
    WHITE_SPACE,
    broadcast_if_small,
    columns_except,
    store,
    text_or_empty,
)
from quotemill.runtime import materialize_as_table, union_all

IGNORED_BYTES = b" \t\n\x0b\x0c\r"
FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8
BUCKET_BYTES = 32 << 20
BROADCAST_BYTES = 32 << 20
VERDICT = ("keep_id", "group_size", "kept")

# Bucket key: the number of bytes already consumed, the parent bucket at that depth and the current radix digit.
_BUCKET = ["depth", "parent", "digit"]


def normalize_for_dedup(text: Column) -> Column:
    """Remove ASCII whitespace from ``text`` to produce the deduplication key."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), f"[{WHITE_SPACE}]", "")


def mark_exact_duplicates(docs: DataFrame, max_bucket_rows: int = 512) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts of any length are duplicates if they match after :func:`normalize_for_dedup`; null, empty and blank texts form
    one group. The row with the most code points is kept, with ties broken by smallest id, nulls last. Exactly one row
    per group is ``kept``, even among identical rows. Empty input produces empty output.
    Other columns are preserved unless an added column has the same name.

    A bucket is compared in memory only if it has at most ``max_bucket_rows`` texts and :data:`BUCKET_BYTES` bytes.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.lit(0).cast("long").alias("parent")
    )
    small_buckets, resolved_buckets = [], []
    depth, width = 0, FIRST_DIGIT_BYTES
    while True:
        rows = rows.select(
            "row",
            F.lit(depth).cast("long").alias("depth"),
            "parent",
            _get_radix_digit(depth, width),
        )
        oversized, num_splittable, num_terminal = _find_oversized_buckets(
            rows, width, max_bucket_rows
        )
        small_buckets.append(rows.join(oversized, _BUCKET, "left_anti"))
        if num_splittable or num_terminal:
            oversized_rows = rows.join(oversized, _BUCKET).select(
                "row", F.col("bucket").alias("parent"), "ended"
            )
            rows = store(
                oversized_rows.withColumn("serial", F.monotonically_increasing_id()),
                "crowded",
            )
        if num_terminal:
            resolved_buckets.append(_resolve_terminal_buckets(rows.filter("ended")))
        if not num_splittable:
            break
        rows = rows.filter("NOT ended")
        depth = depth + width
        width = width * DIGIT_GROWTH

    marked = union_all(
        [_mark_duplicates_in_partitions(union_all(small_buckets)), *resolved_buckets]
    )
    return marked.select(
        *[f"row.{name}" for name in columns_except(docs, VERDICT)], *VERDICT
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with their original columns."""
    extra_columns = columns_except(docs, ("doc_id", "text"))
    aliases = {name: f"_{index}" for index, name in enumerate(extra_columns)}
    renamed = docs.select(
        "doc_id", "text", *[F.col(name).alias(alias) for name, alias in aliases.items()]
    )
    deduplicated = mark_exact_duplicates(renamed).filter("kept")
    return deduplicated.select(
        *[aliases.get(name, name) for name in columns_except(docs, ())]
    ).toDF(*docs.columns)


def radix_groups(keys: dict[int, bytes], depth: int) -> Iterator[list[int]]:
    """Yield groups of indices whose ``keys`` are equal. All keys must share their first ``depth`` bytes."""
    pending = [(list(keys), depth, FIRST_DIGIT_BYTES)]
    while pending:
        indices, start, width = pending.pop()
        buckets = defaultdict(list)
        for index in indices:
            buckets[keys[index][start : start + width]].append(index)
        for digit, bucket in buckets.items():
            if len(bucket) == 1 or len(digit) < width:
                yield bucket
            else:
                pending.append((bucket, start + width, width * DIGIT_GROWTH))


def _get_radix_digit(depth: int, width: int) -> Column:
    """Return ``width`` bytes of the normalized text at offset ``depth``, normalizing only the prefix needed."""
    prefix_pattern = rf"\A(?:[{WHITE_SPACE}]*+[^{WHITE_SPACE}]){{0,{depth + width}}}+"
    prefix = F.regexp_extract(text_or_empty("row.text"), prefix_pattern, 0)
    return F.substring(
        normalize_for_dedup(prefix).cast("binary"), depth + 1, width
    ).alias("digit")


def _find_oversized_buckets(
    df: DataFrame, width: int, max_bucket_rows: int
) -> tuple[DataFrame, int, int]:
    """Return the oversized buckets, each with a unique id, and the counts of splittable and terminal ones."""
    sizes = df.groupBy(*_BUCKET).agg(
        F.count("*").alias("texts"), F.sum(F.octet_length("row.text")).alias("bytes")
    )
    sizes = sizes.filter(
        f"texts > {max_bucket_rows} OR texts > 1 AND bytes > {BUCKET_BYTES}"
    )
    is_terminal = (F.length("digit") < width).alias("ended")
    oversized = materialize_as_table(
        sizes.select(
            *_BUCKET, F.monotonically_increasing_id().alias("bucket"), is_terminal
        )
    )
    total, num_terminal = oversized.agg(F.count("*"), F.count_if("ended")).first()
    can_broadcast = total * 2 * width <= BROADCAST_BYTES
    return (
        F.broadcast(oversized) if can_broadcast else oversized,
        total - num_terminal,
        num_terminal,
    )


def _resolve_terminal_buckets(df: DataFrame) -> DataFrame:
    doc_id = F.col("row.doc_id")
    rank = F.struct(
        -F.length(text_or_empty("row.text")),
        doc_id.isNull(),
        doc_id.alias("doc_id"),
        "serial",
    )
    groups = materialize_as_table(
        df.groupBy("parent").agg(F.min(rank).alias("best"), F.count("*").alias("size"))
    )
    return df.join(broadcast_if_small(groups), "parent").select(
        "row",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("serial") == F.col("best.serial")).alias("kept"),
    )


def _mark_duplicates_in_partitions(df: DataFrame) -> DataFrame:
    row_field = df.schema["row"]
    types = row_field.dataType["doc_id"].dataType, LongType(), BooleanType()
    schema = StructType([row_field, *map(StructField, VERDICT, types)])
    return (
        df.repartition(*_BUCKET)
        .sortWithinPartitions(*reversed(_BUCKET))
        .mapInArrow(_mark_duplicates_in_buckets, schema)
    )


def _mark_duplicates_in_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _BUCKET):
        rows = batch["row"]
        ids = rows.field("doc_id")
        texts = rows.field("text").cast(pa.large_string()).fill_null("")
        sort_keys = pa.table({"chars": pc.utf8_length(texts), "id": ids})
        ranks = np.argsort(
            pc.sort_indices(
                sort_keys, [("chars", "descending"), ("id", "ascending")]
            ).to_numpy()
        )
        keep_indices = np.arange(len(batch))
        sizes = np.ones(len(batch), np.int64)
        for start, end in pairwise(find_group_offsets(batch, _BUCKET).tolist()):
            if end - start > 1:
                encoded = enumerate(
                    texts[start:end].cast(pa.large_binary()).to_pylist(), start
                )
                keys = {
                    index: text.translate(None, IGNORED_BYTES)
                    for index, text in encoded
                }
                for group in radix_groups(
                    keys,
                    batch["depth"][start].as_py() + len(batch["digit"][start].as_py()),
                ):
                    keep_indices[group], sizes[group] = min(
                        group, key=ranks.__getitem__
                    ), len(group)
        yield pa.record_batch(
            [
                rows,
                ids.take(keep_indices),
                sizes,
                keep_indices == np.arange(len(batch)),
            ],
            ["row", *VERDICT],
        )
