"""Near-duplicate clustering with DartMinHash signatures and LSH banding, verified against the full texts.

Documents whose signatures match in a band share a *bucket*. The clusters are the same as those from an all-pairs
comparison within each bucket, but the full set of pairs is never materialized and no bucket has to fit in one task:

1. Documents with identical shingles collapse into one node.
2. Each member of a bucket is compared with one *pivot*, which links most near duplicates in linear time.
3. If a bucket still spans several clusters, its members are assigned to a candidate group (``arena``) keyed by its
   largest cluster. Members of the other, *minority* clusters are compared with the whole group in bounded-size tiles.
4. Many minority documents in one group usually just share a passage. Those with too many unique shingles to match any
   other document are pruned first. Only a large group just below the threshold takes quadratic time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
    split_batches,
)
from quotemill.llm.darts import (
    WeightedSets,
    compute_band_keys,
    compute_dart_signatures,
    build_shingle_sets,
    weighted_jaccard,
)
from quotemill.llm.frames import broadcast_if_small, store, text_or_empty
from quotemill.operators.components import connected_components
from quotemill.runtime import materialize_as_table

ROUNDING_SLACK = 1e-9
# Per-document overhead added to the shingle count, so that blocks of very short documents also stay small.
DOCUMENT_COST = 200


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingle sets (see
    :func:`~quotemill.llm.darts.build_shingle_sets`) is at least ``threshold``. Banding misses a pair of similarity
    ``s`` with probability ``(1 - s ** band_rows) ** bands``: three in a million at the default threshold, and less
    above it. A tile compares two blocks of about ``block_shingles`` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    saturation: float = 0.5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    block_shingles: int = 100_000

    def shingles(self, texts: pa.Array) -> WeightedSets:
        return build_shingle_sets(texts, self.shingle_words, self.saturation)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, class_id, class_size, kept`` for each input row.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its smallest id, nulls last, and
    exactly one row with that id is ``kept``, even among identical rows. Texts are compared in full, whatever their
    length. Texts shorter than a shingle match only texts with the same words, so null, empty and blank texts form one
    cluster. Other columns are ignored, and empty input produces empty output.
    """
    return _build_clusters(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with their original columns."""
    duplicates = _build_clusters(docs, similarity).filter("class_size > 1")
    keep_flags = duplicates.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("stays"), F.min("kept").alias("alone")
    )
    drop_keys = materialize_as_table(keep_flags.filter("NOT alone"))
    rows = docs.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    deduplicated = _join_rows(rows, broadcast_if_small(drop_keys), "left_anti")
    keep_one_keys = drop_keys.filter("stays")
    if not keep_one_keys.isEmpty():
        deduplicated = deduplicated.union(
            _join_rows(rows, keep_one_keys, "left_semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return deduplicated.select("row.*")


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = docs.select("doc_id", _text_hash(), text_or_empty().alias("text"))
    sketches = _compute_sketches(rows, similarity)
    duplicates = _find_fingerprint_duplicates(sketches)
    unique_sketches = sketches.join(broadcast_if_small(duplicates), "node", "left_anti")
    members = _get_bucket_members(unique_sketches)
    texts = _get_candidate_texts(members, sketches, rows)

    clusters = materialize_as_table(
        connected_components(_find_pivot_edges(members, texts, similarity))
    )
    candidates = _prune_low_overlap_candidates(
        _get_unresolved_candidates(members, clusters, texts), texts, similarity
    )
    merged_clusters = connected_components(_tile_links(candidates, texts, similarity))

    labelled = sketches.select(
        "doc_id", "text_hash", "node", F.col("node").alias("component")
    )
    for labels in (duplicates, clusters, merged_clusters):
        labelled = _relabel_components(labelled, labels)
    return _mark_representatives(materialize_as_table(labelled))


def _text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _join_rows(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.withColumnsRenamed({"doc_id": "key_id", "text_hash": "key_hash"})
    return df.join(keys, F.expr("doc_id <=> key_id AND text_hash = key_hash"), how)


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component mapping in ``labels``, leaving unmatched values unchanged."""
    mapping = labels.select(
        F.col("node").alias("component"), F.col("component").alias("label")
    )
    return (
        df.join(mapping, "component", "left")
        .withColumn("component", F.nvl("label", "component"))
        .drop("label")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``node`` id, 128-bit shingle ``fingerprint`` and LSH band keys (``buckets``)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.shingles(batch["text"])
            signatures = compute_dart_signatures(
                sets, similarity.bands * similarity.band_rows, similarity.seed
            )
            keys = compute_band_keys(signatures, similarity.bands)
            fingerprints = [
                xxhash.xxh3_128_digest(b"".join(sets.members(index)))
                for index in range(len(batch))
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "cost": np.diff(sets.offsets) + DOCUMENT_COST,
                "buckets": to_list_array(
                    keys.ravel(), np.arange(len(batch) + 1) * similarity.bands
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
        " text_hash long, fingerprint binary, cost long, buckets array<long>"
    )
    return materialize_as_table(
        docs.mapInArrow(sketch_partition, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _with_pivot(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a non-unique ``key``, adding the group's ``size`` and its smallest node as ``pivot``."""
    groups = df.groupBy(key).agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return df.join(materialize_as_table(groups.filter("size > 1")), key)


def _find_fingerprint_duplicates(sketches: DataFrame) -> DataFrame:
    duplicates = _with_pivot(sketches.select("node", "fingerprint"), "fingerprint")
    return materialize_as_table(
        duplicates.filter("node <> pivot").select(
            "node", F.col("pivot").alias("component")
        )
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    return materialize_as_table(
        _with_pivot(
            sketches.select("node", F.explode("buckets").alias("bucket")), "bucket"
        )
    )


def _get_candidate_texts(
    members: DataFrame, sketches: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return ``node, cost, text`` for each document that shares a bucket with another."""
    keys = sketches.select("doc_id", "text_hash", "node", "cost")
    candidate_keys = materialize_as_table(
        keys.join(members.select("node").distinct(), "node")
    )
    candidate_texts = _join_rows(
        docs, broadcast_if_small(candidate_keys), "inner"
    ).select("node", "cost", "text")
    return store(candidate_texts.distinct(), "candidates")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(split_batches(batches, "text_a"), "text_b"):
            encoded_texts = pa.concat_arrays(
                [batch["text_a"], batch["text_b"]]
            ).dictionary_encode()
            sets = similarity.shingles(encoded_texts.dictionary)
            pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T.tolist()
            scores = np.array(
                [weighted_jaccard(sets.members(a), sets.members(b)) for a, b in pairs]
            )
            yield batch.select(["a", "b"]).filter(
                scores >= similarity.threshold - ROUNDING_SLACK
            )

    pairs = (
        members.filter("node <> pivot")
        .select("node", "pivot")
        .distinct()
        .toDF("a", "b")
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"text_{side}"), side
        )
    return pairs.mapInArrow(verify_pairs, "a long, b long")


def _get_unresolved_candidates(
    members: DataFrame, clusters: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``arena, node, component, cost`` for buckets that span clusters not yet fully compared."""
    large_buckets = members.filter("size > 2").select(
        "bucket", "node", F.col("node").alias("component")
    )
    labelled = materialize_as_table(_relabel_components(large_buckets, clusters))
    counts = labelled.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("arena")
    unresolved = materialize_as_table(
        counts.groupBy("bucket").agg(largest, F.count("*").alias("n")).filter("n > 1")
    )
    candidates = (
        labelled.join(unresolved, "bucket")
        .select("arena", "node", "component")
        .distinct()
    )
    return materialize_as_table(candidates.join(texts.select("node", "cost"), "node"))


def _count_blocks(entrants: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_blocks_where(condition: str) -> Column:
        return F.ceil(
            F.sum(F.when(F.expr(condition), F.col("cost")).otherwise(0))
            / similarity.block_shingles
        )

    counts = count_blocks_where("component <> arena").alias(
        "stray_blocks"
    ), count_blocks_where("component = arena").alias("own_blocks")
    return materialize_as_table(
        entrants.groupBy("arena").agg(*counts).filter("stray_blocks > 0")
    )


def _prune_low_overlap_candidates(
    entrants: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents from oversized candidate groups if their shared shingle weight cannot reach the threshold."""

    def compute_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.shingles(batch["text"])
            sizes = np.diff(sets.offsets)
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            shares = sets.weights / np.repeat(sets.totals(), sizes)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "shingle": sets.elements.view(np.int64),
                    "share": shares,
                }
            )

    oversized = _count_blocks(entrants, similarity).filter("stray_blocks > 4")
    if oversized.isEmpty():
        return entrants
    oversized_rows = entrants.join(oversized, "arena", "left_semi")
    shingles = texts.join(oversized_rows, "node", "left_semi").mapInArrow(
        compute_shingle_weights, "node long, shingle long, share double"
    )
    aggregations = (
        F.count("*").alias("owners"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    unique_shingles = (
        shingles.groupBy("shingle").agg(*aggregations).filter("owners = 1")
    )
    low_overlap = unique_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    low_overlap = low_overlap.filter(
        F.col("share") > 1 - similarity.threshold + 2 * ROUNDING_SLACK
    )
    small_group_rows = entrants.join(oversized, "arena", "left_anti")
    return materialize_as_table(
        small_group_rows.unionByName(
            oversized_rows.join(low_overlap, "node", "left_anti")
        )
    )


def _tile_links(
    entrants: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters. Minority blocks are numbered first and compared with every block in their group."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    is_minority = F.col("component") != F.col("arena")
    minority_blocks = F.col("stray_blocks")
    main_blocks = F.col("own_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_minority, F.pmod(node_hash, minority_blocks)).otherwise(
        minority_blocks + F.pmod(node_hash, main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_minority, minority_blocks + main_blocks).otherwise(minority_blocks)
        - 1,
    )
    candidates = entrants.join(_count_blocks(entrants, similarity), "arena").join(
        texts.select("node", "text"), "node"
    )
    replicated = candidates.select(
        "arena",
        "component",
        "text",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )
    return tiles.groupBy("arena", "first", "second").applyInArrow(
        find_edges, "a long, b long"
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the tile's first block with its second, returning only edges that merge two clusters."""
    sets = similarity.shingles(tile["text"].combine_chunks())
    sets = sets._replace(elements=np.unique(sets.elements, return_inverse=True)[1])
    totals = sets.totals()
    blocks = tile["block"].to_numpy()
    right_docs = np.flatnonzero(blocks == tile["second"][0].as_py())
    sizes = np.diff(sets.offsets)[right_docs]
    indices = concat_ranges(sets.offsets[right_docs], sizes)
    offsets = sizes_to_offsets(sizes)
    right_elements = sets.elements[indices]
    right_weights = sets.weights[indices]

    labels = tile["component"].to_numpy().copy()
    edges = []
    left_weights = np.zeros(len(sets.elements))
    for left_doc in np.flatnonzero(blocks == tile["first"][0].as_py()):
        if (labels[right_docs] == labels[left_doc]).all():
            continue
        elements, weights = sets.members(left_doc)
        left_weights[elements] = weights
        overlap = sum_segments(
            np.minimum(left_weights[right_elements], right_weights), offsets, np.float64
        )
        left_weights[elements] = 0
        is_match = (
            overlap / (totals[left_doc] + totals[right_docs] - overlap)
            >= similarity.threshold - ROUNDING_SLACK
        )
        matched_labels = np.setdiff1d(labels[right_docs[is_match]], labels[left_doc])
        edges += [{"a": labels[left_doc], "b": label} for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[left_doc]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _mark_representatives(labelled: DataFrame) -> DataFrame:
    rank = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "node")
    sizes = labelled.groupBy("component").agg(
        F.min(rank).alias("best"), F.count("*").alias("size")
    )
    return labelled.join(
        materialize_as_table(sizes.filter("size > 1")), "component", "left"
    ).select(
        "doc_id",
        "text_hash",
        F.coalesce("best.doc_id", "doc_id").alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (F.coalesce("best.node", "node") == F.col("node")).alias("kept"),
    )
