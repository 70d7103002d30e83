import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import near_dedup
from quotemill.llm.batches import mix64, sizes_to_offsets
from quotemill.llm.darts import WeightedSets, compute_dart_signatures, weighted_jaccard
from quotemill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)


def reference_shingles(text: str | None) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle: 1.5 * count / (count + 0.5) for shingle, count in counts.items()}
    )


def reference_similarity(left: Counter, right: Counter) -> float:
    smaller, larger = sorted([left, right], key=len)
    intersection = (smaller & larger).total()
    return intersection and intersection / (left.total() + right.total() - intersection)


def reference_dedup_results(rows: list[tuple]) -> list[tuple]:
    """Compute the expected cluster assignments by brute-force pairwise comparison."""
    shingles, labels = [reference_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for left, right in combinations(range(len(rows)), 2):
        if (
            labels[left] != labels[right]
            and reference_similarity(shingles[left], shingles[right]) >= 0.8
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    results = []
    for label in set(labels):
        members = [
            doc_id
            for (doc_id, _), doc_label in zip(rows, labels, strict=True)
            if doc_label == label
        ]
        members.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        results += [
            (doc_id, members[0], len(members), rank == 0)
            for rank, doc_id in enumerate(members)
        ]
    return results


def make_weighted_sets(*weights: list[float]) -> WeightedSets:
    elements = [
        np.sort(mix64(np.arange(1, 3001, dtype=np.uint64)))[: len(row)]
        for row in weights
    ]
    return WeightedSets(
        np.concatenate(elements),
        np.concatenate(weights),
        sizes_to_offsets(list(map(len, weights))),
    )


@pytest.mark.parametrize(
    "left, right, similarity",
    [
        ([1.0], [1.0], 1),
        ([1.0], [4.0], 0.25),
        ([0.3, 0.2], [0.1, 0.5], 0.375),
        ([1.0] * 3000, [1.5] * 2000, 0.5),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right, similarity):
    sets = make_weighted_sets(left, right)
    assert weighted_jaccard(sets.members(0), sets.members(1)) == pytest.approx(
        similarity
    )
    match_rate = np.mean(
        [np.equal(*compute_dart_signatures(sets, 256, seed)) for seed in range(16)]
    )
    assert match_rate == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    def compute_signatures(texts: list) -> np.ndarray:
        return compute_dart_signatures(
            SimilarityConfig().shingles(pa.array(texts, pa.string())), 160
        )

    assert (
        compute_signatures(EDGE_CASE_TEXTS)
        == np.concatenate([compute_signatures([text]) for text in EDGE_CASE_TEXTS])
    ).all()


def test_clusters_match_brute_force_reference(split_spark):
    rng = random.Random(3)
    base = generate_prose(1, 150)
    threshold_words = generate_prose(2, 104).split()
    borderline = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 4)), f"v{index}")
        for index in range(120)
    ]
    chain = [
        replace_words(generate_prose(3, 300), range(0, 24 * step, 6))
        for step in range(12)
    ]
    threshold_texts = [
        " ".join(words)
        for words in (threshold_words, threshold_words[:84], threshold_words[21:])
    ]
    long_variant = replace_words(EDGE_CASE_TEXTS[-1], range(0, 30_000, 100)).upper()
    repetitive_texts = ["la " * 200 + generate_prose(seed, 20) for seed in (4, 5)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *borderline,
                *chain,
                *threshold_texts,
                long_variant,
                *repetitive_texts,
            ]
        ),
        *[
            (None, base),
            (None, "alone"),
            (500, "again"),
            (500, "again"),
            (500, "other"),
        ],
    ]
    clusters_df = cluster_near_duplicates(
        documents(split_spark, rows), SimilarityConfig(block_shingles=2_000)
    )
    assert_rows_equal(clusters_df, reference_dedup_results(rows))


def test_documents_sharing_only_a_passage_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    passage = generate_prose(7, 100)
    candidate_counts = []
    rows = [
        (doc_id, f"{passage} {generate_prose(100 + doc_id, 40)}")
        for doc_id in range(200)
    ]
    rows.append((200, replace_words(rows[150][1], [120])))
    original_tile_links = near_dedup._tile_links

    def tile_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.select("node").distinct().count())
        return original_tile_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", tile_links_spy)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=300)
    )
    assert to_sorted_rows(clusters_df.filter("class_size > 1")) == [
        (150, 150, 2, True),
        (200, 150, 2, False),
    ]
    assert candidate_counts[0] < 40


def test_keeps_one_unmodified_row_per_cluster(spark):
    first = generate_prose(1, 200)
    second = generate_prose(2, 200)
    rows = [
        (4, first),
        (4, first),
        (9, replace_words(first, [50])),
        (None, first),
        (4, second),
        (None, None),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "text_hash", "key_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.filter("kept = 'extra'").select("doc_id", "text"),
        [(4, first), (4, second), (None, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(cluster_near_duplicates(documents(spark, []))) == []
