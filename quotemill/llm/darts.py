"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

Each element defines an area whose width is its weight and which is unbounded along a rank axis. Points ("darts") are
drawn from a Poisson process that depends only on hashes, so all sets share the same darts. Each dart maps to one
signature coordinate, and a set keeps the lowest-rank dart within its elements' areas for each coordinate. Two sets then
match in a coordinate with probability equal to their weighted Jaccard similarity. For ``k`` coordinates this takes
about ``k log k`` darts plus one per unit of weight, whereas classic MinHash takes ``k`` hashes per element.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotemill.llm.batches import (
    GOLDEN_GAMMA,
    random_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
    split_words,
    slice_by_budget,
)

DART_BATCH_SIZE = 1 << 16

_NO_DART = np.iinfo(np.uint64).max
# Poisson(1) CDF scaled to 64 bits. A unit-area region has more than n darts if its hash is at least entry n.
_DART_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """A batch of sets with positive weights. Set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def members(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[segment], self.weights[segment]

    def totals(self) -> np.ndarray:
        return sum_segments(self.weights, self.offsets, np.float64)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, saturation: float
) -> WeightedSets:
    """Build a weighted set of 64-bit shingle hashes per text, with ``shingle_size`` lowercased words per shingle.

    A shorter text, even an empty one, yields a single shingle of all its words. A shingle that occurs once has weight
    1. Repeats raise that towards ``1 + saturation`` as in BM25, so a repeated phrase cannot dominate a text.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA
            + padded_hashes[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    offsets = sizes_to_offsets(shingle_counts)
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()

    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    counts = np.diff(first_indices)
    weights = counts * (1 + saturation) / (counts + saturation)
    return WeightedSets(
        shingles[first_indices[:-1]], weights, np.searchsorted(first_indices, offsets)
    )


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity: the sum of element-wise minimum weights over the sum of the maximums."""
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    right_indices = np.searchsorted(right_elements, left_elements).clip(
        max=len(right_elements) - 1
    )
    intersection = np.minimum(left_weights, right_weights[right_indices])[
        right_elements[right_indices] == left_elements
    ].sum()
    return intersection / (left_weights.sum() + right_weights.sum() - intersection)


def compute_dart_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Compute one signature row per set, holding the lowest-rank dart for each coordinate. Sets must not be empty."""
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    signatures = np.full((len(sets.offsets) - 1, num_hashes), _NO_DART)
    total_weights = sets.totals()
    for batch in slice_by_budget(
        np.ceil(total_weights + target_darts).astype(np.int64), DART_BATCH_SIZE
    ):
        # Generate darts until every coordinate is filled. Higher ranks never replace lower ones, so extras are harmless.
        pending = np.arange(batch.start, batch.stop)
        start_ranks = np.zeros(len(pending), np.int64)
        interval_counts = np.ceil(target_darts / total_weights[batch]).astype(np.int64)
        while len(pending):
            _update_signatures(
                sets, pending, start_ranks, interval_counts, signatures, seed
            )
            is_incomplete = (signatures[pending] == _NO_DART).any(axis=1)
            pending = pending[is_incomplete]
            start_ranks = (start_ranks + interval_counts)[is_incomplete]
            interval_counts = start_ranks // 4 + 1
    return signatures


def _update_signatures(
    sets: WeightedSets,
    set_indices: np.ndarray,
    start_ranks: np.ndarray,
    interval_counts: np.ndarray,
    signatures: np.ndarray,
    seed: int,
) -> None:
    """Update the selected sets' signatures in place with the darts in the next ``interval_counts`` rank intervals.

    A region covers one unit of an element's weight (a strip) over one rank interval. A dart's hash encodes its rank
    within the interval, its position along the weight axis and its signature coordinate.
    """
    set_sizes = np.diff(sets.offsets)[set_indices]
    element_indices = concat_ranges(sets.offsets[set_indices], set_sizes)
    strips_per_element = np.ceil(sets.weights[element_indices]).astype(np.int64)
    strip_offsets = concat_ranges(0, strips_per_element)
    strip_elements = np.repeat(element_indices, strips_per_element)
    strip_hashes = random_uint64(
        sets.elements[strip_elements] ^ np.uint64(seed), strip_offsets
    )
    widths = sets.weights[strip_elements] - strip_offsets
    strips_per_set = sum_segments(strips_per_element, sizes_to_offsets(set_sizes))
    row_offsets = np.repeat(set_indices * signatures.shape[1], strips_per_set)

    regions_per_strip = np.repeat(interval_counts, strips_per_set)
    region_strips = np.repeat(np.arange(len(strip_hashes)), regions_per_strip)
    region_ranks = concat_ranges(
        np.repeat(start_ranks, strips_per_set), regions_per_strip
    ).astype(np.uint64)
    region_hashes = random_uint64(strip_hashes[region_strips], region_ranks)
    active_regions = np.arange(len(region_hashes))
    has_partial_strips = (widths < 1).any()
    for dart_index, threshold in enumerate(_DART_THRESHOLDS):
        active_regions = active_regions[region_hashes[active_regions] >= threshold]
        if not len(active_regions):
            break
        darts = random_uint64(region_hashes[active_regions], np.array([dart_index]))
        strip_indices = region_strips[active_regions]
        dart_ranks = (region_ranks[active_regions] << np.uint64(32)) | (
            darts >> np.uint64(32)
        )
        if has_partial_strips:
            dart_ranks[
                (darts & np.uint64(0xFFFF)) >= widths[strip_indices] * 0x10000
            ] = _NO_DART
        coordinates = ((darts >> np.uint64(16)) & np.uint64(0xFFFF)).view(
            np.int64
        ) * signatures.shape[1] >> 16
        np.minimum.at(
            signatures.reshape(-1), row_offsets[strip_indices] + coordinates, dart_ranks
        )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per set and band by hashing the band index and its signature values."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)
