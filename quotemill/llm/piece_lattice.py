"""Sample segmentations from the lattice of a SentencePiece vocabulary (Kudo, "Subword Regularization", 2018).

No piece extends from one word into the spaces before the next, so a text's lattice is a chain of independent word
lattices. Forward filtering runs once per distinct word in a batch; backward sampling is vectorized over occurrences.

Long runs without spaces, such as Chinese prose or encoded data, are split further at *safe split points*: character
boundaries that no piece spans. Every segmentation breaks at these points, so splitting preserves the distribution.
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quotemill.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    character_offsets,
    random_uint64,
    sizes_to_offsets,
    concat_ranges,
    slice_by_budget,
)

SPACE_BYTE = ord(" ")
SPACE_MARKER = "▁"
SPLIT_INTERVAL_BYTES = 256
# Runs with no safe split point, such as one repeated letter, are split at this interval to bound the lattice size.
MAX_UNSPLIT_BYTES = 2048
LATTICE_BYTES = 1 << 19
# Finite to avoid NaN sums at positions with no incoming edge (inside a multi-byte character).
NO_EDGE_WEIGHT = -1e30


class Vocabulary(NamedTuple):
    """The bytes and log probability of each piece (-inf for non-text pieces), plus the 256 byte-fallback ids."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray


def read_vocabulary(model: bytes) -> Vocabulary:
    """Read the vocabulary from a serialized model. Byte fallback is required for lossless decoding.

    Unigram scores are already log probabilities. BPE scores only rank the pieces, so their ranks are converted to
    probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(len(processor)))
    byte_ids = np.array(
        processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
    )
    if not all(processor.is_byte(byte_ids.tolist())):
        raise ValueError("The SentencePiece model has no byte fallback")
    non_text_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    is_text = ~np.any([check(ids) for check in non_text_checks], axis=0)
    pieces = zip(processor.id_to_piece(ids), is_text, strict=True)
    piece_bytes = [
        piece.replace(SPACE_MARKER, " ").encode() if has_text else b""
        for piece, has_text in pieces
    ]
    if any(b" " in encoded.lstrip(b" ") for encoded in piece_bytes):
        raise ValueError("The SentencePiece model has pieces that span several words")
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])

    scores = np.array(processor.get_score(ids))
    if (scores == scores.round()).all():
        scores = -np.log(np.cumsum(is_text) + 10.0)
        scores -= np.logaddexp.reduce(scores[is_text])
    return Vocabulary(piece_bytes, np.where(is_text, scores, -np.inf), byte_ids)


class PieceSampler:
    """Samples segmentations in proportion to the product of their piece probabilities raised to ``alpha``."""

    def __init__(self, model: bytes, alpha: float) -> None:
        vocabulary = read_vocabulary(model)
        is_text = np.isfinite(vocabulary.log_probabilities)
        min_log_prob = vocabulary.log_probabilities[is_text].min()
        self._weights = alpha * np.where(
            is_text, vocabulary.log_probabilities, min_log_prob
        )
        self._byte_ids = vocabulary.byte_ids

        # Build a byte trie of the pieces: the n-th distinct (node, byte) pair leads to node n + 1.
        transitions, piece_by_node = {}, {}
        for piece_id in np.flatnonzero(is_text).tolist():
            node = 0
            for byte in vocabulary.spellings[piece_id]:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

        self._is_joined = np.zeros((256, 256), bool)
        for byte_pair in {
            pair
            for piece_bytes in vocabulary.spellings
            for pair in pairwise(piece_bytes)
        }:
            self._is_joined[byte_pair] = True

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened piece ids and per-text offsets. Each text's ids depend only on the text and its seed."""
        data, text_offsets = unpack_binary_array(texts)
        non_empty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][non_empty], SPACE_BYTE)
        text_offsets = text_offsets + sizes_to_offsets(non_empty)
        boundaries = _find_word_boundaries(data, text_offsets, self._is_joined)
        first_word_indices = np.searchsorted(boundaries, text_offsets)
        word_counts = np.diff(first_word_indices)
        word_seeds = random_uint64(
            np.repeat(seeds.view(np.uint64), word_counts), concat_ranges(0, word_counts)
        )

        words = to_binary_array(data, boundaries)
        id_chunks = [np.zeros(0, np.int32)]
        piece_counts = np.zeros(len(boundaries) - 1, np.int64)
        for chunk in slice_by_budget(np.diff(boundaries), LATTICE_BYTES):
            encoded_words = words[chunk].dictionary_encode()
            word_bytes, offsets = unpack_binary_array(encoded_words.dictionary)
            codes = encoded_words.indices.to_numpy()
            lattice = self._filter_forward(word_bytes, offsets)
            sampled_ids, piece_counts[chunk] = _sample_backward(
                *lattice, offsets[codes], offsets[codes + 1], word_seeds[chunk]
            )
            id_chunks.append(sampled_ids)
        return (
            np.concatenate(id_chunks),
            sizes_to_offsets(piece_counts)[first_word_indices],
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice edge table.

        Entry ``[n - 1, end]`` is the id of the piece matching the ``n`` bytes before ``end`` within a word, or -1.
        """
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges_by_length = []
        while len(positions) or len(edges_by_length) < 4:
            nodes = self._steps.get_indexer(nodes << 8 | data[positions]) + 1
            edges_by_length.append(np.full(len(data) + 1, -1, np.int32))
            edges_by_length[-1][positions + 1] = self._piece_at[nodes]
            is_active = (nodes > 0) & (positions + 1 < word_ends[positions])
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        edges = np.array(edges_by_length)

        char_offsets = character_offsets(data)
        char_sizes = np.diff(char_offsets)
        fallback_positions = np.flatnonzero(
            np.repeat(edges[char_sizes - 1, char_offsets[1:]] < 0, char_sizes)
        )
        edges[0, fallback_positions + 1] = self._byte_ids[data[fallback_positions]]
        return edges

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward filtering and return the edge table and the piece-length CDF.

        CDF entry ``[n - 1, end]`` is the probability that the piece ending at ``end`` has at most ``n`` bytes.
        """
        edges = self._edges(data, offsets)
        length_cdf = np.ones(edges.shape, np.float32)
        log_mass = np.zeros(len(data) + 1)
        weights = np.append(self._weights, NO_EDGE_WEIGHT)
        starts, sizes = offsets[:-1], np.diff(offsets)
        for depth in range(1, sizes.max() + 1):
            starts = starts[sizes >= depth]
            sizes = sizes[sizes >= depth]
            ends = starts + depth
            max_length = min(depth, len(edges))
            path_scores = weights[edges[:max_length, ends]]
            num_prefixes = min(max_length, depth - 1)
            path_scores[:num_prefixes] += log_mass[
                ends - np.arange(1, num_prefixes + 1)[:, None]
            ]
            max_score = path_scores.max(axis=0)
            cum_mass = np.exp(path_scores - max_score, dtype=np.float32).cumsum(axis=0)
            length_cdf[:max_length, ends], log_mass[ends] = cum_mass / cum_mass[
                -1
            ], max_score + np.log(cum_mass[-1])
        return edges, length_cdf


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_joined: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A word includes its leading spaces and extends to the next space; long words are split further.
    ``is_joined[a, b]`` is true if byte ``b`` follows byte ``a`` in any piece.
    """
    is_space = data == SPACE_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if (np.diff(boundaries) <= SPLIT_INTERVAL_BYTES).all():
        return boundaries
    is_char_start = data & 0xC0 != 0x80
    is_boundary[1:-1] |= is_char_start[1:] & ~is_joined[data[:-1], data[1:]]
    safe_boundaries = _add_split_points(
        boundaries, np.flatnonzero(is_boundary), SPLIT_INTERVAL_BYTES
    )
    return _add_split_points(
        safe_boundaries, character_offsets(data), MAX_UNSPLIT_BYTES
    )


def _add_split_points(
    boundaries: np.ndarray, candidates: np.ndarray, interval: int
) -> np.ndarray:
    """Add a split every ``interval`` bytes between ``boundaries``, rounded up to one of the sorted ``candidates``."""
    split_counts = (np.diff(boundaries) - 1) // interval
    target_offsets = (
        np.repeat(boundaries[:-1], split_counts)
        + concat_ranges(1, split_counts) * interval
    )
    return np.union1d(
        boundaries, candidates[np.searchsorted(candidates, target_offsets)]
    )


def _sample_backward(
    edges: np.ndarray,
    length_cdf: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pieces from each word's end to its start. Return the ids in text order and the piece count per word."""
    word_indices = np.arange(len(ends))
    piece_counts = np.zeros(len(ends), np.int64)
    samples_by_step = []
    for step in count():
        uniforms = (
            random_uint64(seeds[word_indices], np.array([step])) >> np.uint64(40)
        ).astype(np.float32) / 2**24
        length_indices = np.zeros(len(word_indices), np.int64)
        pending = np.arange(len(word_indices))
        for cdf_row in length_cdf:
            pending = pending[cdf_row[ends[pending]] <= uniforms[pending]]
            length_indices[pending] += 1
        samples_by_step.append((word_indices, edges[length_indices, ends]))
        piece_counts[word_indices], ends = step + 1, ends - length_indices - 1
        is_active = ends > starts[word_indices]
        if not is_active.any():
            break
        word_indices = word_indices[is_active]
        ends = ends[is_active]

    last_positions = sizes_to_offsets(piece_counts)[1:] - 1
    ids = np.empty(piece_counts.sum(), np.int32)
    for step, (word_indices, piece_ids) in enumerate(samples_by_step):
        ids[last_positions[word_indices] - step] = piece_ids
    return ids, piece_counts
