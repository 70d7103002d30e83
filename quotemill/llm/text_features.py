"""Fixed-length text feature vectors: language-independent surface statistics plus a hashed bag of words."""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    unpack_binary_array,
    mix64,
    concat_ranges,
    sum_segments,
    split_words,
)

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~",
    "separators": "|/\\<>[]{}",
}
SURFACE_FEATURES = (
    *CHARACTER_CLASSES,
    "shouted_words",
    "letterless_words",
    "short_words",
    "stutters",
    "echoes",
)
WORD_HASH_BUCKETS = 256
NUM_FEATURES = len(SURFACE_FEATURES) + WORD_HASH_BUCKETS

# Added to the word count in the denominator, so that very short texts do not get extreme feature values.
SMOOTHING_WORDS = 12
REPEAT_NGRAM_SIZE = 4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`NUM_FEATURES` values in [0, 1] per text, computed over the full text."""
    words = split_words(texts)
    smoothed_lengths = np.diff(words.offsets)[:, None] + SMOOTHING_WORDS
    return np.minimum(
        np.hstack([_count_surface_features(texts, words), _count_hashed_words(words)])
        / smoothed_lengths,
        1,
    ).astype(np.float32)


def _count_hashed_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words per hash bucket."""
    word_counts = np.diff(words.offsets)
    buckets = np.repeat(
        np.arange(len(word_counts)) * WORD_HASH_BUCKETS, word_counts
    ) + (words.hashes() % WORD_HASH_BUCKETS).view(np.int64)
    return np.bincount(buckets, minlength=len(word_counts) * WORD_HASH_BUCKETS).reshape(
        -1, WORD_HASH_BUCKETS
    )


def _count_surface_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Count the occurrences of each of the :data:`SURFACE_FEATURES` per text."""
    data, byte_offsets = unpack_binary_array(texts)

    def count_characters(characters: str) -> np.ndarray:
        positions = np.flatnonzero(
            np.isin(np.arange(256), list(characters.encode()))[data]
        )
        return np.diff(np.searchsorted(positions, byte_offsets))

    def count_flagged_words(flags: np.ndarray) -> np.ndarray:
        return sum_segments(flags, words.offsets)

    vocabulary_masks = (
        pc.utf8_is_upper(words.vocabulary),
        pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]")),
        pc.match_substring_regex(words.vocabulary, r"^\pL{1,3}$"),
    )
    return np.column_stack(
        [
            *map(count_characters, CHARACTER_CLASSES.values()),
            *[
                count_flagged_words(mask.to_numpy(zero_copy_only=False)[words.codes])
                for mask in vocabulary_masks
            ],
            *map(count_flagged_words, _flag_repeats(words.codes, words.offsets)),
        ]
    )


def _flag_repeats(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for consecutive duplicate words and for repeated n-grams within each text."""
    word_counts = np.diff(offsets)
    positions = concat_ranges(0, word_counts)
    word_ids = codes.astype(np.uint64) + np.uint64(1)
    lagged_ids = [
        np.roll(word_ids, lag) * (positions >= lag) for lag in range(REPEAT_NGRAM_SIZE)
    ]
    ngram_hashes = mix64(reduce(lambda acc, ids: acc * GOLDEN_GAMMA + ids, lagged_ids))
    # Put the text index in the high bits so that a single sort groups equal n-grams within each text.
    text_indices = np.repeat(np.arange(len(word_counts), dtype=np.uint64), word_counts)
    index_bits = len(word_counts).bit_length()
    sorted_keys = np.sort(
        text_indices << (64 - index_bits) | ngram_hashes >> index_bits
    )
    return lagged_ids[0] == lagged_ids[1], (sorted_keys == np.roll(sorted_keys, 1)) & (
        positions > 0
    )
