"""Arrow and NumPy helpers for Python workers: size-bounded batching, dictionary-encoded words and array hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def random_uint64(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom 64-bit integer for each seed and counter pair."""
    return mix64(seeds + (counters.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``budget`` by at most one item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``budget`` bytes of text to bound a task's memory usage."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[text]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
            budget,
        ):
            yield batch[row_slice]
            # Arrow's allocator would otherwise keep over 100 MB of freed blocks in every worker.
            pa.default_memory_pool().release_unused()


def find_group_offsets(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the offsets of groups of consecutive rows with equal keys. Keys must not be null."""
    key_changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in key_cols
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(batch)]]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_cols`` so that no group spans batches. Groups must be of bounded size."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(find_group_offsets(combined, key_cols)[-2])
        pending = pa.concat_batches([combined[last_group_start:]])
        if last_group_start:
            yield combined[:last_group_start]
    if pending is not None:
        yield pending


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary or string array. Inverse of :func:`to_binary_array`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset of the last one."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(values)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each lowercased word in each text."""
        lowercase_vocab = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once. Nulls have no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    word_counts = sum_segments(
        is_word, sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(word_counts),
    )
