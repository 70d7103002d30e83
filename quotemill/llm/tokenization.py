"""Batch text tokenization using a ``tokenizers`` vocabulary file."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm.batches import unpack_binary_array, split_words
from quotemill.llm.frames import cache_per_worker

TOKEN_DTYPE = np.dtype("<u4")
# Larger batches have a lower ratio of distinct words to encode.
ENCODED_BYTES = 4 << 20
WORDS_PER_CALL = 4096

# Probe text with every kind of ASCII whitespace, used to detect whether a tokenizer ignores whitespace.
_SPACING_PROBE = "  It's  1 2,\tof the\n\nNew York ,\r\n! ́e\x0b\x0c end \n"

# A plain word is a sequence of Latin-1 letters with at most one trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_STEM = re.compile(f"[{_LETTERS}]+")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text to token ids without special tokens and appends ``end_id``.

    If the tokenizer discards whitespace and never merges across it, each distinct word is encoded only once. This
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = _WordEncoder(self._tokenizer)
        per_word_ids = b"".join(
            self._words.encode(pa.array(_SPACING_PROBE.split())).to_pylist()
        )
        self._by_word = per_word_ids == self._encode_text(_SPACING_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it. Null texts are treated as empty."""
        if self._by_word:
            words = split_words(texts)
            data, word_offsets = unpack_binary_array(
                self._words.encode(words.vocabulary).take(words.codes)
            )
            byte_offsets = word_offsets[words.offsets]
        else:
            encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
            data, byte_offsets = unpack_binary_array(pa.array(encoded, pa.binary()))
        offsets = byte_offsets // TOKEN_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()


class WordCache:
    """Caches a byte string per word, retaining at most ``capacity`` entries between calls.

    On overflow, the newest entries are evicted down to half capacity, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], capacity: int = 600_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def look_up(self, vocabulary: pa.Array) -> list[bytes]:
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            misses, self._compute([words[index] for index in misses]), strict=True
        ):
            values[index] = self._known[words[index]] = value
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        return values


class _WordEncoder:
    """Encodes individual words to token ids packed as bytes.

    The tokenizer spends most of its time on normalization and pre-tokenization. Plain words skip both: the lowercased
    letters are passed directly to the model, and trailing punctuation is encoded separately. This fast path is enabled
    only if it matches the full pipeline's ids for every letter, trailing punctuation mark and added token.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._memo = WordCache(self._unseen)
        self._mark_ids = pa.array(
            self._in_full(list(_TRAILING_PUNCTUATION)), pa.binary()
        )
        self._spellings: dict[int, str] = {}
        for letter in (
            _LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else ""
        ):
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._spellings[ord(letter)] = "".join(part for part, _ in parts)

        probe = [
            f"{letter}in{letter}The{letter}{mark}"
            for letter in _LETTERS
            for mark in ("", *_TRAILING_PUNCTUATION)
        ]
        probe += [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if self.encode(pa.array(probe)).to_pylist() != list(self._in_full(probe)):
            self._spellings, self._memo = {}, WordCache(self._in_full)

    def encode(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words, f"^{_STEM.pattern}[{_TRAILING_PUNCTUATION}]?$"
        )
        is_plain = pc.and_(is_plain, bool(self._spellings))
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), words
        ).dictionary_encode()
        stem_ids = pa.array(self._memo.look_up(stems.dictionary), pa.binary()).take(
            stems.indices
        )
        punct_indices = pc.index_in(
            pc.utf8_slice_codeunits(words, -1),
            pa.array(list(_TRAILING_PUNCTUATION), words.type),
        )
        punct_ids = self._mark_ids.take(
            pc.if_else(is_plain, punct_indices, None)
        ).fill_null(b"")
        return pc.binary_join_element_wise(stem_ids, punct_ids, b"")

    def _unseen(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize

        def encode_stem(stem: str) -> bytes:
            ids = [token.id for token in tokenize(stem.translate(self._spellings))]
            return struct.pack(f"<{len(ids)}I", *ids)

        encoded = [
            encode_stem(word) if self._spellings and _STEM.fullmatch(word) else None
            for word in words
        ]
        fallback_ids = self._in_full(
            [word for word, ids in zip(words, encoded, strict=True) if ids is None]
        )
        return [next(fallback_ids) if ids is None else ids for ids in encoded]

    def _in_full(self, words: list[str]) -> Iterator[bytes]:
        for chunk in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
                * TOKEN_DTYPE.itemsize
            )
            yield from (
                data[start:end] for start, end in pairwise(byte_offsets.tolist())
            )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a function that tasks call to get their worker's cached encoder. Only the driver reads the file."""
    return cache_per_worker(
        spark, DocumentEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
