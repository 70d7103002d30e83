"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, using the largest n with a match. The predicted language is the one with the highest
total score over all words in the text.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    character_offsets,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
    split_batches,
    split_words,
)
from quotemill.llm.frames import (
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from quotemill.runtime import materialize_as_table

UNDETERMINED = "und"
WHOLE_WORD_SIZE = 0
# Longer runs of letters, as in scripts written without spaces, are scored only by their n-grams.
MAX_WORD_LENGTH = 64
AGGREGATION_BATCH_ROWS = 500_000

_KEY_COLUMNS = ["lang", "size", "feature"]
_COUNTS_SCHEMA = "lang string, size long, feature string, n long"


class LanguageModel(NamedTuple):
    """``features`` has ``lang, size, feature, log_frequency``; size 0 marks words. Missing features score ``floor``."""

    features: pa.Table
    floor: float


def train_language_model(
    docs: DataFrame, max_ngram_size: int = 4, min_frequency: float = 1e-5
) -> LanguageModel:
    """Train on word and n-gram counts from the full ``text`` of every row with a ``lang``, including duplicate rows.

    Words are lowercased runs of letters. A feature is kept if its relative frequency for its language and size is at
    least ``min_frequency``; rarer words use n-gram backoff. This caps the model at
    ``(max_ngram_size + 1) / min_frequency`` entries per language, regardless of corpus size. The model is empty if no
    labelled text contains a letter.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _preaggregate_counts(
            _count_words(batch, lang)
            for batch in split_batches(batches)
            for lang in batch["lang"].unique()
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_batches = split_batches(batches, "feature")
        return _preaggregate_counts(
            _count_ngrams(words, size)
            for words in word_batches
            for size in range(1, max_ngram_size + 1)
        )

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return materialize_as_table(
            partial_counts.groupBy(_KEY_COLUMNS).agg(F.sum("n").alias("n"))
        )

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    word_counts = sum_counts(labelled.mapInArrow(count_words, _COUNTS_SCHEMA))
    counts = word_counts.union(
        sum_counts(word_counts.mapInArrow(count_ngrams, _COUNTS_SCHEMA))
    )

    # Safe to broadcast: only a few rows per language.
    totals = F.broadcast(counts.groupBy("lang", "size").agg(F.sum("n").alias("total")))
    frequency = F.col("n") / F.col("total")
    is_short = F.length("feature") <= MAX_WORD_LENGTH
    frequent = counts.join(totals, ["lang", "size"]).filter(
        (frequency >= min_frequency) & is_short
    )
    features = frequent.select(*_KEY_COLUMNS, F.log(frequency).alias("log_frequency"))
    return LanguageModel(features.toArrow(), math.log(min_frequency / 10))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to
    the language that sorts first. Rows are scored independently, so duplicate rows get the same result and empty input
    produces empty output. Other columns are preserved unless an added column has the same name.
    """
    get_scorer = cache_per_worker(docs.sparkSession, _Scorer, *model)
    identify_udf = make_text_udf(
        lambda texts: get_scorer().identify(texts), "lang_pred string, score double"
    )
    return with_struct_fields(docs, identify_udf(text_or_empty()))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in whitespace-delimited tokens, and each word's token index."""
    runs = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(runs.flatten(), r"\pL")
    return (
        runs.flatten().filter(has_letter),
        runs.value_parent_indices().filter(has_letter).to_numpy(),
    )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of each space-padded word, and each n-gram's word index."""
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    char_offsets = character_offsets(data)
    word_offsets = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_offsets) - size + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    lengths = char_offsets[starts + size] - char_offsets[starts]
    ngrams = to_binary_array(
        data[concat_ranges(char_offsets[starts], lengths)], sizes_to_offsets(lengths)
    )
    return ngrams.view(pa.string()), np.repeat(np.arange(len(words)), counts)


def _count_words(docs: pa.RecordBatch, language: pa.Scalar) -> pa.Table:
    texts = docs["text"].filter(pc.equal(docs["lang"], language))
    tokens, counts = pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
    words, token_indices = _extract_words(tokens)
    return _build_counts_table(
        pa.repeat(language, len(words)),
        WHOLE_WORD_SIZE,
        words,
        counts.take(token_indices),
    )


def _count_ngrams(words: pa.RecordBatch, size: int) -> pa.Table:
    ngrams, word_indices = _extract_ngrams(words["feature"], size)
    return _build_counts_table(
        words["lang"].take(word_indices), size, ngrams, words["n"].take(word_indices)
    )


def _build_counts_table(
    languages: pa.Array, size: int, features: pa.Array, counts: pa.Array
) -> pa.Table:
    return pa.table(
        [languages, pa.repeat(size, len(features)), features, counts],
        [*_KEY_COLUMNS, "n"],
    )


def _preaggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum counts on the worker before the shuffle, buffering a bounded number of rows at a time."""

    def sum_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by(_KEY_COLUMNS, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select([*_KEY_COLUMNS, "n_sum"])
            .rename_columns([*_KEY_COLUMNS, "n"])
            .to_batches()
        )

    pending = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) >= AGGREGATION_BATCH_ROWS:
            yield from sum_counts(pending)
            pending = []
    if pending:
        yield from sum_counts(pending)


class _Scorer:
    def __init__(self, features: pa.Table, floor: float) -> None:
        self._languages = pc.unique(features["lang"]).sort()
        self._tables: dict[int, tuple[pa.Array, np.ndarray]] = {}
        for size in sorted(
            pc.unique(features["size"]).to_pylist(),
            key=lambda size: (size != WHOLE_WORD_SIZE, -size),
        ):
            entries = features.filter(pc.field("size") == size)
            encoded_features = entries["feature"].combine_chunks().dictionary_encode()
            scores = np.full(
                (len(self._languages), len(encoded_features.dictionary)),
                floor,
                np.float32,
            )
            language_indices = pc.index_in(entries["lang"], self._languages).to_numpy()
            scores[language_indices, encoded_features.indices.to_numpy()] = entries[
                "log_frequency"
            ].to_numpy()
            self._tables[size] = encoded_features.dictionary, scores

    def identify(self, texts: pa.Array) -> pa.Array:
        if not self._tables:
            return _build_predictions(
                pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
            )
        tokens = split_words(texts)
        words, token_indices = _extract_words(tokens.vocabulary)
        encoded_words = words.dictionary_encode()

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            per_token = np.bincount(
                token_indices,
                per_word[encoded_words.indices.to_numpy()],
                len(tokens.vocabulary),
            )
            return sum_segments(per_token[tokens.codes], tokens.offsets, np.float64)

        word_counts = sum_per_text(np.ones(len(encoded_words.dictionary)))
        sums = np.array(
            [
                sum_per_text(scores)
                for scores in self._word_scores(encoded_words.dictionary)
            ]
        )
        # Words in a text are highly correlated, so scale the logits to grow with the square root of the word count.
        logits = sums / np.sqrt(np.maximum(word_counts, 1))
        confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        predicted = self._languages.take(logits.argmax(axis=0))
        return _build_predictions(
            pc.if_else(word_counts > 0, predicted, UNDETERMINED),
            np.where(word_counts > 0, confidence, 0),
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word score matrix. A word with no known features scores 0 in every language."""
        scores = np.zeros((len(self._languages), len(words)))
        unscored = np.arange(len(words))
        for size, (vocabulary, table) in self._tables.items():
            features, word_indices = (
                (words, unscored)
                if size == WHOLE_WORD_SIZE
                else _extract_ngrams(words.take(unscored), size)
            )
            feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            word_indices = word_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            hits = np.bincount(word_indices, minlength=len(unscored))
            for row, log_freqs in zip(scores, table, strict=True):
                row[unscored] = np.bincount(
                    word_indices, log_freqs[feature_ids], len(unscored)
                ) / np.maximum(hits, 1)
            unscored = unscored[hits == 0]
        return scores


def _build_predictions(languages: pa.Array, scores: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [languages, pa.array(scores)], ["lang_pred", "score"]
    )
