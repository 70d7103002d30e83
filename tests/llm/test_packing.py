import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from quotemill.llm.queries import END_ID, WORD_TOKENIZER
from quotemill.llm.tokenization import (
    DocumentEncoder,
    WordCache,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    token_ids,
    with_conflicting_columns,
)


def pack(docs, **options):
    return pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER), END_ID, **options
    )


def validate_and_count_sequences(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer):
    encoder = DocumentEncoder(resolve_vocabulary_path(tokenizer).read_text(), END_ID)

    def assert_ids_match(texts: list) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            token_ids(t, tokenizer) for t in texts
        ]

    assert_ids_match(
        [*EDGE_CASE_TEXTS, "Plain, PLAIN. plain?! Größe; Ÿ ÿ: it's. a.b , µm"]
    )
    text_strategy = st.text(
        st.characters(codec="utf-8") | st.sampled_from(" \n\t'sa1.,ÉßÿT×\u0301")
    )
    settings(max_examples=100)(
        given(st.lists(text_strategy, min_size=1))(assert_ids_match)
    )()


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(lambda words: map(str.encode, words), capacity=4)
    for words in (list("abcdefg"), list("agxyz"), []):
        assert cache.look_up(pa.array(words, pa.string())) == [
            word.encode() for word in words
        ]


def test_best_fit_assigns_item_to_fullest_bin_with_room():
    bin_ids, offsets, loads = pack_best_fit(np.array([1, 12, 10, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist(), loads.tolist()) == (
        [2, 1, 2, 2],
        [19, 0, 0, 10],
        [20, 12, 20, 20],
    )


def test_chunks_and_packs_every_row_without_losing_tokens(split_spark):
    boundary_texts = [" a" * num_words for num_words in (62, 63, 64, 127)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts]),
        (None, "no id"),
        (3, "one"),
        (3, "same id"),
    ]
    pieces = records(
        pack(
            with_conflicting_columns(documents(split_spark, rows), "length", "load"),
            capacity=64,
        )
    )
    expected = Counter(
        (doc_id, start // 64, start, tuple(token_ids(text)[start : start + 64]))
        for doc_id, text in rows
        for start in range(0, len(token_ids(text)), 64)
    )
    assert expected == Counter(
        (
            p["doc_id"],
            p["piece"],
            p["start"],
            tuple(np.frombuffer(p["token_ids"], "<u4", p["length"])),
        )
        for p in pieces
    )
    validate_and_count_sequences(pieces, 64)


def test_merge_rounds_combine_underfilled_bins_from_small_partitions(split_spark):
    rng = random.Random(2)
    docs = documents(
        split_spark,
        [(doc_id, " a" * rng.randrange(40)) for doc_id in range(120)],
        partitions=24,
    )
    packed_df = pack(docs, capacity=512, merge_bins=4)
    pieces = records(packed_df)
    assert len(pieces) == 120
    assert (
        validate_and_count_sequences(pieces, 512)
        <= math.ceil(sum(piece["length"] for piece in pieces) / 512) + 3
    )


def test_sequences_are_assembled_in_order(spark):
    texts = [generate_prose(seed, 5 + seed) for seed in range(20)]
    sequences = records(
        assemble_sequences(pack(documents(spark, enumerate(texts)), capacity=128))
    )
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    ) == list(range(20))
    for sequence in sequences:
        expected = [
            token
            for doc_id in sequence["doc_ids"]
            for token in token_ids(texts[doc_id])
        ]
        assert np.frombuffer(sequence["token_ids"], "<u4").tolist() == expected


def test_merge_rounds_terminate_when_no_bins_can_merge(spark):
    docs = documents(spark, [(doc_id, " a" * 9) for doc_id in range(40)])
    assert (
        validate_and_count_sequences(records(pack(docs, capacity=16, merge_bins=5)), 16)
        == 40
    )


def test_empty_input_returns_no_pieces(spark):
    assert records(pack(documents(spark, []))) == []


def test_packing_is_near_optimal_on_sample_data(spark, data_root):
    pieces = records(queries.packed_pieces(spark, str(data_root / "sf0.01")))
    assert (
        validate_and_count_sequences(pieces, 4096)
        <= math.ceil(sum(piece["length"] for piece in pieces) / 4096) + 1
    )
