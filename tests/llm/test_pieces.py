import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quotemill.llm import queries
from quotemill.llm.piece_lattice import PieceSampler, read_vocabulary
from quotemill.llm.pieces import decode_pieces, sample_pieces
from quotemill.llm.tokenization import resolve_vocabulary_path
from quotemill.runtime import create_local_dataframe
from tests.comparison import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    records,
    with_conflicting_columns,
)

ALPHA = 0.2


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def sample(model_file):
    sampler = PieceSampler(model_file.read_bytes(), ALPHA)

    def sample_ids(texts: list[str]) -> list[list[int]]:
        ids, offsets = sampler.sample(pa.array(texts), np.arange(len(texts)))
        return [part.tolist() for part in np.split(ids, offsets[1:-1])]

    return sample_ids


@pytest.mark.parametrize("text", ["there", "on  été"])
def test_sampling_frequencies_match_enumerated_probabilities(
    model_file, processor, sample, text
):
    log_probabilities = read_vocabulary(model_file.read_bytes()).log_probabilities

    def list_paths(rest: str) -> list[tuple]:
        splits = [
            (processor.piece_to_id(rest[:end]), rest[end:])
            for end in range(1, len(rest) + 1)
        ]
        return (
            [
                (piece, *subpath)
                for piece, tail in splits
                if piece
                for subpath in list_paths(tail)
            ]
            if rest
            else [()]
        )

    paths = list_paths(f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(ALPHA * log_probabilities[list(path)].sum()) for path in paths
    }
    sample_counts = Counter(map(tuple, sample([text] * 40_000)))
    assert len(sample_counts) > 10
    assert sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        assert sample_counts[path] / 40_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


def test_long_text_without_whitespace_has_no_artificial_piece_boundaries(
    processor, sample
):
    unit, repeats = "1the", 700
    boundaries = Counter()
    for ids in sample([unit * repeats] * 200):
        boundaries.update(
            np.cumsum(list(map(len, processor.id_to_piece(ids)))).tolist()
        )
    # Each digit is a separate piece; offsets are shifted by one for the space prepended to the text.
    digit_boundaries = {
        1 + len(unit) * index + side for index in range(repeats) for side in (0, 1)
    }
    assert {
        pos for pos, count in boundaries.items() if count == 200
    } == digit_boundaries | {1 + len(unit) * repeats}


def test_sampling_is_independent_of_other_long_texts_in_batch(sample):
    for text in ("1the" * 50, "1the" * 500, "the" * 2_000):
        assert sample([text])[0] == sample([text, "x" * 5_000, "2and" * 900])[0]


@settings(max_examples=100)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("  ▁\nthe")), min_size=1
    )
)
def test_sentencepiece_decodes_sampled_ids_to_original_text(processor, sample, texts):
    assert [processor.decode(ids) for ids in sample(texts)] == texts


def test_edge_case_texts_round_trip(spark, model_file, processor):
    docs = with_conflicting_columns(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_prose(5, 120_000)])),
        "Piece_Ids",
        "decoded",
    )
    for row in records(decode_pieces(sample_pieces(docs, model_file), model_file)):
        assert row["lossless"]
        assert (
            row["decoded"] == processor.decode(row["piece_ids"]) == (row["text"] or "")
        )


def test_sampling_is_determined_by_key_and_seed(spark, model_file):
    rows = [(doc_id, generate_prose(0)) for doc_id in (1, 2, None)]
    baseline = collect_by_doc_id(
        sample_pieces(documents(spark, rows, partitions=1), model_file)
    )
    rerun = records(
        sample_pieces(
            documents(spark, [(9, generate_prose(9)), *rows[::-1] * 2]), model_file
        )
    )
    assert all(row == baseline[row["doc_id"]] for row in rerun if row["doc_id"] != 9)
    assert baseline[1]["piece_ids"] != baseline[2]["piece_ids"]
    assert (
        baseline[1]
        != collect_by_doc_id(sample_pieces(documents(spark, rows), model_file, seed=1))[
            1
        ]
    )


def test_handles_edge_case_piece_ids_and_empty_input(spark, model_file, processor):
    word_id, invalid_byte_id = processor.piece_to_id(["▁the", "<0xFF>"])
    id_lists = [
        None,
        [],
        [processor.bos_id(), word_id, None, word_id, processor.eos_id()],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        create_local_dataframe(
            spark, enumerate(id_lists), "doc_id long, piece_ids array<int>"
        ),
        model_file,
    )
    assert to_sorted_rows(decoded_df.drop("piece_ids")) == [
        (0, ""),
        (1, ""),
        (2, "the the"),
        (3, "�"),
    ]
    assert to_sorted_rows(sample_pieces(documents(spark, []), model_file)) == []


def test_segmentation_is_lossless_on_sample_data(spark, data_root):
    encoded_df = queries.sampled_segmentations(spark, str(data_root / "sf0.01"))
    assert to_sorted_rows(encoded_df.groupBy("lossless").count()) == [(True, 1000)]
