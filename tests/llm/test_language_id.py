import math

import pytest

from quotemill.llm import queries
from quotemill.llm.language_id import identify_language, train_language_model
from quotemill.runtime import create_local_dataframe
from tests.comparison import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

# Two synthetic languages. "kuku" has the character n-grams of the first but is in the vocabulary of the second.
TRAINING_ROWS = [
    *[("kukuru rukuku kuru, Ruku both", "ku")] * 2,
    ("lili milimi limi kuku both", "li"),
    (None, "li"),
    ("unlabelled", None),
    ("12345", "digits"),
]


def train(spark, rows, **options):
    return train_language_model(
        create_local_dataframe(spark, rows, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(split_spark):
    return train(split_spark, TRAINING_ROWS)


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions = collect_by_doc_id(
        identify_language(documents(spark, enumerate(texts)), model)
    )
    return [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(len(texts))
    ]


def test_model_stores_relative_frequencies_of_words_and_padded_ngrams(model):
    frequencies = {row[:3]: math.exp(row[3]) for row in to_sorted_rows(model.features)}
    assert frequencies["ku", 0, "ruku"] == pytest.approx(1 / 5)
    assert frequencies["li", 2, " l"] == pytest.approx(2 / 27)
    for ngram_size in range(5):
        assert sum(
            frequency for key, frequency in frequencies.items() if key[1] == ngram_size
        ) == pytest.approx(2)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    texts = [
        "KUKU!",
        "kukuk",
        "milimili",
        "zrz",
        "zmz",
        "kuru " * 1000 + "limi " * 20_000,
    ]
    assert [language for language, _ in predict_languages(spark, model, texts)] == [
        "li",
        "ku",
        "li",
        "ku",
        "li",
        "li",
    ]


def test_tie_returns_first_language_with_half_confidence(spark, model):
    assert predict_languages(spark, model, ["both"]) == [("ku", 0.5)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in ("ku", "li") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_trains_on_edge_case_texts_with_bounded_model_size(spark):
    model = train(
        spark,
        [(text, f"odd{index % 2}") for index, text in enumerate(EDGE_CASE_TEXTS)],
        min_frequency=0.2,
    )
    assert 0 < len(model.features) <= 2 * 5 / 0.2
    assert predict_languages(spark, model, ["ж"])[0][0].startswith("odd")
    assert predict_languages(
        spark, train(spark, [("x" * 3_000_000, "xx")], min_frequency=0.2), ["ж"]
    ) == [("xx", 1.0)]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, "limi")] * 2), "Score", "lang"
    )
    assert (
        to_sorted_rows(
            identify_language(docs, model).selectExpr("lang_pred", "score > 0.9")
        )
        == [("li", True)] * 2
    )
    assert to_sorted_rows(identify_language(documents(spark, []), model)) == []
    assert predict_languages(spark, train(spark, []), ["word"]) == [("und", 0)]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
