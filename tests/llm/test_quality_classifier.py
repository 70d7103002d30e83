import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import quality_classifier, queries
from quotemill.llm.pu_learning import estimate_prior, minimise_risk
from quotemill.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from quotemill.llm.text_features import extract_text_features
from tests.comparison import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_web_text(doc_id: int) -> str:
    """Generate synthetic web text, with low-quality text for every fourth document."""
    return (
        generate_prose(doc_id)
        if doc_id % 4
        else generate_prose(doc_id).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_prose(1)),
        (1, generate_web_text(1)),
    ]
    return documents(
        spark,
        [
            *((doc_id, generate_web_text(doc_id)) for doc_id in range(400)),
            *edge_case_rows,
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(
        with_conflicting_columns(corpus, "lot", "trusted"),
        corpus.filter("doc_id % 4 = 1 AND doc_id < 400"),
    )


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def generate_features(is_positive: np.ndarray) -> np.ndarray:
        points = (
            rng.normal(size=(len(is_positive), 3))
            + np.where(is_positive, 1.5, -1.5)[:, None]
        )
        return np.insert(points, 0, 1, axis=1)

    true_labels = rng.random(4000) < prior
    positives = generate_features(np.ones(1000, bool))
    unlabelled = generate_features(true_labels)
    estimated_prior = estimate_prior(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            (
                generate_features(true_labels)
                @ minimise_risk(positives, unlabelled, estimated_prior)
                > 0
            )
            == true_labels
        )
        > 0.97
    )


def test_non_negative_risk_does_not_diverge_with_overestimated_prior():
    positives = np.tile([1.0, 1.0], (10, 1))
    unlabelled = np.array([[1.0, 1.0], [1.0, -1.0]] * 10)
    assert (positives @ minimise_risk(positives, unlabelled, prior=0.9)).max() < 10


def test_features_are_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    assert (
        batch_features
        == np.concatenate(
            [
                extract_text_features(pa.array([text], pa.string()))
                for text in EDGE_CASE_TEXTS
            ]
        )
    ).all()
    assert ((batch_features >= 0) & (batch_features <= 1)).all()


def test_drops_unseen_low_quality_documents_and_preserves_others(spark, model):
    assert model.prior == pytest.approx(0.75, abs=0.1)
    docs_df = with_conflicting_columns(
        documents(
            spark, [(doc_id, generate_web_text(doc_id)) for doc_id in range(400, 500)]
        ),
        "SCORE",
    )
    assert to_sorted_rows(drop_low_quality(docs_df, model)) == to_sorted_rows(
        docs_df.filter("doc_id % 4 > 0")
    )
    assert (
        score_quality(docs_df, model).filter("score >= 0.7 AND predicted = 1").count()
        == 75
    )


def test_detects_spam_that_differs_only_in_vocabulary(spark):
    def generate_text(doc_id: int) -> str:
        """Generate prose, simulating spam in every fourth document by substituting one short word."""
        return (
            generate_prose(doc_id, 150)
            if doc_id % 4
            else generate_prose(doc_id, 150).replace(" the ", " bet ")
        )

    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(2000)]
    )
    model = train_quality_model(
        docs_df.filter("doc_id < 1600"),
        docs_df.filter("doc_id < 1600 AND doc_id % 4 = 1"),
    )
    held_out_df = score_quality(docs_df.filter("doc_id >= 1600"), model)
    assert (
        held_out_df.selectExpr("avg(int(predicted = sign(doc_id % 4)))").first()[0]
        > 0.95
    )


def test_scores_all_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 2000) + generate_web_text(0) * 200]
    scores = dict(
        to_sorted_rows(
            score_quality(documents(spark, enumerate(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    assert all(0 <= scores[doc_id] <= 1 for doc_id in range(len(texts)))
    assert scores[0] == scores[1]
    assert scores[len(texts) - 1] < 0.5 < scores[len(texts) - 2]


def test_training_data_is_capped_at_sample_size(corpus, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_quality_model",
        lambda *datasets: [len(rows) for rows in datasets],
    )
    assert train_quality_model(corpus.union(corpus), corpus, sample_size=30) == [30, 30]


def test_accepts_all_documents_when_trusted_set_is_empty(spark, corpus):
    empty_df = documents(spark, [])
    assert to_sorted_rows(
        score_quality(corpus, train_quality_model(corpus, empty_df))
        .select("score")
        .distinct()
    ) == [(1.0,)]
    assert (
        to_sorted_rows(score_quality(empty_df, train_quality_model(empty_df, empty_df)))
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97
