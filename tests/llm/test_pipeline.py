import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotemill.llm.frames import store
from tests.comparison import to_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_prose,
    token_ids,
    with_conflicting_columns,
)

VALID_DOCS = [(doc_id, generate_prose(doc_id, 120)) for doc_id in range(200)]
# Synthetic low-quality and duplicate documents; each group should be removed by one pipeline stage.
RULE_VIOLATING_DOCS = [(300, None), (301, ""), (302, "buy now " * 50)]
NOISY_DOCS = [
    (doc_id, generate_prose(doc_id).replace("a", "A!!").replace("r", "R!!"))
    for doc_id in range(400, 450)
]
EXACT_DUPLICATES = [(500, VALID_DOCS[0][1]), VALID_DOCS[1], (None, VALID_DOCS[2][1])]
NEAR_DUPLICATES = [(600, replace_words(VALID_DOCS[3][1], [60]))]
LONG_DOCS = [(700, generate_prose(700, 20_000))]
ROWS = (
    VALID_DOCS
    + RULE_VIOLATING_DOCS
    + NOISY_DOCS
    + EXACT_DUPLICATES
    + NEAR_DUPLICATES
    + LONG_DOCS
)


def write_corpus(data_dir, rows: list[tuple]) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    trusted = ids[:150]
    pq.write_table(
        pa.table({"doc_id": trusted, "quality": pa.repeat(1, len(trusted))}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    docs = with_conflicting_columns(
        documents(spark, ROWS),
        "kept",
        "score",
        "n_words",
        "keep_id",
        "class_id",
        "offset",
    )
    columns, dropped_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_count = docs.count()
        docs = store(stage(spark, docs, data_dir), name)
        dropped_counts.append(input_count - docs.count())
        assert docs.columns == columns
    assert dropped_counts == [
        len(RULE_VIOLATING_DOCS),
        len(NOISY_DOCS),
        len(EXACT_DUPLICATES),
        len(NEAR_DUPLICATES),
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    expected = {doc_id: len(token_ids(text)) for doc_id, text in VALID_DOCS + LONG_DOCS}
    assert dict(to_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []


def test_retains_most_sample_documents(spark, data_root):
    pieces_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert pieces_df.filter("piece = 0").count() == pytest.approx(145, abs=25)
