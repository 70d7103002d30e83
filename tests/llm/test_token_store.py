import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill.llm.queries import END_ID, WORD_TOKENIZER
from quotemill.llm.token_store import TokenStore, with_checksums
from quotemill.llm.tokenization import resolve_vocabulary_path
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    token_ids,
    with_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 20) for seed in range(100))]
ROWS = [
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    *((3 * i, text) for i, text in enumerate(TEXTS)),
]


def write(docs_df, folder, **layout_options) -> TokenStore:
    return TokenStore(docs_df.sparkSession, str(folder)).write(
        docs_df, resolve_vocabulary_path(WORD_TOKENIZER), END_ID, **layout_options
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens")


@pytest.fixture(scope="module")
def store(spark, folder) -> TokenStore:
    docs_df = with_conflicting_columns(
        documents(spark, reversed(ROWS)), "shard", "start", "tie"
    )
    return write(docs_df, folder, shards=3, row_group_bytes=4096, page_rows=8)


def test_documents_round_trip_in_doc_id_order(store):
    expected, start = [], 0
    for doc_id, text in ROWS:
        ids = token_ids(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(with_checksums(store.documents()), expected)
    assert store.shards().count() == 3


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (2, 9), (-3000, -500), (-5, 10**9), (7, 7), (10**8, 10**9)]
)
def test_token_range_matches_token_stream_slice(store, start, stop):
    token_stream = [token for _, text in ROWS for token in token_ids(text)]
    chunks = records(
        store.token_range(
            *(
                offset + len(token_stream) if offset < 0 else offset
                for offset in (start, stop)
            )
        ).orderBy("start")
    )
    assert [token for chunk in chunks for token in chunk["token_ids"]] == token_stream[
        start:stop
    ]


def test_parquet_files_have_configured_encodings_row_groups_and_page_indexes(
    store, folder
):
    file_metadata = [
        pq.read_metadata(path) for path in sorted((folder / "tokens").glob("*.parquet"))
    ]
    assert len(file_metadata) == 3
    assert file_metadata[0].num_row_groups > 1
    row_group = file_metadata[-1].row_group(0)
    columns = {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_metadata_scan_prunes_token_column_and_pushes_down_filter(store, capsys):
    store.metadata().filter("doc_id = 30").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,30)" in plan
    assert "token_ids" not in plan


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    assert (
        to_sorted_rows(
            with_checksums(write(documents(spark, []), tmp_path).documents())
        )
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write(documents(spark, [(1, "text")]), tmp_path)
