import hashlib
import io
from base64 import b32encode

import pytest
import zstandard
from pyspark.errors import AnalysisException

from quotemill.llm import queries, sql
from quotemill.llm.warc import WebArchive
from quotemill.llm.warc_format import read_records
from quotemill.runtime import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    records,
    with_conflicting_columns,
)

# Synthetic pages, including one whose body mimics a WARC record boundary.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
HTML_BODIES = [
    *EDGE_CASE_TEXTS[1:],
    FAKE_WARC_RECORD,
    *(
        f"<html><body><p>{generate_prose(seed)}</p></body></html>"
        for seed in range(150)
    ),
]


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "web archive"


@pytest.fixture(scope="module")
def archive(spark, folder) -> WebArchive:
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(HTML_BODIES)
    ]
    return WebArchive(spark, str(folder)).write(
        pages(spark, rows), dictionary_bytes=8192, file_bytes=16_000
    )


def test_payloads_round_trip_across_multiple_files(archive):
    def make_expected_row(page_id: int, payload: bytes) -> tuple:
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            f"http://example.com/{page_id}",
            "response",
            None,
            len(payload),
            digest,
            payload,
        )

    assert_rows_equal(
        archive.records(),
        [
            make_expected_row(page_id, html.encode())
            for page_id, html in enumerate(HTML_BODIES)
        ],
    )
    assert archive.index().select("file").distinct().count() > 2


def test_random_access_requires_only_dictionary_and_record_frame(archive, folder):
    [index_entry] = records(archive.index().filter("page_id = 50"))
    data = (folder / index_entry["file"]).read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    )
    frame = data[index_entry["offset"] :][: index_entry["length"]]
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(HTML_BODIES[50].encode() + b"\r\n\r\n")
    assert len(frame) < 0.75 * len(zstandard.compress(record))
    predicate = "page_id % 40 = 10"
    assert to_sorted_rows(
        archive.records_at(archive.index().filter(predicate))
    ) == to_sorted_rows(archive.records().filter(predicate))


def test_ignores_orphan_files_and_detects_truncation(archive, folder):
    # A deliberately truncated copy simulates partial output from a failed task.
    truncated_data = (folder / archive.index().first().file).read_bytes()[:-3]
    (folder / "lost.warc.zst").write_bytes(truncated_data)
    assert archive.records().count() == len(HTML_BODIES)
    with pytest.raises(ValueError, match="ends inside a record"):
        list(read_records(io.BytesIO(truncated_data)))


def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    split_spark, tmp_path
):
    rows = [
        (1, "a", "same"),
        (None, "b", "same"),
        *[(7, "c", "same")] * 2,
        (-3, None, None),
        (-2, "d e\r\nX: y", ""),
    ]
    source_df = with_conflicting_columns(
        pages(split_spark, rows), "payload", "original"
    )
    result_df = (
        WebArchive(split_spark, str(tmp_path / "all")).write(source_df).records()
    )
    assert_rows_equal(
        result_df.drop("payload_digest"),
        [
            (1, "a", "revisit", 7, 4, None),
            (None, "b", "revisit", 7, 4, None),
            *[(7, "c", "response", None, 4, b"same")] * 2,
            (-3, "about:blank", "revisit", -2, 0, None),
            (-2, "d%20e%0D%0AX:%20y", "response", None, 0, b""),
        ],
    )
    min_size_result_df = (
        WebArchive(split_spark, str(tmp_path / "large"))
        .write(source_df, min_revisit_bytes=4)
        .records()
    )
    assert min_size_result_df.filter("record_type = 'revisit'").count() == 2


def test_empty_archive_is_readable_and_not_overwritten(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path)).write(pages(spark, []))
    assert to_sorted_rows(archive.records()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages(spark, [(1, "a", "b")]))


def test_sample_results_match_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, folder), folder, sql.ARCHIVED_PAGES_SQL
    )
