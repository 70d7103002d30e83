import gzip
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from quotemill.medallion.bronze import export_log_source, raw_folder_source
from quotemill.quality.raw_files import find_invalid_lines
from quotemill.runtime import create_local_dataframe
from quotemill.sources.files import write_raw_records, read_files, write_files
from quotemill.sources.inputs import read_input
from quotemill.sources.raw_zone import (
    parse_export_lines,
    read_folder_lines,
    read_raw_zone_lines,
    parse_typed_records,
)
from quotemill.tables import DIVIDENDS, STOCK, STORED_TABLES
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.rows import make_export_file, make_dataframe

TEXT = st.none() | st.text(st.sampled_from(" ,\"\\\n\r\t#'aé\U0001f4c8"), max_size=6)


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(
            TEXT, st.integers(0, 9), st.none() | st.floats(allow_nan=False), TEXT
        ),
        min_size=60,
    )
)
def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path, rows):
    schema = "first string, n int, number double, last string"
    write_files(
        create_local_dataframe(spark, rows, schema), str(tmp_path / "csv"), "csv"
    )
    expected = [
        (first or None, n, number, last or None) for first, n, number, last in rows
    ]
    assert sorted(
        map(
            repr,
            to_sorted_rows(read_files(spark, str(tmp_path / "csv"), "csv", schema)),
        )
    ) == sorted(map(repr, expected))


def test_single_column_csv_preserves_whitespace_and_header_like_values(spark, tmp_path):
    rows = [
        (value,)
        for value in (
            " ",
            "\t",
            "\n",
            "\r",
            "value",
            "#comment",
            '"',
            "\\",
            "\ufeffmarked",
        )
    ]
    write_raw_records(
        spark,
        create_local_dataframe(spark, rows, "value string"),
        str(tmp_path / "landed"),
    )
    assert_rows_equal(
        read_files(spark, str(tmp_path / "landed"), "csv", "value string"), rows
    )


def test_write_raw_records_writes_gzip_with_header_and_respects_save_mode(
    spark, tmp_path
):
    output_dir = tmp_path / "landed"
    write_raw_records(spark, ["gone"], str(output_dir))
    write_raw_records(spark, ["AAAA3 "], str(output_dir), "overwrite")
    write_raw_records(spark, [("ÁB",)], str(output_dir), "append", "value string")
    assert_rows_equal(read_files(spark, str(output_dir), "csv"), [("AAAA3 ",), ("ÁB",)])
    assert {
        gzip.decompress(path.read_bytes()).split(b"\n")[0]
        for path in output_dir.glob("part-*")
    } == {b"value"}


@pytest.mark.parametrize("wrong", [{"mode": "upsert"}, {"file_format": "xml"}])
def test_write_raw_records_rejects_unknown_mode_or_format(spark, tmp_path, wrong):
    with pytest.raises(ValueError, match="Unknown"):
        write_raw_records(spark, spark.range(1), str(tmp_path / "never"), **wrong)
    assert not (tmp_path / "never").exists()


def test_csv_read_infers_schema_and_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,day,amount\n1,2023-05-02,0.5\n")
    assert_rows_equal(
        read_files(spark, str(tmp_path), "csv"), [(1, date(2023, 5, 2), 0.5)]
    )
    (tmp_path / "b.csv").write_text("amount,day,id\n2,2023-05-02,3\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_files(
            spark, str(tmp_path), "csv", "id int, day date, amount double"
        ).collect()


@pytest.fixture(scope="module")
def raw_root(spark, odd_dir, tmp_path_factory):
    """Write the edge-case export log as CSV files, gzipping every other one, and return the root path."""
    root = tmp_path_factory.mktemp("raw")
    for file in read_input(spark, odd_dir, "export_files").collect():
        (root / file.folder).mkdir(parents=True, exist_ok=True)
        content = file.csv_text.encode()
        name, content = (
            (
                f"{file.file_name}.gz",
                gzip.compress(content),
            )
            if file.file_id % 2
            else (file.file_name, content)
        )
        (root / file.folder / name).write_bytes(content)
    return str(root)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("spec", STORED_TABLES[:2], ids=lambda spec: spec.name)
def test_raw_folder_source_matches_export_log_source(
    spark, odd_dir, raw_root, spec, multiline
):
    log_df = export_log_source(read_input(spark, odd_dir, "export_files"))(spec)
    folder_df = raw_folder_source(spark, raw_root, multiline)(spec)
    assert folder_df.dtypes == log_df.dtypes
    assert {("active",), ("a.b`c",), ("values",)} <= set(
        to_sorted_rows(log_df.selectExpr("explode(map_keys(added))"))
    )
    assert_rows_equal(folder_df, to_sorted_rows(log_df))


def test_raw_folder_audit_matches_export_log_audit(spark, odd_dir, raw_root):
    def collect_invalid_lines(lines):
        return to_sorted_rows(
            find_invalid_lines(lines).select("folder", "line_no", "faults")
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    assert collect_invalid_lines(
        read_raw_zone_lines(session, raw_root)
    ) == collect_invalid_lines(
        parse_export_lines(read_input(spark, odd_dir, "export_files"))
    )


def test_header_applies_to_all_partitions_of_large_uncompressed_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "big.csv").write_text(
        "SYMBOL,id\n" + "".join(f"S{n},{n}\n" for n in range(1000))
    )
    records = parse_typed_records(read_folder_lines(session, str(tmp_path)), STOCK)
    assert records.rdd.getNumPartitions() > 3
    assert_rows_equal(records, [(n, f"S{n}") for n in range(1000)])


def test_folder_without_records_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    records = parse_typed_records(read_folder_lines(spark, str(tmp_path)), DIVIDENDS)
    assert (records.columns, records.count()) == (DIVIDENDS.columns, 0)


# Case name -> (deliberately malformed CSV text, expected symbols).
MALFORMED_CSV_CASES = {
    "stray quote": ('id,symbol\n1,"A\n2,B\n3,C\n4,D\n', ['"A', "B", "C", "D"]),
    "header ends in CRLF": ("id,symbol\r\n1,A\n2,B\n3,C\r\n", ["A", "B", "C"]),
    "records end in CRLF": ("id,symbol\n1,A\r\n2,B\rC\r\n", ["A", "B\rC"]),
    "blank line, header again": (
        "id,symbol\n1,A\n   \n\nid,symbol\n2,B\n",
        ["A", None, "symbol", "B"],
    ),
    "flood of names": (
        ",".join(f"n{i}" for i in range(10_001)) + ",symbol\n" + "," * 10_001 + "A\n",
        ["A"],
    ),
}


@pytest.mark.parametrize(
    "text, symbols", MALFORMED_CSV_CASES.values(), ids=MALFORMED_CSV_CASES
)
def test_malformed_csv_drops_no_records_from_folder_or_export_log(
    spark, tmp_path, text, symbols
):
    (tmp_path / "stocks/stock").mkdir(parents=True)
    (tmp_path / "stocks/stock/export.csv").write_bytes(text.encode())
    folder_df = raw_folder_source(spark, str(tmp_path))(STOCK)
    log_df = export_log_source(
        make_dataframe(spark, "export_files", [make_export_file("stock", text)])
    )(STOCK)
    assert_rows_equal(folder_df.select("symbol"), [(symbol,) for symbol in symbols])
    assert to_sorted_rows(folder_df) == to_sorted_rows(log_df)
