"""Idempotency tests for maintenance jobs. Single-run results are compared with SQL elsewhere."""

from datetime import datetime

import pytest

from quotemill.maintenance import quote_history
from quotemill.maintenance.merges import (
    apply_dividend_revisions,
    merge_export,
    deduplicate_dividends,
)
from quotemill.maintenance.quote_history import DailyQuoteHistory, compact_quotes
from quotemill.medallion.bronze import with_lake_types
from quotemill.sources.inputs import read_input, read_inputs
from quotemill.sources.lake import open_table
from quotemill.sources.raw_zone import parse_export_lines
from quotemill.tables import QUOTES
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.rows import make_daily_quotes, make_export_file, make_dataframe, quote


def test_merge_upserts_only_header_columns_and_quarantines_invalid_lines(
    spark, tmp_path
):
    quotes = make_dataframe(
        spark,
        "stock_quotes",
        [quote("AAAA3", None, 10.0, id=1, currency="BRL", marketCap=5.0)],
    )
    bronze = open_table(spark, str(tmp_path / "bronze")).overwrite(
        with_lake_types(quotes, QUOTES)
    )
    quarantine = open_table(spark, str(tmp_path / "quarantine"))
    csv_text = "id,symbol,currency,regularMarketPrice\n1,AAAA3,USD,1\n1,AAAA3,,11\n2,BBBB4,BRL,2\n\n3,CCCC3\n,DDDD3,BRL,4\n"
    export_files = make_dataframe(
        spark, "export_files", [make_export_file("stock_quotes", csv_text)]
    )
    for _ in range(2):
        merged_df = merge_export(
            bronze, QUOTES, parse_export_lines(export_files), quarantine
        )
        assert_rows_equal(
            merged_df.select("id", "currency", "regularMarketPrice", "marketCap"),
            [(1, None, 11.0, 5.0), (2, "BRL", 2.0, None)],
        )
    assert bronze.read().columns == QUOTES.columns
    assert_rows_equal(
        quarantine.read().select("line_no", "fault", "line"),
        [(6, "cell_count", "3,CCCC3"), (7, "required", ",DDDD3,BRL,4")],
    )


def test_apply_dividend_revisions_is_idempotent(spark, odd_dir, tmp_path):
    dividends, responses, stock = read_inputs(
        spark, odd_dir, "stock_dividends", "dividend_responses", "stock"
    )
    table = open_table(spark, str(tmp_path)).overwrite(deduplicate_dividends(dividends))
    first_run_df = apply_dividend_revisions(table, responses, stock)
    second_run_df = apply_dividend_revisions(table, responses, stock)
    assert_rows_equal(
        second_run_df.select("symbol", "paymentDate", "amount"),
        to_sorted_rows(first_run_df.select("symbol", "paymentDate", "amount")),
    )


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    quotes = read_input(spark, odd_dir, "stock_quotes")
    history = open_table(spark, str(tmp_path)).overwrite(quotes)
    assert (
        sum(row.copies for row in compact_quotes(history).collect()) == quotes.count()
    )
    deduplicated_rows = to_sorted_rows(history.read())
    assert {row.copies for row in compact_quotes(history).collect()} == {1}
    assert to_sorted_rows(history.read()) == deduplicated_rows
    assert set(deduplicated_rows) < set(to_sorted_rows(quotes))


@pytest.mark.parametrize(
    ("broadcast_ids", "expected"),
    [(2, 4), (1, 52)],
    ids=["few duplicates", "many duplicates"],
)
def test_compaction_shuffles_only_duplicated_quotes_within_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_ids, expected
):
    quotes = make_daily_quotes("AAAA3", range(50))
    duplicates = [quote("áaaa3 ", "2023-01-02 15:00:00"), quotes[1]]
    history = open_table(spark, str(tmp_path)).overwrite(
        make_dataframe(spark, "stock_quotes", quotes + duplicates)
    )
    first_per_group = quote_history.first_per_group
    shuffled_row_counts = []

    def spy_first_per_group(df, *args):
        shuffled_row_counts.append(df.count())
        return first_per_group(df, *args)

    monkeypatch.setattr(quote_history, "first_per_group", spy_first_per_group)
    monkeypatch.setattr(quote_history, "BROADCAST_IDS", broadcast_ids, raising=False)
    assert_rows_equal(
        compact_quotes(history).groupBy("copies").count(), [(1, 48), (2, 2)]
    )
    assert_rows_equal(
        history.read(), to_sorted_rows(make_dataframe(spark, "stock_quotes", quotes))
    )
    assert shuffled_row_counts == [expected]


def test_compaction_handles_null_keys_duplicate_ids_and_empty_table(spark, tmp_path):
    time_text = "2023-01-02T15:00:00Z"
    quote_time = datetime(2023, 1, 2, 15)
    rows = [
        (1, None, time_text),
        (2, None, time_text),
        (3, "A", time_text),
        (3, "A", None),
        (4, "", "N/A"),
        (4, "", None),
    ]
    rows += [
        (None, "B", time_text),
        (5, "B", time_text),
        (None, "C", None),
        (None, "C", None),
        (None, "D", time_text),
        (6, "E", time_text),
    ]
    quotes = make_dataframe(
        spark,
        "stock_quotes",
        [quote(symbol, time, id=quote_id) for quote_id, symbol, time in rows],
    )
    history = open_table(spark, str(tmp_path)).overwrite(quotes)
    assert_rows_equal(
        compact_quotes(history).select("id", "quote_time", "copies"),
        [
            (1, quote_time, 2),
            *[(3, quote_time, 1), (3, None, 1)] * 2,
            (4, None, 2),
            (6, quote_time, 1),
        ],
    )
    assert_rows_equal(
        history.read().select("id", "symbol"),
        [
            (1, None),
            (3, "A"),
            (3, "A"),
            (4, ""),
            (None, "B"),
            (None, "C"),
            (None, "D"),
            (6, "E"),
        ],
    )
    empty_df = compact_quotes(history.overwrite(quotes.limit(0)))
    assert (empty_df.columns, empty_df.count()) == (
        [*QUOTES.columns, "quote_time", "copies"],
        0,
    )


def test_repeated_refresh_appends_late_quotes_once_without_rewriting_files(
    spark, tmp_path
):
    history = DailyQuoteHistory(spark, str(tmp_path))
    history.rebuild(
        make_dataframe(
            spark,
            "stock_quotes",
            [quote("A", "2023-01-02T15:00:00Z"), quote("A", "2023-01-03T15:00:00Z")],
        )
    )
    existing_files = set(history.table.read().inputFiles())
    for _ in range(2):
        history.add(
            make_dataframe(
                spark,
                "stock_quotes",
                [quote("B", "2023-01-03T01:00:00Z"), quote("B", None)],
            ),
            "late",
        )
    expected = [
        ("2023-01-02", 1, 2, 2, True),
        ("2023-01-03", 1, 1, 1, False),
        ("undated", 0, 1, 1, True),
    ]
    assert_rows_equal(history.effect_of("late"), expected)
    assert existing_files < set(history.table.read().inputFiles())
