"""Test that the end-to-end pipeline reports accurate row counts for every table without redundant count actions."""

import pytest

from quotemill.ingest.replication import read_export
from quotemill.ingest.staging import Staging
from quotemill.maintenance.quote_history import compact_quotes
from quotemill.medallion.bronze import staged_source
from quotemill.medallion.end_to_end import run_pipeline
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.runtime import generate_unique_label
from quotemill.sources.inputs import read_input
from quotemill.tables import QUOTES, STORED_TABLES
from tests.rows import make_dataframe, quote, response, write_inputs


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), generate_unique_label())


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    """Seed the quote history with a duplicate row and a row that is null except for its id. Other tables are empty."""
    duplicate_row = quote("AAAA3", "2023-01-02T15:00:00Z", shortName="two\nlines")
    staging = Staging(spark, str(tmp_path / "staging"))
    staging.start_from(
        {
            QUOTES: make_dataframe(
                spark,
                QUOTES.name,
                [duplicate_row, duplicate_row, quote(None, None, None)],
            )
        }
    )
    return staging


@pytest.fixture
def logs(tmp_path) -> str:
    return write_inputs(
        tmp_path / "logs",
        listing_responses=[response({"stocks": ["AAAA3", "BBBB4"]})],
        dividend_responses=[
            response(ticker="AAAA3.SA", dates=["NaT"], amounts=[1.0], run_id=2)
        ],
    )


@pytest.mark.parametrize("by_run", [False, True], ids=["one load", "by run"])
def test_exports_and_row_preserving_tables_skip_count_action(
    spark, logs, staging, lake, tmp_path, monkeypatch, by_run
):
    raw_root = str(tmp_path / "raw")
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count
    counted_steps = set()

    def count_spy(df):
        counted_steps.add(spark.sparkContext.getLocalProperty("spark.job.description"))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    row_counts = {
        result.step: result.rows
        for result in run_pipeline(logs, staging, raw_root, lake, by_run=by_run)
    }
    tables = {
        f"raw.{spec.name}": read_export(spark, raw_root, spec) for spec in STORED_TABLES
    }
    tables |= {name: lake.read(name) for name in lake.models}
    assert {name: row_counts[name] for name in tables} == {
        name: original_count(df) for name, df in tables.items()
    }
    assert counted_steps & tables.keys() == {"silver.stocks_quotes", "gold.stock"}


def test_export_recounts_table_modified_since_last_load(logs, staging, lake, tmp_path):
    def run_and_get_export_count() -> int:
        results = run_pipeline(logs, staging, str(tmp_path / "raw"), lake, by_run=True)
        return next(
            result.rows for result in results if result.step == "raw.stock_quotes"
        )

    assert run_and_get_export_count() == 3
    compact_quotes(staging.table(QUOTES))
    assert run_and_get_export_count() == 2


def test_resumed_refresh_does_not_reuse_stale_row_counts(spark, odd_dir, lake):
    source = staged_source(lambda spec: read_input(spark, odd_dir, spec.name))
    lake.refresh(source, "nightly", layers=["bronze"])
    lake.write("bronze.stock_quotes", lake.read("bronze.stock_quotes").limit(2))
    assert {result.step: result.rows for result in lake.refresh(source, "nightly")}[
        "gold.stock_quotes"
    ] == 2
