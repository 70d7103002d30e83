"""Check every query that has reference SQL against DuckDB, using the sample and edge-case datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from quotemill.ingest import sql as ingest_sql
from quotemill.reports import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()

# Reference queries that omit implementation-dependent columns: generated ids and messages.
PARTIAL_SQL_CASES = {
    "ingest_symbols": (ingest_sql.LOADED_SYMBOLS_SQL, ["id"]),
    "ingest_quotes": (ingest_sql.APPENDED_QUOTES_SQL, ["id"]),
    "ingest_indicators": (ingest_sql.RELOADED_INDICATORS_SQL, ["id"]),
    "ingest_dividends": (ingest_sql.APPENDED_DIVIDENDS_SQL, ["id"]),
    "numbered_dividends": (ingest_sql.UNSTORED_DIVIDENDS_SQL, ["id"]),
    "collect_rejects": (ingest_sql.REJECT_STAGES_SQL, ["reason", "payload"]),
}


def _get_reference_sql(query_name: str) -> str | None:
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), f"{query_name.upper()}_SQL", None)


SQL_CASES = {
    name: (_get_reference_sql(name), []) for name in QUERIES if _get_reference_sql(name)
} | PARTIAL_SQL_CASES


@pytest.fixture(scope="module")
def comparisons(request, spark, split_spark, data_root, odd_dir):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    inputs = {
        "sample": (spark, str(data_root / "sf0.01")),
        "odd": (split_spark, odd_dir),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        reference_sql, ignored_columns = SQL_CASES[name]
        assert_matches_sql(
            QUERIES[name](session, data_dir).drop(*ignored_columns),
            data_dir,
            reference_sql,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_reference_sql(
    comparisons: dict[tuple[str, str], Future], name, tables
):
    comparisons[name, tables].result()
