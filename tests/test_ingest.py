import json
from collections import Counter

import pytest

from quotemill.ingest import feeds
from quotemill.ingest import staging as staging_module
from quotemill.ingest.extract import extract_by_run
from quotemill.ingest.feeds import INDICATOR_FEED, QUOTE_FEED, SYMBOL_FEED, check_quotes
from quotemill.ingest.queries import collect_rejects
from quotemill.ingest.staging import Staging
from quotemill.maintenance.quote_history import compact_quotes
from quotemill.plans.journal import Journal
from quotemill.tables import INDICATORS, QUOTES, STOCK
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.odd_tables import TOKEN
from tests.rows import make_dataframe, response, stored, write_inputs

TIME = "2024-04-01T15:00:00Z"


def item(price, time=TIME, **overrides) -> dict:
    return {
        "symbol": "AAAA3",
        "regularMarketTime": time,
        "regularMarketPrice": price,
        **overrides,
    }


def quotes(*items, symbol="AAAA3", **columns) -> dict:
    return response({"results": items}, symbol=symbol, **columns)


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    staging = Staging(spark, str(tmp_path / "staging"))
    seed_rows = {
        STOCK: [stored("AAAA3"), stored("BBBB4")],
        INDICATORS: [stored("AAAA3.SA", sector="Old")],
    }
    staging.start_from(
        {
            spec: make_dataframe(spark, spec.name, rows)
            for spec, rows in seed_rows.items()
        }
    )
    assert staging.ensure_tables() == ["stock_quotes", "stock_dividends"]
    return staging


def load(staging, feed, label, *responses):
    staging.load(feed, make_dataframe(staging.spark, feed.log, list(responses)), label)


def test_symbol_load_assigns_higher_ids_and_is_idempotent(staging):
    initial_rows = to_sorted_rows(staging.read(STOCK))
    for label in ("first", "again"):
        load(
            staging,
            SYMBOL_FEED,
            label,
            response({"stocks": ["aaaa3", "NEWW3", "NEWW3F", "neww3 "]}),
        )
    [(new_id, symbol)] = set(to_sorted_rows(staging.read(STOCK))) - set(initial_rows)
    assert symbol == "NEWW3"
    assert new_id > max(initial_rows)[0]


def test_load_keeps_first_valid_quote_and_reinserts_undated_quotes_only_for_new_label(
    staging,
):
    quote_response = quotes(item("abc"), item(10), item(11), item(5, time=None))
    for label, prices in [
        ("first", [5.0, 10.0]),
        ("first", [5.0, 10.0]),
        ("second", [5.0, 5.0, 10.0]),
    ]:
        load(staging, QUOTE_FEED, label, quote_response)
        assert_rows_equal(
            staging.read(QUOTES).select("regularMarketPrice"),
            [(price,) for price in prices],
        )
    assert staging.read(QUOTES).select("id").distinct().count() == 3
    assert staging.read_rejects().count() == 2


def test_check_quotes_optionally_ignores_unknown_keys(spark):
    responses = make_dataframe(spark, QUOTE_FEED.log, [quotes(item(10, priceToBook=2))])
    assert_rows_equal(
        check_quotes(responses).select("reject.reason"),
        [("unknown keys: pricetobook",)],
    )
    assert_rows_equal(
        check_quotes(responses, ignore_unknown_keys=True).selectExpr("reject IS NULL"),
        [(True,)],
    )


@pytest.mark.parametrize(
    ("newest", "expected"),
    [
        ({"body": {"sector": "New"}}, [("BBBB4.SA", "New")]),
        ({"body": {"sector": None}}, []),
        ({"fetch_error": "timed out"}, [("AAAA3.SA", "Old")]),
    ],
    ids=["replaced", "emptied by a blank answer", "kept through an outage"],
)
def test_indicator_snapshot_uses_latest_run(staging, newest, expected):
    stale_response = response({"sector": "Stale"}, run_id=1, ticker="AAAA3.SA")
    load(
        staging,
        INDICATOR_FEED,
        "load",
        stale_response,
        response(run_id=2, ticker="BBBB4.SA", **newest),
    )
    assert_rows_equal(staging.read(INDICATORS).select("symbol", "sector"), expected)


def test_rejects_include_reason_and_redact_token(spark, odd_dir):
    rejects = collect_rejects(spark, odd_dir).collect()
    assert all(reject.reason and reject.payload is not None for reject in rejects)
    assert TOKEN not in str(rejects)
    assert {reject.stage for reject in rejects if "token hidden" in reject.payload} == {
        "transport",
        "response",
        "item_error",
    }


@pytest.fixture
def two_runs(tmp_path) -> str:
    """Write response logs for two runs, with BBBB4 first listed in the second run."""
    return write_inputs(
        tmp_path / "logs",
        listing_responses=[
            response({"stocks": ["AAAA3"]}),
            response({"stocks": ["BBBB4"]}, run_id=2),
        ],
        quote_responses=[
            quotes(item(1), item(2, time=None)),
            quotes(item(3, symbol="BBBB4"), symbol="BBBB4"),
            quotes(
                item(4),
                item(5, time=None),
                item(6, symbol="BBBB4"),
                symbol="BBBB4",
                run_id=2,
            ),
        ],
        indicator_responses=[response({"sector": "Finance"}, ticker="AAAA3.SA")],
    )


def test_retry_after_failure_between_write_and_journal_entry_adds_no_duplicates(
    spark, two_runs, tmp_path
):
    class FailingJournal(Journal):
        def record(self, outcome):
            if outcome.step == "run2.stock_quotes":
                raise InterruptedError
            super().record(outcome)

    staging_root = str(tmp_path / "staging")
    journal_path = str(tmp_path / "journal")
    with pytest.raises(InterruptedError):
        extract_by_run(
            two_runs, Staging(spark, staging_root), FailingJournal(spark, journal_path)
        )
    staging = Staging(spark, staging_root)
    assert staging.read(QUOTES).count() == 4

    runs = extract_by_run(two_runs, staging, Journal(spark, journal_path))
    assert {
        run_id: [outcome.rows for outcome in outcomes]
        for run_id, outcomes in runs.items()
    } == {
        1: [1, 2, 1, 0],
        2: [2, 4, 1, 0],
    }
    assert [
        outcome.step
        for outcomes in runs.values()
        for outcome in outcomes
        if outcome.attempt == 2
    ] == ["run2.stock_quotes"]
    prices = [
        row.regularMarketPrice for row in staging.read(QUOTES).orderBy("id").collect()
    ]
    assert (sorted(prices[:2]), sorted(prices[2:])) == ([1.0, 2.0], [5.0, 6.0])


def test_late_arriving_response_is_loaded_exactly_once(spark, staging, tmp_path):
    on_time_responses = {
        "quote_responses": [
            quotes(item(1), item(2, time=None)),
            quotes(fetch_error="timed out", run_id=2),
        ],
        "indicator_responses": [
            response({"sector": "New"}, run_id=2, ticker="AAAA3.SA")
        ],
    }
    late_responses = {
        "quote_responses": [quotes(item(3), item(4, time=None), item("bad"), minute=-5)]
        * 2,
        "indicator_responses": [
            response({"sector": "Stale"}, ticker="AAAA3.SA"),
            response("<html>", ticker="BBBB4.SA"),
            response({"sector": "Late"}, run_id=2, ticker="BBBB4.SA"),
        ],
    }
    extract_by_run(write_inputs(tmp_path / "before", **on_time_responses), staging)
    logs_dir = write_inputs(
        tmp_path / "after",
        **{log: rows + late_responses[log] for log, rows in on_time_responses.items()},
    )
    for _ in range(2):
        extract_by_run(logs_dir, Staging(spark, staging.root))
        assert_rows_equal(
            staging.read(QUOTES).select("id", "regularMarketPrice"),
            [(1, 1.0), (2, 2.0), (3, 4.0)],
        )
        assert_rows_equal(
            staging.read(INDICATORS).select("sector"), [("New",), ("Late",)]
        )
        assert_rows_equal(
            staging.read_rejects().select("stage"),
            [("transport",), ("constraint",), ("response",)],
        )


def test_ids_follow_arrival_order_so_compaction_keeps_first_write(staging):
    originals = [item(1, f"2024-04-01T15:{minute:02d}:00Z") for minute in range(40)]
    local_time_duplicates = [
        item(2, f"2024-04-01 12:{minute:02d}:00") for minute in range(40)
    ]
    load(
        staging,
        QUOTE_FEED,
        "both",
        quotes(*local_time_duplicates, minute=1),
        quotes(*originals),
    )
    assert_rows_equal(
        compact_quotes(staging.table(QUOTES))
        .groupBy("regularMarketPrice", "copies")
        .count(),
        [(1.0, 2, 40)],
    )


def count_calls(monkeypatch, calls: Counter, module, name: str) -> None:
    original = getattr(module, name)

    def counting_wrapper(*args, **kwargs):
        calls[name] += 1
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, counting_wrapper)


def test_fast_path_skips_full_validation_for_clean_quotes_with_same_result(
    spark, monkeypatch
):
    def make_body(item_fields: str, envelope_fields: str = "") -> str:
        return f'{{"results":[{{"symbol":"AAAA3"{item_fields}}}]{envelope_fields}}}'

    fast_path_bodies = [
        json.dumps(
            {
                "took": "1ms",
                "error": None,
                "results": [item(0.1, longName='Ação "A" \\ /')],
            },
            indent=1,
        ),
        *[
            make_body(f',"marketCap":{number}')
            for number in ("null", "0", "-0.0", "1E-7", "9007199254740993", "-12.50e+3")
        ],
        *[
            make_body(f',"currency":"{text}"')
            for text in ("", " x ", "😀" * 10, r"\u0000\n")
        ],
    ]
    # Synthetic payloads, most of them deliberately malformed.
    slow_path_bodies = [
        *[
            make_body(f',"marketCap":{n}')
            for n in (
                "-0",
                "01",
                "1.",
                "1e999",
                "9" * 400,
                '"7"',
                '"NaN"',
                "NaN",
                "true",
            )
        ],
        *[
            make_body(f',"currency":{text}')
            for text in ("1", "{}", '"12345678901"', '"\t"', r'"\x"', r'"\ud83d"')
        ],
        *[
            make_body(extra)
            for extra in (
                ",",
                ',"symbol":"B"',
                ',"Currency":"x"',
                ',"error":false',
                ',"logourl":null' * 2,
            )
        ],
        *[
            make_body("", extra)
            for extra in (
                ",",
                ',"error":false',
                ',"results":1',
                r',"error":1',
                ',"corrupt":{}',
            )
        ],
        *[make_body("") + suffix for suffix in ("x", "{}")],
        *[
            '{"results":[{"symbol":null}]}',
            '{"results":[{}]}',
            '{"results":[]}',
            make_body('},{"symbol":"B"'),
            "",
            None,
        ],
    ]
    rows = [
        response(text, symbol="AAAA3") for text in fast_path_bodies + slow_path_bodies
    ]
    responses = make_dataframe(
        spark, QUOTE_FEED.log, [*rows, quotes(item(1), fetch_error="timed out")]
    )
    examine_quotes = feeds.examine_quotes
    validated_bodies = []

    def spy_examine_quotes(df, *args):
        validated_bodies.extend(
            row.body for row in df.filter("fetch_error IS NULL").collect()
        )
        return examine_quotes(df, *args)

    monkeypatch.setattr(feeds, "examine_quotes", spy_examine_quotes)
    assert sorted(map(repr, check_quotes(responses).collect())) == sorted(
        map(repr, examine_quotes(responses).collect())
    )
    assert set(validated_bodies) == set(slow_path_bodies)


def test_new_rows_are_materialized_before_assign_ids_reads_them_twice(
    staging, monkeypatch, capsys
):
    assign_ids = staging_module.assign_ids

    def explain_and_assign_ids(df, *args):
        df.explain()
        return assign_ids(df, *args)

    monkeypatch.setattr(staging_module, "assign_ids", explain_and_assign_ids)
    quote_response = quotes(
        item(1, time=None), item(2), item(3), item(1, time=None), item(4, symbol=None)
    )
    load(
        staging,
        QUOTE_FEED,
        "repeated",
        quote_response,
        quote_response,
        response(symbol=None),
    )
    load(staging, QUOTE_FEED, "empty")
    assert_rows_equal(
        staging.read(QUOTES).select("id", "regularMarketPrice"),
        [(1, 1.0), (2, 2.0), (3, 1.0)],
    )
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2
    assert not any(node in plans for node in ("FileScan", "Window", "Join"))
