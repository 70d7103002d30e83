"""Each stream stops and forgets its last batch as if it had crashed. It then gets late and repeated rows, and crashes
again in the middle of writing them."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.ingest.staging import Staging
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.runtime import generate_unique_label
from quotemill.sources.lake import LakeTable, open_table
from quotemill.streaming import loads, monitors
from quotemill.streaming.batches import (
    StreamSettings,
    replay_input,
    start_foreach_batch,
)
from quotemill.streaming.quote_ingestion import start_quote_ingestion
from quotemill.tables import INPUT_SCHEMAS, QUOTES
from tests.comparison import assert_rows_equal
from tests.rows import (
    make_arrow_table,
    make_export_file,
    make_dataframe,
    quote,
    response,
    stored,
    write_inputs,
)

EARLY = "2024-04-01T15:00:00Z"
LATE = "2024-04-01T15:59:59Z"


def make_failing_write(write: Callable, progress: Path) -> Callable:
    """From the second batch on, a table's write that gets as far as deleting what it replaces, and no further."""

    def write_halfway(table: LakeTable, rows) -> LakeTable:
        folder = Path(table.path.removeprefix("file:"))
        before = set(folder.rglob("*.*"))
        write(table, rows)
        if not (progress / "commits/0").exists() or folder.name.startswith("_"):
            return table
        for path in set(folder.rglob("*.*")) - before:
            path.unlink()
        raise InterruptedError("stopped in mid-commit")

    return write_halfway


@pytest.fixture
def run_twice(spark, tmp_path, monkeypatch) -> Callable:
    def run(name: str, start: Callable, first: list[dict], later: list[dict]) -> None:
        inbox = tmp_path / "inbox"
        progress = tmp_path / "progress"
        inbox.mkdir()

        def catch_up() -> None:
            start(
                spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(str(inbox)),
                StreamSettings(str(progress)),
            ).awaitTermination()

        pq.write_table(make_arrow_table(name, first), inbox / "first.parquet")
        catch_up()
        for record in (progress / "commits").iterdir():
            record.unlink()
        pq.write_table(
            make_arrow_table(name, later + first[:1]), inbox / "later.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="mid-commit"
        ):
            for write in (LakeTable.replace_partitions, LakeTable.overwrite):
                patch.setattr(
                    LakeTable, write.__name__, make_failing_write(write, progress)
                )
            catch_up()
        catch_up()

    return run


@pytest.fixture
def final_table(spark, run_twice, tmp_path) -> Callable:
    def run(name: str, start: Callable, first: list[dict], later: list[dict], *static):
        path = str(tmp_path / "table")
        run_twice(
            name,
            lambda stream, settings: start(stream, *static, path, settings),
            first,
            later,
        )
        return (
            open_table(spark, path).read().drop("batch", "period", "_opened", "_closed")
        )

    return run


@pytest.fixture
def stock(spark) -> loads.StockListingLoader:
    return lambda: make_dataframe(spark, "stock", [stored("A"), stored("B")])


def test_an_earlier_response_delivered_later_takes_over_its_key(
    spark, run_twice, stock, tmp_path
):
    def answer(minute: int, *priced_times: tuple) -> dict:
        items = [
            {"symbol": "A", "regularMarketTime": time, "regularMarketPrice": price}
            for price, time in priced_times
        ]
        return response({"results": items}, minute, symbol="A")

    staging = Staging(spark, str(tmp_path / "staging"))
    staging.start_from(
        {QUOTES: make_dataframe(spark, "stock_quotes", [quote("a", EARLY, 1.0)])}
    )
    run_twice(
        "quote_responses",
        lambda stream, settings: start_quote_ingestion(
            stream, stock, staging, settings
        ),
        [
            answer(9, (2, EARLY), (3, LATE), (4, None), ("bad", None)),
            answer(9, (6, "2024-04-01 13:00:00")),
        ],
        [answer(1, (5, LATE), (7, "soon"))],
    )
    quotes = staging.read(QUOTES)
    expected = [
        (EARLY, 1.0),
        (LATE, 5.0),
        (None, 4.0),
        ("2024-04-01 13:00:00", 6.0),
        ("soon", 7.0),
    ]
    assert_rows_equal(
        quotes.select("regularMarketTime", "regularMarketPrice"), expected
    )
    assert quotes.select("id").distinct().count() == 5
    assert staging.read_rejects().count() == 1


def test_each_file_is_loaded_once(spark, run_twice, tmp_path):
    bronze = loads.StreamingBronzeTables(spark, str(tmp_path / "bronze"))
    first = [make_export_file("stock", "id,symbol\n1,A\n1,A\n")]
    later = [
        make_export_file("stock", "symbol,batch\nB,x\n"),
        make_export_file("stock_quotes", ""),
    ]
    run_twice("export_files", bronze.start, first, later)
    assert_rows_equal(
        bronze.contents().drop("file_id"),
        [("stock", 2, 1, 1), ("stock", 1, 1, None), ("stock_quotes", 0, 0, None)],
    )


def test_silver_holds_each_id_once(final_table, stock):
    table = final_table(
        "stock_quotes",
        loads.start_silver_quotes,
        [quote("A", LATE, 1.0)],
        [quote("A", None, 2.0), quote("Z", LATE)],
        stock,
    )
    assert_rows_equal(table.select("price"), [(1.0,), (2.0,)])


def test_gold_remembers_the_latest_and_the_undated_profiles(
    spark, run_twice, stock, tmp_path
):
    lake = Lakehouse(spark, str(tmp_path / "lake"), generate_unique_label())
    run_twice(
        "stock_quotes",
        lambda stream, settings: loads.start_gold_stock(stream, stock, lake, settings),
        [
            quote("A", LATE, shortName="new"),
            quote("A", None, shortName="undated"),
            quote("B", EARLY, shortName="displaced"),
        ],
        [quote("A", EARLY, shortName="old"), quote("B", LATE, shortName="newer")],
    )
    assert_rows_equal(
        spark.table(f"{lake.database}.stock").select("symbol", "shortName"),
        [("A", "new"), ("A", "undated"), ("B", "newer")],
    )
    assert open_table(spark, str(tmp_path / "progress/profiles")).read().count() == 3


def test_a_late_quote_corrects_its_bar(final_table):
    first = [quote("A", LATE, 12.0), quote("B", LATE, 1.0)]
    bars = final_table(
        "stock_quotes", monitors.start_hourly_bars, first, [quote("A", EARLY, 10.0)]
    )
    hour = datetime(2024, 4, 1, 15)
    assert_rows_equal(
        bars,
        [("A", hour, 10.0, 12.0, 10.0, 12.0, 2), ("B", hour, 1.0, 1.0, 1.0, 1.0, 1)],
    )


def test_a_late_quote_updates_its_alert(final_table):
    first = quote("A", LATE, regularMarketChangePercent=-9.0)
    later = quote("A", EARLY, regularMarketChangePercent=-5.0)
    other = quote("B", EARLY, regularMarketChangePercent=5.0)
    alerts = final_table(
        "stock_quotes", monitors.start_price_alerts, [first, other], [later]
    )
    day = date(2024, 4, 1)
    time = datetime(2024, 4, 1, 15)
    assert_rows_equal(
        alerts,
        [
            ("A", day, "down", later["id"], time, -9.0),
            ("B", day, "up", other["id"], time, 5.0),
        ],
    )


def test_each_response_counts_once_in_three_periods(final_table):
    first = response(fetch_error="timed out", minute=5, symbol="A")
    later = response({"results": []}, symbol="A")
    health = final_table(
        "quote_responses", monitors.start_feed_health, [first], [later]
    )
    assert_rows_equal(
        health.drop("period_start"),
        [(1, 0, 0, False), (2, 1, 1, True), (2, 1, 1, True), (1, 1, 1, True)],
    )


def test_a_stream_with_a_new_checkpoint_neither_loses_nor_repeats_stored_rows(
    spark, stock, tmp_path
):
    first, second, third = (quote("A", LATE, price) for price in (1.0, 2.0, 3.0))
    for name, rows in {"old": [first, second], "new": [second, third]}.items():
        stream = replay_input(
            spark,
            write_inputs(tmp_path / name, stock_quotes=rows),
            "stock_quotes",
            batches=2,
        )
        settings = StreamSettings(str(tmp_path / f"{name}-progress"))
        loads.start_silver_quotes(
            stream, stock, str(tmp_path / "table"), settings
        ).awaitTermination()
    assert_rows_equal(
        open_table(spark, str(tmp_path / "table")).read().select("price"),
        [(1.0,), (2.0,), (3.0,)],
    )


def test_a_replay_comes_in_batches(spark, odd_dir, tmp_path):
    sizes = []
    stream = replay_input(spark, odd_dir, "stock")
    settings = StreamSettings(str(tmp_path))
    start_foreach_batch(
        stream, lambda batch, _: sizes.append(batch.count()), settings
    ).awaitTermination()
    assert sizes == [7, 7, 7]


def test_a_batch_neither_reads_nor_writes_the_periods_that_it_does_not_touch(
    spark, stock, tmp_path
):
    def deliver(name: str, time: str) -> None:
        answer = response(
            {"results": [{"symbol": "A", "regularMarketTime": time}]}, symbol="A"
        )
        inputs = write_inputs(
            tmp_path / name, stock_quotes=[quote("A", time)], quote_responses=[answer]
        )
        quotes, responses = (
            replay_input(spark, inputs, log, batches=2)
            for log in ("stock_quotes", "quote_responses")
        )
        first, second, third = (
            StreamSettings(f"{inputs}/progress{number}") for number in range(3)
        )
        for stream in (
            monitors.start_hourly_bars(quotes, f"{tables}/bars", first),
            loads.start_silver_quotes(quotes, stock, f"{tables}/silver", second),
            start_quote_ingestion(
                responses, stock, Staging(spark, f"{tables}/staging"), third
            ),
        ):
            stream.awaitTermination()

    tables = tmp_path / "tables"
    deliver("first", EARLY)
    files = list(tables.glob("**/*2024-04-01*/**/*.parquet"))
    # Deliberately corrupted, so that reading them would fail. Quote ingestion reads its history once, at its start.
    for path in files:
        if "staging" not in path.parts:
            path.write_bytes(b"not Parquet")
    contents = list(map(Path.read_bytes, files))
    deliver("later", "2024-05-02T15:00:00Z")
    assert len(files) == 4
    assert list(map(Path.read_bytes, files)) == contents


def test_a_stock_listed_in_mid_stream_gets_its_quotes(spark, tmp_path):
    stock = open_table(spark, str(tmp_path / "stock"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    arriving = spark.readStream.schema(INPUT_SCHEMAS["stock_quotes"]).parquet(
        str(inbox)
    )
    settings = StreamSettings(str(tmp_path / "progress"), interval="0 seconds")
    stream = loads.start_silver_quotes(
        arriving, stock.read, str(tmp_path / "silver"), settings
    )
    for symbol in ("A", "NEW"):
        stock.overwrite(make_dataframe(spark, "stock", [stored(symbol)]))
        make_dataframe(spark, "stock_quotes", [quote(symbol, LATE)]).write.mode(
            "append"
        ).parquet(str(inbox))
        stream.processAllAvailable()
    stream.stop()
    assert_rows_equal(
        open_table(spark, str(tmp_path / "silver")).read().select("symbol"),
        [("A",), ("NEW",)],
    )
