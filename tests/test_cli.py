import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from quotemill.runtime import generate_unique_label
from quotemill.sources.lake import open_table
from tests.comparison import assert_rows_equal
from tests.rows import make_arrow_table, quote, response, write_inputs

SPECIAL_CHARS_NAME = ' Alfa, "A"\nS\\A '


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def logs(tmp_path):
    write_inputs(
        tmp_path / "logs",
        listing_responses=[response({"stocks": ["AAAA3"]})],
        quote_responses=[
            response(
                {"results": [{"symbol": "AAAA3", "longName": SPECIAL_CHARS_NAME}]},
                symbol="AAAA3",
            )
        ],
    )


def test_chain_rerun_does_not_duplicate_quote_without_timestamp(spark, run, logs):
    database = generate_unique_label()
    for _ in range(2):
        assert (
            run(
                f"chain --logs @logs --staging @staging --raw @raw --lake @lake --database {database}"
            )
            == 0
        )
    assert spark.table(f"{database}.stock_quotes").count() == 1


def test_individual_commands_load_feed_responses_into_gold(spark, run, logs, tmp_path):
    (tmp_path / "names.sql").write_text("SELECT longName FROM stock")
    database = generate_unique_label()
    assert run("ingest --logs @logs --staging @staging") == 0
    assert run("export --staging @staging --raw @raw") == 0
    assert run(f"refresh --raw @raw --lake @lake --database {database}") == 0
    assert (
        run(
            "sql-table names --definitions @ --view stock=@lake/gold/stocks/stock --to @marts"
        )
        == 0
    )
    assert run("cut stock_quotes symbol longName --raw @raw --to @clean") == 0
    assert_rows_equal(
        spark.table(f"{database}.stock"), [("AAAA3", None, SPECIAL_CHARS_NAME, None)]
    )
    assert_rows_equal(
        open_table(spark, str(tmp_path / "marts/names")).read(), [(SPECIAL_CHARS_NAME,)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "clean")), [("AAAA3", SPECIAL_CHARS_NAME)]
    )


@pytest.mark.parametrize("option", ["", "--keep-going"])
def test_failed_step_returns_nonzero_exit_code(run, option):
    assert run(f"refresh --raw @nowhere --lake @lake {option}") == 1


def test_query_writes_result_to_parquet(spark, run, odd_dir, tmp_path):
    assert run(f"query stock_tickers --data {odd_dir} --to @result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 21


def test_stream_processes_available_input_files(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("stock_quotes", [quote("A", "2024-04-01T15:00:00Z")]),
        tmp_path / "inbox/1.parquet",
    )
    assert run("stream bars --inbox @inbox --to @bars --checkpoint @progress") == 0
    assert_rows_equal(
        open_table(spark, str(tmp_path / "bars")).read().select("symbol", "quotes"),
        [("A", 1)],
    )
    with pytest.raises(SystemExit, match="needs --stock"):
        run("stream silver-quotes --inbox @inbox --to @silver --checkpoint @other")


def test_convert_and_cut_accept_any_raw_directory(spark, run, tmp_path, capsys):
    (tmp_path / "raw/rates").mkdir(parents=True)
    (tmp_path / "raw/rates/2024.csv").write_text("currency,rate\nUSD,5.01\n")
    for _ in range(2):
        assert run("convert rates --raw @raw --to @bronze") == 0
    assert run("cut rates rate --raw @raw --to @clean") == 0
    assert run("superseded @bronze/csv-rates") == 0
    assert capsys.readouterr().out.endswith("csv-rates/v000001\n")
    assert_rows_equal(
        open_table(spark, str(tmp_path / "bronze/csv-rates")).read(), [("USD", 5.01)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "clean")), [(5.01,)])
