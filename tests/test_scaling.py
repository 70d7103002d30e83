"""Test physical plan properties that only matter on large or skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.ingest import intake
from quotemill.ingest.feeds import FEEDS, PER_STOCK_FEEDS
from quotemill.ingest.queries import create_staging_copy
from quotemill.market import queries as market
from quotemill.market.prices import build_daily_bars
from quotemill.market.series import closes
from quotemill.medallion.bronze import export_log_source
from quotemill.medallion.models import listed_quotes, stock_profiles
from quotemill.operators import keys
from quotemill.operators.joins import look_up
from quotemill.operators.keys import get_rows_to_insert, deduplicate
from quotemill.runtime import get_shared_dir
from quotemill.sources.inputs import read_input, read_inputs
from quotemill.tables import QUOTES
from tests.comparison import assert_rows_equal
from tests.rows import make_daily_quotes, response, write_inputs


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def quotes(spark, odd_dir):
    return read_input(spark, odd_dir, "stock_quotes")


def parse_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_closes_prune_columns_push_down_price_filter_and_parse_timestamps_once(
    plan_of, quotes
):
    plan = plan_of(closes(quotes))
    assert parse_scanned_columns(plan) == [
        {"id", "symbol", "regularMarketPrice", "regularMarketTime"}
    ]
    assert "GreaterThan(regularMarketPrice,0.0)" in plan
    assert plan.count("as timestamp)") == 1


def test_closes_and_daily_bars_avoid_sorting(plan_of, quotes):
    assert "Sort" not in plan_of(closes(quotes, "marketCap"))
    assert "Sort" not in plan_of(build_daily_bars(quotes))


def test_stock_profiles_scan_quotes_once(spark, plan_of, odd_dir):
    plan = plan_of(
        stock_profiles(*read_inputs(spark, odd_dir, "stock", "stock_quotes"))
    )
    assert parse_scanned_columns(plan) == [
        {"symbol"},
        {"symbol", "shortName", "longName", "logourl", "regularMarketTime"},
    ]


def test_incremental_load_scans_only_key_columns_of_existing_rows(plan_of, quotes):
    assert set(QUOTES.key) in parse_scanned_columns(
        plan_of(get_rows_to_insert(quotes, quotes, QUOTES.key, ["id"]))
    )


def test_deduplicate_and_top_movers_apply_window_group_limit_before_shuffle(
    spark, plan_of, quotes, odd_dir
):
    assert "row_number(), 1, Partial" in plan_of(deduplicate(quotes, "id"))
    assert "row_number(), 10, Partial" in plan_of(market.top_movers(spark, odd_dir))


def test_parsing_avoids_python_udfs(spark, plan_of, odd_dir):
    parsed_dfs = [feed.rules(read_input(spark, odd_dir, feed.log)) for feed in FEEDS]
    for df in [
        *parsed_dfs,
        export_log_source(read_input(spark, odd_dir, "export_files"))(QUOTES),
    ]:
        assert not re.search("EvalPython|InPandas|InArrow", plan_of(df))


@pytest.mark.parametrize(
    "join",
    [
        lambda quotes, stock: listed_quotes(stock, quotes),
        lambda quotes, _: look_up(quotes, quotes.groupBy("symbol").count(), ["symbol"]),
    ],
    ids=["with stocks", "with their own aggregate"],
)
def test_joins_split_skewed_partitions(spark, plan_of, odd_dir, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    quotes, stock = read_inputs(session, odd_dir, "stock_quotes", "stock")
    joined_df = join(
        quotes.withColumn(
            "symbol", F.expr("if(id % 20 = 0, symbol, 'HOTT3')")
        ).repartition(4),
        stock,
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_bronze_tables_do_not_rescan_export_log(spark, plan_of, odd_dir):
    plan = plan_of(
        export_log_source(read_input(spark, odd_dir, "export_files"))(QUOTES)
    )
    assert "export_files" not in plan
    assert re.search(r"PartitionFilters: \[isnotnull\(slot", plan)


@pytest.mark.parametrize(
    ("broadcast_ids", "expected"), [(2, 7), (1, 55)], ids=["few copies", "many copies"]
)
def test_staging_copy_shuffles_only_duplicates_when_within_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_ids, expected
):
    history = make_daily_quotes("AAAA3", range(50))
    history.append(history[0] | {"id": None})
    data_dir = write_inputs(
        tmp_path / "tables", stock_quotes=[*history, *history[-3:], history[-2]]
    )
    first_per_group = keys.first_per_group
    shuffled_row_counts = []

    def spy_first_per_group(df, *args):
        shuffled_row_counts.append(df.count())
        return first_per_group(df, *args)

    monkeypatch.setattr(keys, "first_per_group", spy_first_per_group)
    monkeypatch.setattr(keys, "BROADCAST_IDS", broadcast_ids)
    staged_df = create_staging_copy(spark, data_dir, QUOTES).read(QUOTES)
    assert_rows_equal(
        staged_df.select("id", "symbol"),
        [(row["id"], row["symbol"]) for row in history],
    )
    assert shuffled_row_counts == [expected]


def test_new_response_detection_scans_previous_intakes_once(
    split_spark, plan_of, tmp_path, monkeypatch
):
    def make_logs(folder: str, *id_pairs: tuple[int | None, int | None]) -> intake.Logs:
        rows = [
            response(run_id=run_id, response_id=response_id)
            for run_id, response_id in id_pairs
        ]
        data_dir = write_inputs(
            tmp_path / folder, quote_responses=rows, dividend_responses=rows[:1]
        )
        return {
            feed: read_input(split_spark, data_dir, feed.log)
            for feed in PER_STOCK_FEEDS
        }

    store = intake.IntakeStore(split_spark, str(tmp_path / "intakes"))
    store.take_new(make_logs("first", (1, 1), (2, 1), (1, 2), (1, None)))
    materialize, plans = intake.materialize, []
    monkeypatch.setattr(
        intake, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    assert (
        store.take_new(
            make_logs("second", (1, 2), (3, 1), (1, None), (None, 3), (None, 3))
        )
        == 2
    )
    assert_rows_equal(
        store.taken(2),
        [
            ("dividend_responses", 1, 2),
            ("quote_responses", 1, None),
            ("quote_responses", None, 3),
        ],
    )
    assert parse_scanned_columns(plans[0]).count({"log", "response_id"}) == 1
    assert store.take_new(make_logs("third", (1, 2))) is None
