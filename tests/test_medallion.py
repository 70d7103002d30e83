from datetime import date

import pytest
from pyspark.errors import AnalysisException

from quotemill.medallion.bronze import (
    clean,
    export_log_source,
    raw_folder_source,
    with_lake_types,
)
from quotemill.medallion.csv_sets import (
    convert_datasets,
    describe_tables,
    read_folder_datasets,
    read_export_log_datasets,
)
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.medallion.models import stock_profiles
from quotemill.medallion.user_tables import (
    EXAMPLE_DEFINITIONS,
    create_csv_model,
    create_sql_model,
    load_sql_models,
)
from quotemill.plans.steps import StepFailed
from quotemill.runtime import generate_unique_label
from quotemill.sources.lake import SchemaConflictError
from quotemill.tables import QUOTES, STOCK
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.rows import make_export_file, make_dataframe, quote, stored

RAW_FILES = {
    "stock": "id,symbol\n1,AAAA3\n",
    "stock_quotes": "id,symbol,shortName\n1,AAAA3,Alfa\n",
    "stock_indicators": "id,symbol,beta\n1,AAAA3.SA,1.2\n",
    "stock_dividends": "id,symbol,paymentDate\n1,AAAA3.SA,2023-05-02\n",
}


def test_stock_profiles_keep_latest_and_undated_records(spark):
    earlier = "2023-01-02T12:00:00Z"
    later = "2023-01-03T12:00:00Z"
    name_history = [
        ("AAAA3", earlier, "A old"),
        ("AAAA3", later, "A new"),
        ("BBBB4", later, "B"),
        ("BBBB4", None, "B undated"),
        ("DDDD3", None, "D"),
        ("DDDD3", "N/A", "D"),
        ("EEEE3", later, "E one"),
        ("EEEE3", "2023-01-03 09:00:00", "E two"),
        ("GGGG3", earlier, "G"),
        ("GGGG3", later, None),
        ("ZZZZ3", later, "Z"),
    ]
    stock = make_dataframe(
        spark,
        "stock",
        [
            stored(symbol)
            for symbol in ("AAAA3", "BBBB4", "CCCC3", "DDDD3", "EEEE3", "GGGG3")
        ],
    )
    quotes = make_dataframe(
        spark,
        "stock_quotes",
        [quote(symbol, time, shortName=name) for symbol, time, name in name_history],
    )
    expected = [
        ("AAAA3", "A new"),
        ("BBBB4", "B"),
        ("BBBB4", "B undated"),
        ("CCCC3", None),
        ("DDDD3", "D"),
    ]
    expected += [("EEEE3", "E one"), ("EEEE3", "E two"), ("GGGG3", None)]
    assert_rows_equal(
        stock_profiles(stock, with_lake_types(quotes, QUOTES)).select(
            "symbol", "shortName"
        ),
        expected,
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), generate_unique_label())


def write_raw(root, **files):
    for table, csv_text in files.items():
        (root / "stocks" / table).mkdir(parents=True, exist_ok=True)
        (root / "stocks" / table / "export.csv").write_text(csv_text)


def test_refresh_preserves_column_dropped_from_source(spark, lake, tmp_path):
    write_raw(tmp_path, **RAW_FILES)
    lake.refresh(raw_folder_source(spark, str(tmp_path), infer_added=True))
    assert_rows_equal(lake.read("silver.stock_indicators").select("beta"), [(1.2,)])
    initial_inventory = to_sorted_rows(lake.inventory())

    write_raw(tmp_path, stock_indicators="symbol,id\nAAAA3.SA,1\n")
    lake.refresh(raw_folder_source(spark, str(tmp_path), infer_added=True))
    assert_rows_equal(
        lake.read("silver.stock_indicators").select("symbol_wihtout_sa", "beta"),
        [("AAAA3", None)],
    )
    assert_rows_equal(
        spark.table(f"{lake.database}.stock"), [("AAAA3", "Alfa", None, None)]
    )
    assert to_sorted_rows(lake.inventory()) == initial_inventory


def test_missing_source_aborts_refresh_unless_keep_going_is_set(spark, lake, tmp_path):
    write_raw(
        tmp_path,
        **{
            table: csv_text
            for table, csv_text in RAW_FILES.items()
            if table != "stock_dividends"
        },
    )
    source = raw_folder_source(spark, str(tmp_path))
    with pytest.raises(StepFailed, match="bronze.stock_dividends"):
        lake.refresh(source, "nightly")
    assert not lake.table("gold.stock").exists()

    incomplete_steps = {
        o.step: o.status
        for o in lake.refresh(source, "nightly", keep_going=True)
        if o.status != "built"
    }
    assert incomplete_steps == {
        "bronze.stock_dividends": "failed",
        "silver.stock_dividends": "skipped",
        "gold.stock_dividends": "skipped",
    }

    write_raw(tmp_path, stock_dividends=RAW_FILES["stock_dividends"])
    location = lake.table("gold.stock").location
    restarted_lake = Lakehouse(spark, lake.root, generate_unique_label())
    assert {
        outcome.step
        for outcome in restarted_lake.refresh(source, "nightly")
        if outcome.attempt == 3
    } == set(incomplete_steps)
    assert lake.table("gold.stock").location == location
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables(restarted_lake.database)
                if not table.isTemporary
            ]
        )
        == 4
    )


def test_clean_fails_on_missing_column_before_writing(spark, tmp_path):
    source = export_log_source(
        make_dataframe(
            spark, "export_files", [make_export_file("stock", RAW_FILES["stock"])]
        )
    )
    cleaned_df = clean(source, STOCK, ["symbol"], str(tmp_path / "clean"))
    with pytest.raises(AnalysisException, match="isin"):
        clean(source, STOCK, ["symbol", "isin"], str(tmp_path / "clean"))
    assert_rows_equal(cleaned_df, [("AAAA3",)])


def test_clean_casts_only_selected_columns_and_resolves_added_columns(spark, tmp_path):
    export_log = make_dataframe(
        spark,
        "export_files",
        [make_export_file("stock_quotes", "symbol,marketCap,Beta\nA,5,1.2\n")],
    )
    source = export_log_source(export_log)
    requested_specs = []
    cleaned_df = clean(
        lambda spec: requested_specs.append(spec) or source(spec),
        QUOTES,
        ["marketCap", "beta"],
        str(tmp_path),
    )
    assert_rows_equal(cleaned_df, [(5.0, "1.2")])
    assert requested_specs[0].attribute_columns == ["marketCap"]


def test_user_tables_build_in_dependency_order_and_skip_on_upstream_failure(
    spark, tmp_path
):
    write_raw(tmp_path, **RAW_FILES, splits="Symbol,ratio\nAAAA3,2\n")
    views = {"activity": "gold.activity", "splits": "bronze.splits"}
    user_tables = {
        "gold.weighted": create_sql_model(
            spark,
            "SELECT n * ratio AS n FROM activity JOIN splits USING (symbol)",
            views,
        ),
        "bronze.splits": create_csv_model(spark, str(tmp_path / "stocks/splits")),
        **load_sql_models(spark, EXAMPLE_DEFINITIONS),
    }
    lake = Lakehouse(
        spark, str(tmp_path / "lake"), generate_unique_label(), user_tables
    )
    lake.refresh(raw_folder_source(spark, str(tmp_path)))
    assert_rows_equal(spark.table(f"{lake.database}.weighted"), [(4,)])

    write_raw(
        tmp_path / "later",
        stock=RAW_FILES["stock"],
        stock_quotes="symbol\nAAAA3\nAAAA3\n",
    )
    lake.refresh(
        raw_folder_source(spark, str(tmp_path / "later")), "outage", keep_going=True
    )
    statuses = {
        outcome.step: outcome.status for outcome in lake.journal("outage").outcomes
    }
    assert (statuses["silver.quote_counts"], statuses["gold.weighted"]) == (
        "built",
        "skipped",
    )
    assert_rows_equal(lake.read("silver.quote_counts"), [("AAAA3", 2)])
    assert_rows_equal(lake.read("gold.weighted"), [(4,)])


@pytest.mark.parametrize(
    "reads, refusal",
    [
        ({"gold.a": "gold.b"}, "No step"),
        ({"gold.a": "gold.b", "gold.b": "gold.a"}, "cycle"),
        ({"gold.stock": "bronze.stock"}, "taken"),
    ],
)
def test_invalid_user_tables_are_rejected_before_writing(
    spark, tmp_path, reads, refusal
):
    user_tables = {
        name: create_sql_model(spark, "FROM input", {"input": upstream})
        for name, upstream in reads.items()
    }
    with pytest.raises(ValueError, match=refusal):
        Lakehouse(
            spark, str(tmp_path / "lake"), generate_unique_label(), user_tables
        ).refresh(raw_folder_source(spark, str(tmp_path)))
    assert not (tmp_path / "lake").exists()


def test_convert_datasets_infers_schema_and_preserves_table_on_schema_conflict(
    spark, tmp_path
):
    def convert_csv(csv_text: str):
        write_raw(tmp_path, events=csv_text)
        return convert_datasets(
            spark,
            read_folder_datasets(spark, str(tmp_path), ["stocks/events"]),
            str(tmp_path / "bronze"),
            {},
        )

    [table] = convert_csv(
        "Names,values,a.b,misfits\n1,2023-05-02,TRUE,7\n3000000000,,false,0.5\n"
    ).values()
    assert table.read().dtypes == [
        ("a.b", "boolean"),
        ("misfits", "double"),
        ("names", "bigint"),
        ("values", "date"),
    ]
    with pytest.raises(SchemaConflictError):
        convert_csv("names\nmany\n")
    assert_rows_equal(
        table.read(),
        [(True, 7.0, 1, date(2023, 5, 2)), (False, 0.5, 3_000_000_000, None)],
    )


def test_convert_datasets_handles_special_folder_names_and_empty_schemas(
    spark, tmp_path
):
    csv_by_folder = {
        "../up": "n\n0.0\n-0\n",
        "": "n\n",
        "a b*{c}%": "n\nx\n\n,\n",
        "nothing": "",
    }
    export_log = make_dataframe(
        spark,
        "export_files",
        [
            make_export_file("", text) | {"folder": name}
            for name, text in csv_by_folder.items()
        ],
    )
    column_stats = describe_tables(
        spark,
        convert_datasets(
            spark, read_export_log_datasets(export_log), str(tmp_path), {}
        ),
        {},
    )
    expected = [
        ("../up", "double", 2, 2, 1),
        ("", "string", 0, 0, 0),
        ("a b*{c}%", "string", 2, 1, 1),
    ]
    assert_rows_equal(column_stats.drop("column_name", "declared"), expected)
    assert len(list(tmp_path.iterdir())) == len(csv_by_folder)
