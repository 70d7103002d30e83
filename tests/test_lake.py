import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.runtime import create_local_dataframe, generate_unique_label
from quotemill.sources.lake import (
    TABLE_FORMAT_CONFIG_KEY,
    SchemaConflictError,
    open_table,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return open_table(spark, str(tmp_path / "table")).overwrite(
        create_local_dataframe(spark, [(1, "first")], "id int, old string")
    )


def test_overwrite_merges_schema(spark, table):
    table.overwrite(create_local_dataframe(spark, [(2.5, 2)], "new double, ID int"))
    assert table.read().columns == ["id", "old", "new"]
    assert_rows_equal(open_table(spark, table.path).read(), [(2, None, 2.5)])
    assert_rows_equal(spark.read.parquet(table.location), [(2, None, 2.5)])


def test_overwrite_rejects_type_conflict(spark, table):
    with pytest.raises(SchemaConflictError, match="old"):
        table.overwrite(create_local_dataframe(spark, [(2, 1.0)], "id int, old double"))
    assert_rows_equal(table.read(), [(1, "first")])


def test_failed_write_leaves_table_intact_and_writable(table):
    with pytest.raises((PySparkException, Py4JJavaError), match="disk on fire"):
        table.overwrite(
            table.read().withColumn(
                "old", F.raise_error(F.lit("disk on fire")).cast("string")
            )
        )
    assert_rows_equal(table.read(), [(1, "first")])
    assert_rows_equal(
        table.overwrite(table.read().withColumn("id", F.col("id") + 1)).read(),
        [(2, "first")],
    )


def test_read_snapshot_is_isolated_from_overwrite(table):
    snapshot_df = table.read()
    assert_rows_equal(table.overwrite(snapshot_df.limit(0)).read(), [])
    assert_rows_equal(snapshot_df, [(1, "first")])


def test_create_is_noop_for_existing_table(spark, table, tmp_path):
    assert not table.create("other string")
    assert_rows_equal(table.read(), [(1, "first")])
    new_table = open_table(spark, str(tmp_path / "missing"), ["part"])
    assert new_table.create("id int, part string")
    assert new_table.read().columns == ["id", "part"]


def test_unversioned_dataset_is_read_only(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    unversioned_table = open_table(spark, str(tmp_path / "plain"))
    with pytest.raises(FileExistsError):
        unversioned_table.create("id bigint")
    assert unversioned_table.read().count() == 3


def test_replace_partitions_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    table = open_table(spark, str(tmp_path), ["part"])
    table.replace_partitions(
        create_local_dataframe(spark, [(1, "01"), (2, "02")], "id int, part string")
    )
    untouched_files = {path for path in table.read().inputFiles() if "part=01" in path}
    for _ in range(2):
        table.replace_partitions(
            create_local_dataframe(
                spark, [(3, "02", "x")], "id int, part string, added string"
            )
        )
    assert_rows_equal(
        table.read().select("id", "part", "added"), [(1, "01", None), (3, "02", "x")]
    )
    assert untouched_files < set(table.read().inputFiles())
    assert table.publish(f"{generate_unique_label()}.parts").count() == 2


def test_reopened_table_retains_partition_columns(spark, tmp_path):
    df = create_local_dataframe(spark, [(1, "a"), (2, "b")], "id int, part string")
    open_table(spark, str(tmp_path), ["part"]).create(df.schema)
    reopened = open_table(spark, str(tmp_path)).overwrite(df)
    assert_rows_equal(
        reopened.replace_partitions(
            df.selectExpr("9 AS id", "'a' AS part").limit(1)
        ).read(),
        [(2, "b"), (9, "a")],
    )
    with pytest.raises(ValueError, match="partitioned by"):
        open_table(spark, str(tmp_path), ["id"]).replace_partitions(df)


def test_publish_updates_catalog_table_and_is_not_shadowed_by_temp_view(spark, table):
    table_name = f"{generate_unique_label()}.shadowed"
    spark.range(9).createOrReplaceTempView("shadowed")
    table.publish(table_name)
    assert_rows_equal(
        table.overwrite(table.read().withColumn("id", F.lit(7))).publish(table_name),
        [(7, "first")],
    )
    table.overwrite(
        create_local_dataframe(spark, [(2, True)], "id int, `odd {name}` boolean")
    ).publish(table_name)
    assert_rows_equal(spark.table(table_name), [(2, None, True)])


def test_publish_does_not_drop_managed_table(spark, table):
    table_name = f"default.{generate_unique_label()}"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="managed"):
        table.publish(table_name)
    assert spark.table(table_name).count() == 3


def test_table_format_is_read_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TABLE_FORMAT_CONFIG_KEY, "orc")
    assert (
        session.read.orc(
            open_table(session, str(tmp_path)).overwrite(session.range(3)).location
        ).count()
        == 3
    )
    session.conf.set(TABLE_FORMAT_CONFIG_KEY, "xml")
    with pytest.raises(ValueError, match="xml"):
        open_table(session, str(tmp_path))


def test_only_versions_older_than_current_are_superseded(spark, tmp_path):
    table = open_table(spark, str(tmp_path / "table"))
    previous_locations = [
        table.overwrite(spark.range(size)).location for size in (1, 2, 3)
    ][:-1]
    (tmp_path / "table/v000004").mkdir()
    assert table.superseded_versions() == previous_locations
