"""Build lake tables from SQL files that query named temporary views."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.folders import HadoopFolder
from quotemill.sources.lake import open_table

# Temporary view names are shared by all threads in a session, and steps run concurrently.
_view_lock = threading.RLock()


@contextmanager
def bound_views(
    spark: SparkSession, views: Mapping[str, str | DataFrame]
) -> Iterator[None]:
    """Register DataFrames or table paths as temporary views, and drop them on exit even if the block raises.

    Any existing temporary view with the same name is restored afterwards.
    """
    with _view_lock, ExitStack() as cleanup:
        for name, source in views.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                cleanup.callback(spark.table(name).createTempView, name)
            cleanup.callback(spark.catalog.dropTempView, name)
            df = (
                source
                if isinstance(source, DataFrame)
                else open_table(spark, source).read()
            )
            df.createOrReplaceTempView(name)
        yield


def query_views(
    spark: SparkSession, views: Mapping[str, str | DataFrame], statement: str
) -> DataFrame:
    """Run a Spark SQL query against ``views``. The result remains usable after the views are dropped."""
    with bound_views(spark, views):
        return spark.sql(statement)


def build_sql_table(
    spark: SparkSession,
    views: Mapping[str, str],
    sql_dir: str,
    target_dir: str,
    table_name: str,
    database: str | None = None,
) -> DataFrame:
    """Overwrite ``table_name`` with the result of ``<sql_dir>/<table_name>.sql``, merging schemas.

    If ``database`` is given, the table is also published there. Returns the table's updated contents.
    """
    statement = HadoopFolder(spark, sql_dir).read_text(f"{table_name}.sql")
    table = open_table(spark, f"{target_dir}/{table_name}").overwrite(
        query_views(spark, views, statement)
    )
    return table.publish(f"{database}.{table_name}") if database else table.read()
