"""Spark SQL queries over a directory of input tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.sql_tables import bound_views, build_sql_table, query_views
from quotemill.runtime import generate_unique_label, new_scratch_path, union_all
from quotemill.sources.inputs import input_path
from quotemill.tables import STORED_TABLES

DEFINITIONS = f"file:{files('quotemill.plans') / 'definitions'}"

_CURRENCY_STATEMENT = """
    SELECT currency, count(*) AS quotes, count(DISTINCT symbol) AS symbols, max(regularMarketPrice) AS highest_price
    FROM stock_quotes
    GROUP BY currency
"""


def _resolve_view_paths(data_dir: str, *table_names: str) -> dict[str, str]:
    return {name: input_path(data_dir, name) for name in table_names}


def quotes_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count, distinct symbol count and highest price per currency, using an ad-hoc SQL query."""
    return query_views(
        spark, _resolve_view_paths(data_dir, "stock_quotes"), _CURRENCY_STATEMENT
    )


def view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table, queried through a temporary view."""
    views = _resolve_view_paths(data_dir, *[spec.name for spec in STORED_TABLES])
    with bound_views(spark, views):
        return union_all(
            spark.sql(
                f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
            )
            for name in views
        )


def dividend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the per-stock dividend summary table defined in ``dividend_summary.sql``."""
    views = _resolve_view_paths(data_dir, "stock", "stock_dividends")
    return build_sql_table(
        spark,
        views,
        DEFINITIONS,
        new_scratch_path(spark, "gold"),
        "dividend_summary",
        f"gold_{generate_unique_label()}",
    )
