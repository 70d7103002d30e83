"""User-defined tables that a :class:`~quotemill.medallion.lakehouse.Lakehouse` refreshes with its built-in tables."""

import re
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quotemill.medallion.models import Model
from quotemill.plans.sql_tables import query_views
from quotemill.sources.csv_types import parse_records_with_inferred_types
from quotemill.sources.folders import HadoopFolder
from quotemill.sources.raw_zone import read_folder_lines
from quotemill.tables import Field

EXAMPLE_DEFINITIONS = f"file:{files('quotemill.medallion') / 'examples'}"

_VIEW_DIRECTIVE_PATTERN = re.compile(
    r"^--\s*view\s+(\w+)\s*=\s*(\S+)\s*$", re.MULTILINE
)


def create_sql_model(
    spark: SparkSession, statement: str, views: Mapping[str, str]
) -> Model:
    """Create a model from a SQL query. ``views`` maps each view name in the query to its source ``layer.table``."""

    def build(*inputs: DataFrame) -> DataFrame:
        return query_views(spark, dict(zip(views, inputs, strict=True)), statement)

    return Model(build, tuple(views.values()))


def load_sql_models(spark: SparkSession, definitions_dir: str) -> dict[str, Model]:
    """Load a model from each ``<layer>.<table>.sql`` file in a directory.

    Each file declares its inputs in comment lines such as ``-- view quotes = silver.stocks_quotes``.
    """
    folder = HadoopFolder(spark, definitions_dir)
    statements = {
        name.removesuffix(".sql"): folder.read_text(name)
        for name in folder.names()
        if name.endswith(".sql")
    }
    return {
        name: create_sql_model(spark, sql, dict(_VIEW_DIRECTIVE_PATTERN.findall(sql)))
        for name, sql in statements.items()
    }


def create_csv_model(
    spark: SparkSession,
    path: str,
    declared_fields: Sequence[Field] = (),
    multiline: bool = False,
) -> Model:
    """Create a model that loads a directory of CSV files, inferring types for undeclared columns."""
    return Model(
        lambda: parse_records_with_inferred_types(
            read_folder_lines(spark, path, multiline), declared_fields
        ),
        (),
    )
