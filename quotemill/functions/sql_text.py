"""Quote Spark SQL identifiers and literals. On wide tables, one SQL expression builds far faster than many Columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, safely handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: Sequence[str]) -> Column:
    """Build an array column of string literals."""
    return F.expr(f"array({', '.join(map(literal, values))})")
