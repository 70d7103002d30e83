"""Entity resolution of stock symbols to their issuers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.market.series import get_fundamentals_by_symbol
from quotemill.operators.components import connected_components
from quotemill.operators.joins import look_up
from quotemill.runtime import materialize, union_all


def group_by_issuer(
    stock: DataFrame, quotes: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Group symbols transitively by shared name or website, returning each with its group's minimum symbol and size.

    Symbols that share a match key link only to the minimum among them, so the edge count is linear, not quadratic.
    """
    symbol_names = materialize(
        union_all(
            [stock.select("symbol"), quotes.select("symbol", "longName")]
        ).distinct()
    )
    symbols = symbol_names.select("symbol").distinct()
    websites = get_fundamentals_by_symbol(indicators, "website").join(
        symbols, "symbol", "left_semi"
    )
    match_keys = union_all(
        [
            _extract_match_keys(symbol_names, "longName"),
            _extract_match_keys(websites, "website"),
        ]
    )

    symbol_bounds = match_keys.groupBy("kind", "clue").agg(
        F.min("symbol").alias("b"), F.max("symbol").alias("greatest")
    )
    edges = look_up(
        match_keys.withColumnRenamed("symbol", "a"),
        symbol_bounds.filter("b <> greatest"),
        ["kind", "clue"],
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "symbol")
    )
    groups = components.groupBy("component").agg(
        F.min("symbol").alias("issuer"), F.count("*").alias("members")
    )
    return symbols.join(
        look_up(components, groups, ["component"]), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("issuer", "symbol").alias("issuer"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )


def _extract_match_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(
        "symbol", F.lit(column).alias("kind"), F.lower(F.trim(column)).alias("clue")
    ).filter("clue <> ''")
