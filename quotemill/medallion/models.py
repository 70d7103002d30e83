"""Silver and gold table models, each defined as a function of its upstream tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.symbols import strip_suffix
from quotemill.operators.latest import get_latest_and_undated
from quotemill.tables import DIVIDENDS, INDICATORS

# Published column names. Downstream consumers depend on these exact spellings, including the typo.
BARE_SYMBOL = "symbol_wihtout_sa"
PROFILE_COLUMNS = ("shortName", "longName", "logourl")
SILVER_QUOTE_SOURCES = {
    "symbol": "symbol",
    "name": "longName",
    "shortName": "shortName",
    "currency": "currency",
    "marketCap": "marketCap",
    "price": "regularMarketPrice",
    "volume": "regularMarketVolume",
    "time": "regularMarketTime",
}
GOLD_QUOTE_COLUMNS = (
    "symbol",
    "regularMarketPrice",
    "regularMarketDayHigh",
    "regularMarketDayLow",
    "regularMarketVolume",
    "marketCap",
    "regularMarketOpen",
    "regularMarketChange",
    "regularMarketChangePercent",
    "regularMarketTime",
)


def listed_quotes(stock: DataFrame, quotes: DataFrame, *keep: str) -> DataFrame:
    """Return quotes for listed stocks, with columns renamed to the silver schema.

    The join has no broadcast hint because the stock table grows with the data. Spark broadcasts it automatically
    while it is small; beyond that, adaptive query execution splits the skewed partitions of hot symbols.
    """
    rename_exprs = [
        f"{source} AS `{name}`" for name, source in SILVER_QUOTE_SOURCES.items()
    ]
    return quotes.join(stock.select("symbol"), "symbol").selectExpr(
        *keep, *rename_exprs
    )


def with_bare_symbol(by_ticker: DataFrame) -> DataFrame:
    """Prepend a column holding the symbol without its exchange suffix, the join key for stocks and quotes."""
    return by_ticker.drop(BARE_SYMBOL).select(
        strip_suffix(F.col("symbol")).alias(BARE_SYMBOL), "*"
    )


def get_profiles_last_seen(quotes: DataFrame) -> DataFrame:
    """Return the ``last_seen`` time per symbol, names and logo. Quotes with null timestamps are grouped separately.

    Most quotes for a symbol share one profile, so partial aggregation reduces even hot keys before the shuffle.
    """
    by_profile = quotes.groupBy(
        "symbol", *PROFILE_COLUMNS, F.isnull("regularMarketTime").alias("undated")
    )
    return by_profile.agg(F.max("regularMarketTime").alias("last_seen")).drop("undated")


def build_stock_directory(stock: DataFrame, profile_history: DataFrame) -> DataFrame:
    """Left join listed stocks to their distinct latest and undated profiles. Stocks without a profile get nulls."""
    profiles = (
        get_latest_and_undated(profile_history, "symbol", "last_seen")
        .drop("last_seen")
        .distinct()
    )
    return stock.select("symbol").distinct().join(profiles, "symbol", "left")


def stock_profiles(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each listed stock with the names and logo from its latest and undated quotes, possibly in several rows."""
    return build_stock_directory(stock, get_profiles_last_seen(quotes))


def quote_history(quotes: DataFrame) -> DataFrame:
    """Select the dashboard columns from all quotes, including those for unlisted stocks."""
    return quotes.select(*GOLD_QUOTE_COLUMNS)


def fundamentals(silver_indicators: DataFrame) -> DataFrame:
    """Select company fundamentals with both the suffixed and bare symbol, excluding the staging id."""
    return silver_indicators.select(
        "symbol", BARE_SYMBOL, *INDICATORS.attribute_columns
    )


def dividend_history(silver_dividends: DataFrame) -> DataFrame:
    """Select dividends with both the suffixed and bare symbol, excluding the staging id."""
    return silver_dividends.select("symbol", BARE_SYMBOL, *DIVIDENDS.attribute_columns)


@dataclass(frozen=True)
class Model:
    """A derived table definition. ``build`` receives the tables named in ``inputs``, in order.

    A ``row_for_row`` model emits exactly one row per row of its single input, so the input's row count can be reused.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    row_for_row: bool = False


MODELS = {
    "silver.stocks_quotes": Model(
        listed_quotes, ("bronze.stock", "bronze.stock_quotes")
    ),
    "silver.stock_indicators": Model(
        with_bare_symbol, ("bronze.stock_indicators",), row_for_row=True
    ),
    "silver.stock_dividends": Model(
        with_bare_symbol, ("bronze.stock_dividends",), row_for_row=True
    ),
    "gold.stock": Model(stock_profiles, ("bronze.stock", "bronze.stock_quotes")),
    "gold.stock_quotes": Model(
        quote_history, ("bronze.stock_quotes",), row_for_row=True
    ),
    "gold.stock_indicators": Model(
        fundamentals, ("silver.stock_indicators",), row_for_row=True
    ),
    "gold.stock_dividends": Model(
        dividend_history, ("silver.stock_dividends",), row_for_row=True
    ),
}
