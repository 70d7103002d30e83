"""Audits of symbol and trading day coverage across tables, which no foreign key enforces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.symbols import strip_suffix
from quotemill.functions.times import read_time
from quotemill.market.series import symbol_day_window, dated
from quotemill.operators.ordered import assign_ordinals
from quotemill.runtime import materialize, union_all

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_PRECISION = 14


def compute_symbol_coverage(
    stock: DataFrame, quotes: DataFrame, indicators: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Summarize coverage for every symbol in any of the four tables. One aggregation replaces three joins."""
    base_symbol = strip_suffix(F.col("symbol")).alias("symbol")
    distinct_quotes = quotes.select(
        "symbol", F.col("id").alias("quote_id"), "regularMarketTime"
    ).distinct()
    combined_df = union_all(
        [
            stock.select("symbol", F.col("id").alias("stock_id")),
            distinct_quotes.withColumn(
                "quote_time", read_time(F.col("regularMarketTime"))
            ),
            indicators.select(base_symbol, F.col("id").alias("indicator_id")),
            dividends.select(base_symbol, F.col("id").alias("dividend_id")).distinct(),
        ]
    )
    return combined_df.groupBy("symbol").agg(
        (F.count("stock_id") > 0).alias("listed"),
        F.count("quote_id").alias("quotes"),
        (F.count("quote_id") - F.count("quote_time")).alias("undated_quotes"),
        F.max("quote_time").alias("last_quote_time"),
        (F.count("indicator_id") > 0).alias("has_indicators"),
        F.count("dividend_id").alias("dividends"),
    )


def find_quote_gaps(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find ranges of trading days with no quotes for each listed stock, after its first quoted day.

    Gaps are derived from consecutive quoted days, so the missing days never have to be generated.
    """
    quoted_days = materialize(dated(quotes).select("symbol", "market_day").distinct())
    # Safe to broadcast: one row per trading day.
    calendar = F.broadcast(assign_ordinals(quoted_days, "market_day"))

    def alias_calendar(ordinal_col: str, day_col: str) -> DataFrame:
        return calendar.select(
            F.col("ordinal").alias(ordinal_col), F.col("market_day").alias(day_col)
        )

    gap_end_ordinal = F.coalesce(
        F.lead("ordinal").over(symbol_day_window()) - 1, "last_ordinal"
    )
    return (
        quoted_days.join(stock, "symbol", "left_semi")
        .join(calendar, "market_day")
        .withColumns({"first": F.col("ordinal") + 1, "last": gap_end_ordinal})
        .filter("first <= last")
        .join(alias_calendar("first", "gap_start"), "first")
        .join(alias_calendar("last", "gap_end"), "last")
        .selectExpr(
            "symbol",
            "gap_start",
            "gap_end",
            "last - first + 1L AS missing_days",
            "last = last_ordinal AS is_open",
        )
    )


def estimate_active_symbols(quotes: DataFrame) -> DataFrame:
    """Estimate distinct quoted symbols per day, per month and overall. Only daily HyperLogLog sketches are shuffled."""
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_PRECISION).alias("sketch")
    day = F.col("market_day").cast("string")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("month"),
        F.substring_index(day, "-", 2),
        F.lit("all"),
        F.lit("all"),
    )
    return (
        dated(quotes)
        .groupBy("market_day")
        .agg(sketch)
        .select(F.explode(periods).alias("level", "period"), "sketch")
        .groupBy("period", "level")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("symbols"))
    )
