"""Dashboard views: stock overview, daily leaderboards and market breadth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.values import positive_or_null
from quotemill.market.series import (
    symbol_day_window,
    closes,
    get_fundamentals_by_symbol,
    get_latest_quotes,
    get_paid_dividends,
    priced,
)


def build_stock_overview(
    stocks: DataFrame, quotes: DataFrame, indicators: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Join each listed stock to its latest price, fundamentals and dividend summary. All joins are one-to-one."""
    last_dividend = F.max(F.struct("paymentDate", "id", "amount")).alias("last")
    dividend_summary = (
        get_paid_dividends(dividends)
        .groupBy("symbol")
        .agg(F.count("*").alias("dividends"), last_dividend)
    )
    return (
        stocks.join(
            get_latest_quotes(priced(quotes), "longName", "price", "marketCap"),
            "symbol",
            "left",
        )
        .join(
            get_fundamentals_by_symbol(indicators, "sector", "dy", "recomendation"),
            "symbol",
            "left",
        )
        .join(dividend_summary, "symbol", "left")
        .selectExpr(
            "symbol",
            "longName AS name",
            "price",
            "marketCap",
            "quote_time",
            "sector",
            "dy",
            "recomendation",
            "zeroifnull(dividends) AS dividends",
            "last.paymentDate AS last_dividend_date",
            "last.amount AS last_dividend_amount",
        )
    )


def build_leaderboards(
    stocks: DataFrame, quotes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each day's top gainers, losers and most traded listed stocks. Each task shuffles only its local top N."""

    def build_entry(board: str, metric: Column) -> Column:
        return F.struct(F.lit(board).alias("board"), metric.alias("figure"))

    change_pct = F.col("regularMarketChangePercent")
    entries = F.array(
        build_entry("gainers", F.when(change_pct > 0, change_pct)),
        build_entry("losers", F.when(change_pct < 0, change_pct)),
        build_entry(
            "traded", F.col("close") * positive_or_null(F.col("regularMarketVolume"))
        ),
    )
    rank_window = Window.partitionBy("market_day", "board").orderBy(
        F.abs("figure").desc(), "symbol"
    )
    return (
        closes(quotes, "regularMarketChangePercent", "regularMarketVolume")
        .join(stocks, "symbol", "left_semi")
        .select("market_day", "symbol", "close", F.inline(entries))
        .filter("figure <> 0")
        .select(
            "market_day",
            "board",
            F.row_number().over(rank_window).alias("place"),
            "symbol",
            "close",
            "figure",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Count daily advancers, decliners and new 52-week highs and lows, and compute the advance-decline line."""
    prior_year_window = symbol_day_window().rangeBetween(-364, -1)
    close = F.col("close")
    daily_counts = (
        closes(quotes)
        .withColumns(
            {
                "previous": F.lag(close).over(symbol_day_window()),
                "high": F.max(close).over(prior_year_window),
                "low": F.min(close).over(prior_year_window),
            }
        )
        .groupBy("market_day")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(close > F.col("previous")).alias("advancers"),
            F.count_if(close < F.col("previous")).alias("decliners"),
            F.count_if(close == F.col("previous")).alias("unchanged"),
            F.count_if(close > F.col("high")).alias("new_highs"),
            F.count_if(close < F.col("low")).alias("new_lows"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per trading day.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("market_day")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)
