"""Sector and industry analytics. A sector can hold a third of all stocks, so none is sorted in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import add_suffix
from quotemill.functions.values import positive_or_null, is_positive
from quotemill.market.series import (
    symbol_day_window,
    closes,
    dated,
    get_fundamentals_by_symbol,
    get_latest_quotes,
    returns,
)
from quotemill.operators.ordered import compute_exact_median, compute_value_ranks
from quotemill.runtime import materialize

UNKNOWN = "Unknown"
ALL = "All"
SCREENER_METRICS = ("dy", "pe", "leverage")


def compute_sector_totals(indicators: DataFrame, quotes: DataFrame) -> DataFrame:
    """Roll up market cap, EBITDA, debt and median dividend yield to the industry, sector and market levels."""
    sector, industry = (
        F.coalesce(name, F.lit(UNKNOWN)) for name in ("sector", "industry")
    )

    def build_rollup_key(level: str, sector: Column, industry: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            sector.alias("sector"),
            industry.alias("industry"),
        )

    all_label = F.lit(ALL)
    rollup_keys = F.inline(
        F.array(
            build_rollup_key("industry", sector, industry),
            build_rollup_key("sector", sector, all_label),
            build_rollup_key("market", all_label, all_label),
        )
    )
    group_cols = ["level", "sector", "industry"]
    with_market_cap = _with_latest_quote(
        indicators, quotes.filter(is_positive(F.col("marketCap"))), "marketCap"
    )
    totals = (
        with_market_cap.select(rollup_keys, "marketCap", "ebitda", "debt")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("stocks"),
            F.sum("marketCap").alias("market_cap"),
            F.sum("ebitda").alias("total_ebitda"),
            F.sum("debt").alias("total_debt"),
        )
    )
    medians = compute_exact_median(
        indicators.select(rollup_keys, "dy"), group_cols, "dy"
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_dy"), group_cols, "left"
    )


def compute_peer_percentiles(indicators: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each stock's dividend yield, P/E ratio and leverage, with the fraction of its sector at or below each."""
    stocks = materialize(
        _with_latest_quote(
            indicators.filter("sector IS NOT NULL"), quotes, "priceEarnings"
        ).select(
            F.col("symbol").alias("ticker"),
            "sector",
            "dy",
            positive_or_null(F.col("priceEarnings")).alias("pe"),
            (F.col("debt") / positive_or_null(F.col("ebitda"))).alias("leverage"),
        )
    )
    unpivoted = stocks.unpivot(
        ["ticker", "sector"], SCREENER_METRICS, "measure", "value"
    )
    cumulative_count = F.col("below") + F.col("tied")
    percentiles = compute_value_ranks(
        unpivoted, ["sector", "measure"], "value"
    ).withColumn("share", cumulative_count / (cumulative_count + F.col("above")))

    def pivot_metric(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == metric, F.col(column)))

    return (
        unpivoted.join(percentiles, ["sector", "measure", "value"], "left")
        .groupBy("ticker", "sector")
        .agg(
            *[
                pivot_metric(metric, "value").alias(metric)
                for metric in SCREENER_METRICS
            ],
            *[
                pivot_metric(metric, "share").alias(f"{metric}_pct")
                for metric in SCREENER_METRICS
            ],
        )
    )


def compute_sector_indexes(
    indicators: DataFrame, quotes: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a daily price index per sector, weighting each return by the stock's market cap at the previous close."""
    daily_returns = returns(
        closes(quotes, "marketCap").withColumn(
            "weight", F.lag("marketCap").over(symbol_day_window())
        )
    )
    weight = F.col("weight")
    return (
        daily_returns.filter(is_positive(weight))
        .join(
            get_fundamentals_by_symbol(indicators, "sector").filter(
                "sector IS NOT NULL"
            ),
            "symbol",
        )
        .groupBy("sector", "market_day")
        .agg(
            F.count("*").alias("members"),
            (1 + F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "day_factor"
            ),
        )
        .withColumn(
            "index_level",
            base_level
            * F.product("day_factor").over(
                Window.partitionBy("sector").orderBy("market_day")
            ),
        )
    )


def estimate_change_quantiles(
    indicators: DataFrame, quotes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate price change quantiles per sector and month using mergeable sketches with 1/``accuracy`` rank error."""
    change_col = "regularMarketChangePercent"
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        dated(quotes.filter(F.col(change_col).isNotNull()))
        .join(get_fundamentals_by_symbol(indicators, "sector"), "symbol", "left")
        .groupBy(
            F.coalesce("sector", F.lit(UNKNOWN)).alias("sector"),
            F.trunc("market_day", "month").alias("month"),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.percentile_approx(change_col, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def _with_latest_quote(
    indicators: DataFrame, quotes: DataFrame, column: str
) -> DataFrame:
    """Left-join the fundamentals to ``column`` from each stock's latest quote with a valid timestamp."""
    latest_quotes = get_latest_quotes(dated(quotes), column).select(
        add_suffix(F.col("symbol")).alias("symbol"), column
    )
    return indicators.join(latest_quotes, "symbol", "left")
