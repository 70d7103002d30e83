"""Data quality checks for stored quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import median_of
from quotemill.functions.times import format_market_time, market_day, read_time
from quotemill.functions.values import positive_or_null, parse_double
from quotemill.market.series import priced
from quotemill.operators.ordered import with_global_row_number
from quotemill.functions.sql_text import quoted
from quotemill.runtime import create_local_dataframe, union_all

CHANGE_TOLERANCE = 0.015
QUOTES_PER_WINDOW = 4096


def normalize_quote_times(quotes: DataFrame) -> DataFrame:
    """Return each quote's timestamp, exchange-local time, market day and feed delay in seconds."""
    quote_time = F.col("quote_time")
    served_at = F.col("served_at")
    return (
        quotes.select("id", "regularMarketTime", "updatedAt")
        .distinct()
        .withColumns(
            {
                "quote_time": read_time(F.col("regularMarketTime")),
                "served_at": read_time(F.col("updatedAt")),
            }
        )
        .select(
            "id",
            quote_time,
            format_market_time(quote_time).alias("local_time"),
            market_day(quote_time).alias("market_day"),
            ((F.unix_micros(served_at) - F.unix_micros(quote_time)) / 1e6).alias(
                "delay_seconds"
            ),
        )
    )


def find_rule_violations(quotes: DataFrame) -> DataFrame:
    """Apply row-level consistency rules and return one row per quote and violated rule."""
    price = F.col("regularMarketPrice")
    low = F.col("regularMarketDayLow")
    high = F.col("regularMarketDayHigh")
    bounds = F.col("range_ends")
    parsed_range = F.when(
        bounds.isNotNull(),
        F.array(parse_double(F.get(bounds, 0)), parse_double(F.get(bounds, 1))),
    )
    change_error = F.abs(
        price - F.col("regularMarketPreviousClose") - F.col("regularMarketChange")
    )
    rules = {
        "no_price": F.isnull(positive_or_null(price)),
        "no_time": F.isnull(read_time(F.col("regularMarketTime"))),
        "low_above_high": low > high,
        "outside_range": (low <= high) & ~price.between(low, high),
        "range_text": low.isNotNull()
        & high.isNotNull()
        & (parsed_range != F.array(low, high)),
        "change": change_error > CHANGE_TOLERANCE,
    }
    violations = F.explode(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    return (
        quotes.withColumn("range_ends", F.split("regularMarketDayRange", " - ", 2))
        .select("id", violations.alias("rule"), "symbol")
        .filter("rule IS NOT NULL")
        .distinct()
    )


def detect_price_spikes(
    quotes: DataFrame,
    radius: int = 3,
    factor: float = 4.0,
    block_size: int = QUOTES_PER_WINDOW,
) -> DataFrame:
    """Return quotes whose price differs from the rolling median by a ratio greater than ``factor``.

    The window spans ``radius`` rows on each side. Quotes are numbered globally and split into blocks that overlap at
    their boundaries, which bounds the window partition size regardless of how many quotes a symbol has.
    """
    sort_columns = ["symbol", "quote_time", "id"]
    numbered_df = with_global_row_number(
        priced(quotes).select(*sort_columns, "price").distinct(), sort_columns
    )

    def block_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / block_size)

    rolling_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("position")
        .rowsBetween(-radius, radius)
    )
    price = F.col("price")
    median = F.col("reference_price")
    is_candidate = (price > factor * F.array_min("prices")) | (
        price < F.array_max("prices") / factor
    )
    return (
        numbered_df.withColumn(
            "block", F.explode(F.sequence(block_id(-radius), block_id(radius)))
        )
        .withColumn("prices", F.collect_list(price).over(rolling_window))
        .filter(
            (F.col("block") == block_id(0)) & (F.size("prices") >= 3) & is_candidate
        )
        .select(
            "id",
            "symbol",
            "quote_time",
            price,
            median_of(F.col("prices")).alias("reference_price"),
        )
        .filter((price > factor * median) | (price < median / factor))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts, value ranges and maximum string lengths per column.

    Columns of the same type are unpivoted together, so each column is read once and values keep their type.
    """

    def profile_type(data_type: str) -> DataFrame:
        indices = [
            index
            for index, (_, column_type) in enumerate(df.dtypes)
            if column_type == data_type
        ]
        unpivoted_df = df.select(
            F.posexplode(
                F.array(*[quoted(df.columns[index]) for index in indices])
            ).alias("at", "value")
        )
        aggs_by_type = {
            "double": [
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            ],
            "string": [F.max(F.length("value")).alias("max_length")],
        }
        return (
            unpivoted_df.groupBy("at", "value")
            .count()
            .groupBy(F.lit(indices)[F.col("at")].alias("place"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
                F.count("value").alias("distinct_count"),
                *aggs_by_type.get(data_type, []),
            )
        )

    # Seed each column with zero counts so it appears in the result even if the table is empty.
    defaults_df = create_local_dataframe(
        df.sparkSession,
        [
            (index, name, 0, 0, 0, None, None, None)
            for index, name in enumerate(df.columns)
        ],
        "place int, column_name string, row_count bigint, null_count bigint, distinct_count bigint, "
        "min_value double, max_value double, max_length int",
    )
    stats_df = union_all(
        [
            defaults_df,
            *map(profile_type, sorted({data_type for _, data_type in df.dtypes})),
        ]
    )
    return (
        stats_df.groupBy("place")
        .agg(*[F.max(name).alias(name) for name in defaults_df.columns[1:]])
        .drop("place")
    )
