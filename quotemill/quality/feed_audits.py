"""Data quality audits for quote feed responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.functions.json_values import content, json_type, members
from quotemill.ingest.feeds import QUOTE_FEED
from quotemill.ingest.responses import ARRIVAL_ORDER, parse_valid_elements
from quotemill.operators.joins import look_up
from quotemill.operators.keys import (
    prefilter_stored_rows,
    normalize_key,
    has_complete_key,
    get_rows_to_insert,
)
from quotemill.operators.ordered import (
    partition_by_range,
    aggregate_preceding,
    running_sum,
)
from quotemill.runtime import union_all
from quotemill.tables import QUOTES


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count items per run, field and JSON type, and report the first run in which each field/type pair appeared."""
    items = QUOTE_FEED.taken(responses).select(
        "run_id", F.explode(parse_valid_elements("results")).alias("item")
    )
    is_known_field = F.lower("field").isin(
        [field.name.lower() for field in QUOTES.record_fields]
    )
    return (
        items.select(
            "run_id", let(members(F.col("item")), _extract_item_schema).alias("shape")
        )
        .groupBy("run_id", "shape")
        .count()
        .select("run_id", "count", F.inline(_deduplicate_fields(F.col("shape"))))
        .groupBy("run_id", "field", "json_type")
        .agg(F.sum("count").alias("item_count"))
        .withColumns(
            {
                "known": is_known_field,
                "first_run": F.min("run_id").over(
                    Window.partitionBy("field", "json_type")
                ),
            }
        )
    )


def _extract_item_schema(item: Column) -> Column:
    """Return an item's field names and types. Few schemas exist, so counting them first avoids exploding every item."""
    return F.transform(
        F.map_entries(item),
        lambda entry: F.struct(
            content(entry.key).alias("field"), json_type(entry.value).alias("json_type")
        ),
    )


def _deduplicate_fields(item_schema: Column) -> Column:
    return F.filter(
        item_schema,
        lambda entry, index: ~F.array_contains(
            F.slice(item_schema.field, index + 2, F.size(item_schema)), entry.field
        ),
    )


def find_ignored_corrections(
    responses: DataFrame, stock: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find valid items that are dropped as duplicates of an earlier quote with the same key but a different price."""
    price_col = "regularMarketPrice"
    normalized_key = normalize_key(QUOTES.key)

    def with_normalized_key(quotes: DataFrame) -> DataFrame:
        return quotes.filter(has_complete_key(QUOTES.key)).withColumns(normalized_key)

    items = with_normalized_key(QUOTE_FEED.valid(QUOTE_FEED.check(responses, stock)))
    first_incoming = items.groupBy(*normalized_key).agg(
        F.min(F.struct(*ARRIVAL_ORDER, price_col))[price_col].alias("first_price")
    )
    stored_candidates = with_normalized_key(
        prefilter_stored_rows(stored, items, QUOTES.key)
    )
    first_stored = stored_candidates.groupBy(*normalized_key).agg(
        F.min_by(price_col, "id").alias("stored_price"), F.min("id").alias("id")
    )
    was_stored = F.isnotnull("id")
    retained_prices = first_incoming.join(
        first_stored, list(normalized_key), "left"
    ).select(
        *normalized_key,
        F.when(was_stored, F.col("stored_price"))
        .otherwise(F.col("first_price"))
        .alias("kept_price"),
        was_stored.alias("was_stored"),
    )
    return (
        look_up(items, retained_prices, list(normalized_key))
        .filter(~F.col(price_col).eqNullSafe(F.col("kept_price")))
        .select(
            "response_id",
            "position",
            *QUOTES.key,
            "kept_price",
            F.col(price_col).alias("offered_price"),
            "was_stored",
        )
    )


def compute_load_funnel(
    responses: DataFrame, stock: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each run's quote responses and items by the outcome they would have in a load.

    Every response is unlisted, failed or parsed, and every item in a parsed one is rejected, a duplicate or appended.
    """
    validated_df = QUOTE_FEED.check(responses, stock)
    stages = {
        "responses": responses.select("response_id", "run_id").distinct(),
        "unlisted": responses.join(stock, "symbol", "left_anti")
        .select("response_id", "run_id")
        .distinct(),
        "failed": validated_df.filter("position = 0"),
        "items": validated_df.filter("position > 0"),
        "rejected": validated_df.filter("position > 0 AND reject IS NOT NULL"),
        "appended": get_rows_to_insert(
            QUOTE_FEED.valid(validated_df),
            stored,
            QUOTES.key,
            ARRIVAL_ORDER,
            sieve=True,
        ),
    }
    labeled_df = union_all(
        df.select("run_id", F.lit(stage).alias("stage")) for stage, df in stages.items()
    )
    counts = labeled_df.groupBy("run_id").agg(
        *[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]
    )
    return counts.withColumn("duplicates", F.expr("items - rejected - appended"))


def find_failure_streaks(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed requests per symbol. An open streak has no later response and needs a retry.

    Uses gaps-and-islands grouping: a streak and the success that ends it have the same count of preceding successes.
    """
    order = ["fetched_at", "response_id"]
    is_failed = F.col("failed")
    outcomes = responses.select(
        "symbol", *order, F.isnull(parse_valid_elements("results")).alias("failed")
    ).distinct()
    with_success_count = aggregate_preceding(
        partition_by_range(outcomes, ["symbol"], order),
        ["symbol"],
        order,
        successes=running_sum((~is_failed).cast("int")),
    )
    return (
        with_success_count.groupBy("symbol", "successes")
        .agg(
            F.min(F.struct(order)).alias("first"),
            F.max(F.when(is_failed, F.col("fetched_at"))).alias("ended_at"),
            F.count_if(is_failed).alias("failures"),
            F.every(is_failed).alias("is_open"),
        )
        .filter(F.col("failures") >= min_failures)
        .selectExpr(
            "first.response_id AS first_response_id",
            "symbol",
            "first.fetched_at AS started_at",
            "ended_at",
            "failures",
            "is_open",
        )
    )
