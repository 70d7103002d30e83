"""Debugging queries that trace records by running individual ingestion stages on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.json_values import (
    is_json,
    json_type,
    parse_object,
    read_json_as,
)
from quotemill.ingest.feeds import (
    DIVIDEND_FEED,
    INDICATOR_FEED,
    QUOTE_FEED,
    SYMBOL_FEED,
    Feed,
    explode_dividend_series,
    is_failed_item,
    get_item_field,
    parse_quote_items,
    filter_successful_lookups,
)
from quotemill.ingest.queries import NEW_LOAD, create_staging_copy
from quotemill.ingest.responses import ARRIVAL_ORDER, explode_responses, parse_envelopes
from quotemill.ingest.staging import Staging
from quotemill.operators.keys import (
    assign_ids,
    get_max_id,
    get_rows_to_insert,
    keep_first_per_key,
)
from quotemill.operators.records import conform, find_unknown_fields, violations
from quotemill.runtime import materialize, new_scratch_path, union_all
from quotemill.sources.inputs import read_input
from quotemill.tables import DIVIDENDS, INDICATORS, QUOTES, STOCK, STORED_TABLES

_LINEAGE_COLUMNS = ("response_id", "position")
_DIVIDEND_COLUMNS = (*_LINEAGE_COLUMNS, "symbol", "paymentDate", "amount")


def _read_responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.taken(read_input(spark, data_dir, feed.log))


def _checked(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.rules(_read_responses(spark, data_dir, feed))


def _read_valid_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIVIDEND_FEED.valid(_checked(spark, data_dir, DIVIDEND_FEED))


def decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each quote response body is valid JSON, along with its number of results."""
    body = F.col("body")
    results = parse_object(body, {"results": "array<string>"}).results
    return _read_responses(spark, data_dir, QUOTE_FEED).select(
        "response_id",
        is_json(body).alias("is_json"),
        F.array_size(results).alias("results"),
    )


def response_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each quote response is accepted and, if not, the stage at which it failed."""
    parsed_df = parse_envelopes(_read_responses(spark, data_dir, QUOTE_FEED), "results")
    return parsed_df.select(
        "response_id", "symbol", F.isnull("reject").alias("accepted"), "reject.stage"
    )


def listing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of the accepted symbol lists with its position and JSON type."""
    element = F.col("element")
    elements_df = explode_responses(
        _read_responses(spark, data_dir, SYMBOL_FEED), "stocks"
    ).filter("position > 0")
    return elements_df.select(
        *_LINEAGE_COLUMNS,
        json_type(element).alias("json_type"),
        read_json_as(element, "string").alias("symbol")
    )


def whole_lot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols, excluding fractional lots and non-string elements."""
    return (
        _checked(spark, data_dir, SYMBOL_FEED)
        .filter("symbol IS NOT NULL")
        .select(*_LINEAGE_COLUMNS, "symbol")
    )


def item_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the feed flags each quote item as failed, along with the item's symbol and message."""
    items_df = parse_quote_items(_read_responses(spark, data_dir, QUOTE_FEED)).filter(
        "position > 0"
    )
    string_columns = [
        read_json_as(get_item_field(name), "string").alias(name)
        for name in ("symbol", "message")
    ]
    return items_df.select(
        *_LINEAGE_COLUMNS, is_failed_item().alias("failed"), *string_columns
    )


def conformed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each quote item to the table schema, reporting unknown keys and type conversion errors."""
    fields = QUOTES.record_fields
    items_df = parse_quote_items(_read_responses(spark, data_dir, QUOTE_FEED)).filter(
        "position > 0"
    )
    unknown_keys = F.concat_ws(",", F.sort_array(find_unknown_fields(fields))).alias(
        "unknown_keys"
    )
    return conform(items_df, fields, read_json_as).select(
        *_LINEAGE_COLUMNS, *QUOTES.columns[1:], unknown_keys, "misfits"
    )


def projected_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven attributes of each successful lookup, mapped to their target column names."""
    return filter_successful_lookups(_checked(spark, data_dir, INDICATOR_FEED)).select(
        "response_id", *INDICATORS.columns[1:]
    )


def non_empty_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookups with at least one non-null attribute. Zeros and empty strings count as values."""
    successful_df = filter_successful_lookups(_checked(spark, data_dir, INDICATOR_FEED))
    return successful_df.filter("NOT blank").select("response_id", "run_id", "symbol")


def paired_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each dividend series into one row per payment."""
    return (
        explode_dividend_series(_read_responses(spark, data_dir, DIVIDEND_FEED))
        .filter("position > 0")
        .select(*_DIVIDEND_COLUMNS)
    )


def dividend_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from :func:`paired_dividends` with their constraint violations, if any."""
    return paired_dividends(spark, data_dir).withColumn(
        "violations", violations(DIVIDENDS.record_fields)
    )


def deduplicated_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid dividends, keeping the earliest arrival per key and all rows with a null date."""
    return keep_first_per_key(
        _read_valid_dividends(spark, data_dir), DIVIDENDS.key, ARRIVAL_ORDER
    ).select(*_DIVIDEND_COLUMNS)


def new_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated dividends whose keys are not already in the stored table."""
    existing_df = read_input(spark, data_dir, DIVIDENDS.name)
    return get_rows_to_insert(
        materialize(_read_valid_dividends(spark, data_dir)),
        existing_df,
        DIVIDENDS.key,
        ARRIVAL_ORDER,
    ).select(*_DIVIDEND_COLUMNS)


def numbered_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new dividend a unique ID greater than the maximum stored ID."""
    return assign_ids(
        new_dividends(spark, data_dir),
        _LINEAGE_COLUMNS,
        get_max_id(read_input(spark, data_dir, DIVIDENDS.name)),
    )


def ensured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a staging area seeded with only stocks and quotes.

    Returns a ``created`` flag and the resulting row count for each of the four tables.
    """
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    staging.start_from(
        {spec: read_input(spark, data_dir, spec.name) for spec in (STOCK, QUOTES)}
    )
    created_tables = staging.ensure_tables()
    return union_all(
        staging.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(spec.name in created_tables).alias("created"),
            F.count("*").alias("row_count"),
        )
        for spec in STORED_TABLES
    )


def reloaded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tickers in the fundamentals table before and after its snapshot is replaced."""
    staging = create_staging_copy(spark, data_dir, STOCK, INDICATORS)
    before_df = staging.read(INDICATORS).select(
        "symbol", F.lit(True).alias("held_before")
    )
    staging.load(
        INDICATOR_FEED, read_input(spark, data_dir, INDICATOR_FEED.log), NEW_LOAD
    )
    after_df = staging.read(INDICATORS).select(
        "symbol", F.lit(True).alias("held_after")
    )
    return before_df.join(after_df, "symbol", "full").fillna(False)
