"""Definitions of the four feeds and the rules that parse and validate their responses.

Checking a feed returns one row per record or failed response, with lineage columns, typed data columns and a
``reject`` column that is null for valid records. Malformed response bodies never fail the job.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import evaluate_once, get_value_by_name, zip_shortest
from quotemill.functions.json_patterns import (
    build_single_record_envelope_pattern,
    build_record_pattern,
)
from quotemill.functions.json_values import (
    content,
    is_truthy,
    to_json_text,
    members,
    parse_object,
    read_json_as,
)
from quotemill.functions.sql_text import text_array
from quotemill.functions.symbols import add_suffix, is_fractional
from quotemill.functions.times import written_date
from quotemill.ingest.responses import (
    REQUEST_KEY_COLUMN,
    build_constraint_reject,
    explode_responses,
    explode_elements,
    get_lineage_columns,
    reject,
    build_response_reject,
    build_transport_reject,
    describe_type_errors,
)
from quotemill.operators.keys import deduplicate
from quotemill.operators.records import (
    conform,
    has_duplicate_fields,
    find_unknown_fields,
    violations,
)
from quotemill.runtime import materialize_as_table
from quotemill.tables import DIVIDENDS, INDICATORS, QUOTES, STOCK, TableSpec

# Maps each column of the fundamentals table to the provider's JSON key.
PROVIDER_KEYS = {
    "website": "website",
    "country": "country",
    "industry": "industry",
    "sector": "sector",
    "employes": "fullTimeEmployees",
    "dy": "dividendYield",
    "pegRatio": "pegRatio",
    "recomendation": "recommendationKey",
    "ebitda": "ebitda",
    "debt": "totalDebt",
    "earningsGrowth": "earningsGrowth",
}


def check_listings(responses: DataFrame) -> DataFrame:
    """Parse and validate the listed symbols. Fractional lots are filtered out rather than rejected."""
    element = F.col("element")
    symbol = F.col("symbol")
    type_error = F.when(symbol.isNull(), "the element is no string")
    listings_df = explode_responses(responses, "stocks").withColumn(
        "symbol", read_json_as(element, "string")
    )
    whole_lots_df = listings_df.filter(symbol.isNull() | ~is_fractional(symbol))
    record_reject = build_constraint_reject(
        to_json_text(element), type_error, violations(STOCK.record_fields)
    )
    return _checked(whole_lots_df, STOCK, record_reject)


def parse_quote_items(responses: DataFrame, *keep: str) -> DataFrame:
    """Explode quote responses into items, adding each object's lowercase key ``names`` and its ``values``."""
    items_df = explode_responses(responses, "results", *keep).withColumn(
        "_members", members(F.col("element"))
    )
    names = F.transform(F.map_keys("_members"), lambda key: F.lower(content(key)))
    return items_df.withColumns(
        {"names": names, "values": F.map_values("_members")}
    ).drop("_members")


def get_item_field(name: str) -> Column:
    """Return a quote item's JSON value for a key. Duplicate keys resolve to the last value, as is usual for JSON."""
    return get_value_by_name(F.reverse("names"), F.reverse("values"), F.lit(name))


def is_failed_item() -> Column:
    """Return whether the feed flags a quote item as failed. Unlike for responses, ``error`` must be truthy."""
    return F.coalesce(
        F.array_contains("names", "error") & is_truthy(get_item_field("error")),
        F.lit(False),
    )


def check_quotes(responses: DataFrame, ignore_unknown_keys: bool = False) -> DataFrame:
    """Parse and validate quotes. By default, items with unknown keys are rejected to surface schema drift.

    Most responses contain a single valid quote and take a fast path that parses it directly into typed columns.
    Only the remaining responses are validated field by field, which is several times more expensive.
    """
    fields = QUOTES.record_fields
    matches_pattern = F.col("body").rlike(
        build_single_record_envelope_pattern("results", build_record_pattern(fields))
    )
    schema = f"results array<struct<{', '.join(f'{field.name}: {field.type}' for field in fields)}>>"
    quote = F.when(
        F.col("fetch_error").isNull() & matches_pattern,
        F.from_json("body", schema).results[0],
    )
    preparsed_df = responses.withColumn("_flawless", quote).withColumn(
        "body", F.expr("if(_flawless IS NULL, body, NULL)")
    )
    return examine_quotes(preparsed_df, ignore_unknown_keys, "_flawless").selectExpr(
        *get_lineage_columns(responses),
        "if(_flawless IS NULL, position, 1) AS position",
        *[
            f"coalesce(_flawless.{field.name}, {field.name}) AS {field.name}"
            for field in fields
        ],
        "if(_flawless IS NULL, reject, NULL) AS reject",
    )


def examine_quotes(
    responses: DataFrame, ignore_unknown_keys: bool = False, *keep: str
) -> DataFrame:
    """Validate every key and value of each quote item. This is the slow path of :func:`check_quotes`."""
    fields = QUOTES.record_fields
    payload = to_json_text(F.col("element"))
    unknown_keys = F.col("unknown")
    message = F.concat_ws(
        ": ",
        F.lit("the feed marks the item as failed"),
        read_json_as(get_item_field("message"), "string"),
    )
    record_reject = (
        F.when(
            F.col("names").isNull(),
            reject("constraint", F.lit("the item is no object"), payload),
        )
        .when(is_failed_item(), reject("item_error", message, payload))
        .when(
            F.lit(not ignore_unknown_keys) & (F.size(unknown_keys) > 0),
            reject(
                "unknown_key",
                F.concat(F.lit("unknown keys: "), F.concat_ws(", ", unknown_keys)),
                payload,
            ),
        )
        .when(
            has_duplicate_fields(fields),
            reject("constraint", F.lit("the item names a column twice"), payload),
        )
        .otherwise(
            build_constraint_reject(payload, describe_type_errors(), violations(fields))
        )
    )
    typed_df = conform(
        parse_quote_items(responses, *keep), fields, read_json_as
    ).withColumn("unknown", find_unknown_fields(fields))
    return _checked(typed_df, QUOTES, record_reject, *keep)


def check_indicators(responses: DataFrame) -> DataFrame:
    """Parse and validate indicator responses, returning one row per lookup.

    Successful lookups with no attributes are flagged as ``blank`` and are neither stored nor rejected.
    """
    json_schema = dict.fromkeys(PROVIDER_KEYS.values(), "string")
    document = F.col("document")
    response_reject = build_transport_reject().when(
        document.isNull(), build_response_reject(F.lit("the body is no JSON object"))
    )
    records_df = responses.withColumn(
        "document", evaluate_once(parse_object(F.col("body"), json_schema))
    ).select(
        *get_lineage_columns(responses),
        "body",
        F.col("ticker").alias("symbol"),
        response_reject.alias("reject"),
        text_array([column.lower() for column in PROVIDER_KEYS]).alias("names"),
        F.array("document.*").alias("values"),
    )
    typed_df = conform(records_df, INDICATORS.attributes, read_json_as).withColumns(
        {
            "position": F.col("reject").isNull().cast("int"),
            "blank": F.forall("values", F.isnull),
        }
    )
    record_reject = build_constraint_reject(
        F.col("body"), describe_type_errors(), violations(INDICATORS.record_fields)
    )
    return _checked(
        typed_df, INDICATORS, F.when(~F.col("blank"), record_reject), "blank"
    )


def explode_dividend_series(responses: DataFrame) -> DataFrame:
    """Explode each series into ``symbol``, ``paymentDate`` and ``amount`` rows, truncating to the shorter array."""
    pairs = F.when(F.col("fetch_error").isNull(), zip_shortest("dates", "amounts"))
    series_df = responses.withColumns(
        {
            "elements": pairs,
            "reject": build_transport_reject(),
            "symbol": F.col("ticker"),
        }
    )
    return explode_elements(series_df, "symbol").withColumns(
        {
            "paymentDate": written_date(F.col("element.dates")),
            "amount": F.col("element.amounts"),
        }
    )


def check_dividends(responses: DataFrame) -> DataFrame:
    """Parse and validate dividends. Unparseable dates become null and non-finite amounts are rejected."""
    payload = F.to_json(
        F.struct("symbol", F.col("element.dates").alias("date"), "amount")
    )
    record_reject = build_constraint_reject(
        payload, violations(DIVIDENDS.record_fields)
    )
    return _checked(explode_dividend_series(responses), DIVIDENDS, record_reject)


def _checked(
    df: DataFrame, spec: TableSpec, record_reject: Column, *keep: str
) -> DataFrame:
    """Set ``reject`` and select the output columns. Response-level rejects take precedence over record-level ones."""
    checked_df = df.withColumn("reject", F.coalesce("reject", record_reject))
    return checked_df.selectExpr(
        *get_lineage_columns(df), "position", *spec.columns[1:], "reject", *keep
    )


@dataclass(frozen=True)
class Feed:
    """A feed's response log, target table, validation rules and the column identifying the requested stock."""

    log: str
    target: TableSpec
    rules: Callable[[DataFrame], DataFrame]
    asked_by: str | None = None
    storable: str = "reject IS NULL"

    def taken(self, responses: DataFrame, stock: DataFrame | None = None) -> DataFrame:
        """Deduplicate responses by ID, keeping only those for symbols in ``stock`` if it is given.

        Deduplicating last leaves the responses evenly partitioned by ID, even if they are skewed by symbol.
        """
        if stock is not None and self.asked_by:
            listed_df = stock.select(
                "symbol", add_suffix(F.col("symbol")).alias("ticker")
            ).select(self.asked_by)
            responses = responses.join(listed_df, self.asked_by, "left_semi")
        return deduplicate(responses, "response_id")

    def check_all(
        self, responses: DataFrame, stock: DataFrame | None = None
    ) -> DataFrame:
        """Validate the responses selected by :meth:`taken`.

        The result is materialized so that each body is parsed once and downstream reads benefit from pruning.
        """
        return materialize_as_table(self.rules(self.taken(responses, stock)))

    def check(self, responses: DataFrame, stock: DataFrame | None = None) -> DataFrame:
        """Validate the responses for a single load. Snapshot tables use only the latest run."""
        if self.target.snapshot:
            responses = responses.filter(is_latest_run(responses))
        return self.check_all(responses, stock)

    def check_runs(self, responses: DataFrame) -> DataFrame:
        """Validate responses from multiple runs and materialize the result, partitioned by ``run_id``.

        The result includes unlisted stocks; use :meth:`about_listed` to filter them out.
        """
        deduplicated_df = deduplicate(responses, "run_id", "response_id")
        keyed_df = (
            deduplicated_df.withColumn(REQUEST_KEY_COLUMN, F.col(self.asked_by))
            if self.asked_by
            else deduplicated_df
        )
        return materialize_as_table(self.rules(keyed_df), partition_by="run_id")

    def about_listed(self, checked_df: DataFrame, stock: DataFrame) -> DataFrame:
        """Filter the output of :meth:`check_runs` to symbols in ``stock``, from each symbol's ``run_id`` onward."""
        symbols_df = stock.select(
            "symbol", add_suffix(F.col("symbol")).alias("ticker"), "run_id"
        )
        listed_df = symbols_df.select(self.asked_by, "run_id").toDF("_listed", "_since")
        return checked_df.join(
            listed_df,
            F.expr(f"{REQUEST_KEY_COLUMN} = _listed AND run_id >= _since"),
            "left_semi",
        ).drop(REQUEST_KEY_COLUMN)

    def valid(self, checked_df: DataFrame) -> DataFrame:
        """Return the checked rows that can be written to the target table."""
        return checked_df.filter(self.storable).drop("reject", "blank")


SYMBOL_FEED = Feed("listing_responses", STOCK, check_listings)
QUOTE_FEED = Feed("quote_responses", QUOTES, check_quotes, "symbol")
INDICATOR_FEED = Feed(
    "indicator_responses",
    INDICATORS,
    check_indicators,
    "ticker",
    "reject IS NULL AND NOT blank",
)
DIVIDEND_FEED = Feed("dividend_responses", DIVIDENDS, check_dividends, "ticker")

PER_STOCK_FEEDS = (QUOTE_FEED, INDICATOR_FEED, DIVIDEND_FEED)
FEEDS = (SYMBOL_FEED, *PER_STOCK_FEEDS)


def is_latest_run(responses: DataFrame) -> Column:
    """Return whether a row belongs to the latest run in ``responses``."""
    return F.col("run_id") == responses.agg(F.max("run_id")).first()[0]


def filter_successful_lookups(checked_df: DataFrame) -> DataFrame:
    """Keep successful indicator lookups, even if their record is blank or rejected. A snapshot needs at least one."""
    return checked_df.filter("position > 0")
