"""DuckDB SQL reference queries for cross-checking ingestion. Generated ids are arbitrary, so they are excluded."""

from quotemill.functions.sql import date, normalize_text, number
from quotemill.ingest.feeds import PROVIDER_KEYS
from quotemill.tables import INDICATORS, QUOTES, STORED_TABLES, Field


def _build_responses_sql(log_table: str) -> str:
    document = "CASE WHEN fetch_error IS NULL AND json_valid(body) THEN body::json END"
    return f"SELECT *, {document} AS document FROM (SELECT DISTINCT * FROM {log_table})"


def _build_envelope_ctes(prefix: str, log_table: str, list_key: str) -> str:
    """Build ``<prefix>_response`` with a ``sound`` validity flag, and ``<prefix>_element`` to unnest valid responses."""
    return f"""
    {prefix}_response AS (
        SELECT *, coalesce(
            json_type(document, '$.{list_key}') = 'ARRAY' AND coalesce(json_type(document, '$.error'), 'NULL') = 'NULL',
            false
        ) AS sound
        FROM ({_build_responses_sql(log_table)})
    ),
    {prefix}_element AS (
        SELECT response_id, run_id, fetched_at, generate_subscripts(list, 1)::int AS position, unnest(list) AS element
        FROM (SELECT *, json_extract(document, '$.{list_key}[*]') AS list FROM {prefix}_response WHERE sound)
    )"""


def _cast_json_value(value: str, field: Field) -> str:
    text = f"({value} ->> '$')"
    if field.type == "string":
        return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {text} END"
    if field.type == "int":
        return (
            f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS int) END"
        )
    return number(text)


def _build_typed_columns(fields: list[Field] | tuple[Field, ...]) -> str:
    """Build SQL that casts the ``raw_<column>`` JSON columns and adds the ``misfits`` and ``too_long`` checks."""
    columns = [f"{_cast_json_value(f'raw_{f.name}', f)} AS {f.name}" for f in fields]
    cast_errors = [
        f"CASE WHEN json_type(raw_{f.name}) <> 'NULL' AND {f.name} IS NULL THEN '{f.name}' END"
        for f in fields
    ]
    too_long = " OR ".join(
        f"length({f.name}) > {f.max_length}" for f in fields if f.max_length
    )
    return f"""{", ".join(columns)},
        list_filter([{", ".join(cast_errors)}], lambda name: name IS NOT NULL) AS misfits,
        coalesce({too_long}, false) AS too_long"""


def _get_last_string_value(key: str) -> str:
    return f"last(if(m.type = 'VARCHAR', m.value ->> '$', NULL) ORDER BY place) FILTER (lower(m.key) = '{key}')"


def _build_new_records_sql(source: str, target: str, time_col: str) -> str:
    """Build a query that anti-joins ``source`` with ``target`` and deduplicates, keeping the first record per key."""
    return f"""
        SELECT * FROM {source} v
        WHERE NOT EXISTS (
            FROM {target} s
            WHERE {normalize_text("s.symbol")} = {normalize_text("v.symbol")} AND {normalize_text(f"s.{time_col}")} = {normalize_text(f"v.{time_col}")}
        )
        QUALIFY {time_col} IS NULL OR 1 = row_number() OVER (
            PARTITION BY {normalize_text("symbol")}, {normalize_text(time_col)} ORDER BY fetched_at, response_id, position
        )"""


LISTINGS = f"""
    {_build_envelope_ctes("listing", "listing_responses", "stocks")},
    listing AS (
        SELECT *, CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS symbol FROM listing_element
    ),
    valid_symbol AS (FROM listing WHERE length(symbol) <= 10 AND NOT ends_with(symbol, 'F')),
    new_symbol AS ({_build_new_records_sql("valid_symbol", "stock", "symbol")})"""

_RAW_MEMBERS = ", ".join(
    f"any_value(m.value) FILTER (lower(m.key) = '{f.name.lower()}') AS raw_{f.name}"
    for f in QUOTES.record_fields
)
KNOWN_QUOTE_KEYS = str([field.name.lower() for field in QUOTES.record_fields])

QUOTE_ITEMS = f"""
    {_build_envelope_ctes("quote", "quote_responses", "results")},
    quote_member AS (
        SELECT e.response_id, e.run_id, e.position, m.key, m.value, m.type, m.id AS place
        FROM quote_element e, json_each(e.element) m
        WHERE json_type(e.element) = 'OBJECT'
    ),
    quote_item AS (
        SELECT *, {_build_typed_columns(QUOTES.record_fields)},
            CASE
                WHEN marked THEN 'item_error'
                WHEN len(unknown_keys) > 0 THEN 'unknown_key'
                WHEN symbol IS NULL OR repeats OR too_long OR len(misfits) > 0 THEN 'constraint'
            END AS stage
        FROM (
            SELECT e.response_id, e.run_id, e.fetched_at, e.position, {_RAW_MEMBERS},
                {_get_last_string_value("symbol")} AS last_symbol, {_get_last_string_value("message")} AS message,
                list(DISTINCT lower(m.key)) FILTER (lower(m.key) NOT IN {KNOWN_QUOTE_KEYS}) AS unknown_keys,
                count(m.key) > count(DISTINCT lower(m.key)) AS repeats,
                count(*) FILTER (
                    lower(m.key) = 'error' AND m.value::varchar NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                ) > 0 AS marked
            FROM quote_element e LEFT JOIN quote_member m USING (response_id, position)
            GROUP BY ALL
        )
    )"""

_RAW_ATTRIBUTES = ", ".join(
    f"json_extract(document, '$.{key}') AS raw_{column}"
    for column, key in PROVIDER_KEYS.items()
)
_ALL_NULL = " AND ".join(
    f"coalesce(json_type(raw_{column}), 'NULL') = 'NULL'" for column in PROVIDER_KEYS
)

LOOKUPS = f"""
    indicator_response AS (
        SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS sound FROM ({_build_responses_sql("indicator_responses")})
    ),
    lookup AS (
        SELECT *, ticker AS symbol, {_build_typed_columns(INDICATORS.attributes)}, {_ALL_NULL} AS blank,
            length(ticker) > 10 OR too_long OR len(misfits) > 0 AS invalid
        FROM (SELECT *, {_RAW_ATTRIBUTES} FROM indicator_response WHERE sound)
    )"""

PAIRS = f"""
    dividend_response AS (SELECT DISTINCT *, fetch_error IS NULL AS sound FROM dividend_responses),
    pair AS (
        SELECT response_id, run_id, fetched_at, position::int AS position, ticker AS symbol,
            ({date("left(dates[position], 10)")})::varchar AS paymentDate, amounts[position] AS amount,
            length(ticker) > 10 OR coalesce(NOT isfinite(amounts[position]), false) AS invalid
        FROM (SELECT *, generate_subscripts(dates, 1) AS position FROM dividend_response WHERE sound)
        WHERE position <= len(amounts)
    )"""

_ATTRIBUTE_COLUMNS = ", ".join(INDICATORS.attribute_columns)
_QUOTE_COLUMNS = ", ".join(QUOTES.columns[1:])


def build_load_ctes(symbols_sql: str) -> str:
    """Build CTEs for the rows each feed inserts into the stored tables, given a query for the listed symbols."""
    return f"""{LISTINGS}, {QUOTE_ITEMS}, {LOOKUPS}, {PAIRS},
    listed AS (SELECT symbol, symbol || '.SA' AS ticker FROM ({symbols_sql})),
    valid_quote AS (
        SELECT response_id, fetched_at, position, {_QUOTE_COLUMNS} FROM quote_item
        WHERE stage IS NULL AND response_id IN (SELECT response_id FROM quote_responses SEMI JOIN listed USING (symbol))
    ),
    new_quote AS ({_build_new_records_sql("valid_quote", "stock_quotes", "regularMarketTime")}),
    valid_pair AS (FROM pair WHERE NOT invalid AND symbol IN (SELECT ticker FROM listed)),
    new_dividend AS ({_build_new_records_sql("valid_pair", "stock_dividends", "paymentDate")}),
    taken_lookup AS (FROM lookup SEMI JOIN listed USING (ticker)),
    snapshot AS (
        SELECT run_id, symbol, {_ATTRIBUTE_COLUMNS} FROM taken_lookup WHERE NOT blank AND NOT invalid
        QUALIFY row_number() OVER (PARTITION BY run_id, {normalize_text("symbol")} ORDER BY fetched_at, response_id) = 1
    ),
    answered_run AS (SELECT DISTINCT run_id FROM taken_lookup
        WHERE run_id = (SELECT max(run_id) FROM indicator_responses)),
    new_snapshot AS (
        SELECT symbol, {_ATTRIBUTE_COLUMNS} FROM snapshot SEMI JOIN answered_run USING (run_id)
        UNION ALL
        SELECT symbol, {_ATTRIBUTE_COLUMNS} FROM stock_indicators WHERE NOT EXISTS (FROM answered_run)
    )"""


SINGLE_LOADS = build_load_ctes("SELECT symbol FROM stock")
WHOLE_EXTRACT = build_load_ctes(
    "SELECT symbol FROM stock UNION ALL SELECT symbol FROM new_symbol"
)

LOADED_SYMBOLS_SQL = f"""
WITH {LISTINGS} SELECT symbol, false AS is_new FROM stock UNION ALL SELECT symbol, true FROM new_symbol
"""

APPENDED_QUOTES_SQL = f"WITH {SINGLE_LOADS} SELECT {_QUOTE_COLUMNS} FROM new_quote"

RELOADED_INDICATORS_SQL = f"WITH {SINGLE_LOADS} FROM new_snapshot"

APPENDED_DIVIDENDS_SQL = (
    f"WITH {SINGLE_LOADS} SELECT symbol, paymentDate, amount FROM new_dividend"
)


def _build_failed_responses_sql(target: str, responses: str) -> str:
    stage = "if(fetch_error IS NULL, 'response', 'transport')"
    return f"SELECT '{target}', response_id, 0, run_id, {stage} FROM {responses} WHERE NOT sound"


REJECT_STAGES_SQL = f"""
WITH {LISTINGS}, {QUOTE_ITEMS}, {LOOKUPS}, {PAIRS}
SELECT 'stock_quotes' AS target, response_id, position, run_id, stage FROM quote_item WHERE stage IS NOT NULL
UNION ALL
SELECT 'stock', response_id, position, run_id, 'constraint' FROM listing
WHERE symbol IS NULL OR length(symbol) > 10 AND NOT ends_with(symbol, 'F')
UNION ALL SELECT 'stock_indicators', response_id, 1, run_id, 'constraint' FROM lookup WHERE invalid AND NOT blank
UNION ALL SELECT 'stock_dividends', response_id, position, run_id, 'constraint' FROM pair WHERE invalid
UNION ALL {_build_failed_responses_sql("stock", "listing_response")}
UNION ALL {_build_failed_responses_sql("stock_quotes", "quote_response")}
UNION ALL {_build_failed_responses_sql("stock_indicators", "indicator_response")}
UNION ALL {_build_failed_responses_sql("stock_dividends", "dividend_response")}
"""

REJECT_SUMMARY_SQL = f"""
SELECT target, run_id, stage, count(*) AS rejects, count(DISTINCT response_id) AS responses
FROM ({REJECT_STAGES_SQL})
GROUP BY ALL
"""

RUN_EXTRACT_SQL = f"""
WITH {WHOLE_EXTRACT},
stored AS (
    SELECT 'stock' AS table_name, id, symbol, false AS null_key FROM stock
    UNION SELECT 'stock_quotes', id, symbol, regularMarketTime IS NULL FROM stock_quotes
    UNION SELECT 'stock_indicators', id, symbol, false FROM stock_indicators
    UNION SELECT 'stock_dividends', id, symbol, paymentDate IS NULL FROM stock_dividends
),
afterwards AS (
    SELECT table_name, symbol, null_key FROM stored WHERE table_name <> 'stock_indicators'
    UNION ALL SELECT 'stock', symbol, false FROM new_symbol
    UNION ALL SELECT 'stock_quotes', symbol, regularMarketTime IS NULL FROM new_quote
    UNION ALL SELECT 'stock_indicators', symbol, false FROM new_snapshot
    UNION ALL SELECT 'stock_dividends', symbol, paymentDate IS NULL FROM new_dividend
)
SELECT table_name, (SELECT count(*) FROM stored s WHERE s.table_name = a.table_name) AS rows_before,
    count(symbol) AS rows_after, count(DISTINCT symbol) AS symbols_after, count(*) FILTER (null_key) AS null_keys_after
FROM unnest({[spec.name for spec in STORED_TABLES]}) a (table_name) LEFT JOIN afterwards USING (table_name)
GROUP BY table_name
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}"
    for f in QUOTES.record_fields
    if f.type == "string"
)

REPLICATE_TABLE_SQL = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM stock_quotes"

DECODED_RESPONSES_SQL = """
SELECT response_id, document IS NOT NULL AS is_json,
    CASE WHEN json_type(document, '$.results') = 'ARRAY'
        THEN json_array_length(document, '$.results')::int END AS results
FROM (SELECT DISTINCT response_id, CASE WHEN json_valid(body) THEN body END AS document FROM quote_responses)
"""

RESPONSE_VERDICTS_SQL = f"""
WITH {QUOTE_ITEMS}
SELECT response_id, symbol, sound AS accepted,
    CASE WHEN fetch_error IS NOT NULL THEN 'transport' WHEN NOT sound THEN 'response' END AS stage
FROM quote_response
"""


def map_json_type(duckdb_type: str) -> str:
    """Build a SQL expression that maps a DuckDB JSON type name to the name this library uses."""
    return f"""CASE WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN {duckdb_type} = 'VARCHAR' THEN 'string' ELSE coalesce(lower({duckdb_type}), 'null') END"""


LISTING_ELEMENTS_SQL = f"""
WITH {LISTINGS} SELECT response_id, position, {map_json_type("json_type(element)")} AS json_type, symbol FROM listing
"""

WHOLE_LOT_SYMBOLS_SQL = f"WITH {LISTINGS} SELECT response_id, position, symbol FROM listing WHERE symbol NOT LIKE '%F'"

ITEM_VERDICTS_SQL = f"""
WITH {QUOTE_ITEMS} SELECT response_id, position, marked AS failed, last_symbol AS symbol, message FROM quote_item
"""

CONFORMED_QUOTES_SQL = f"""
WITH {QUOTE_ITEMS}
SELECT response_id, position, {_QUOTE_COLUMNS},
    coalesce(array_to_string(list_sort(unknown_keys), ','), '') AS unknown_keys,
    coalesce(array_to_string(misfits, ','), '') AS misfits
FROM quote_item
"""

PROJECTED_INDICATORS_SQL = (
    f"WITH {LOOKUPS} SELECT response_id, symbol, {_ATTRIBUTE_COLUMNS} FROM lookup"
)

FILLED_INDICATORS_SQL = (
    f"WITH {LOOKUPS} SELECT response_id, run_id, symbol FROM lookup WHERE NOT blank"
)

_DIVIDEND_COLUMNS = "response_id, position, symbol, paymentDate, amount"

PAIRED_DIVIDENDS_SQL = f"WITH {PAIRS} SELECT {_DIVIDEND_COLUMNS} FROM pair"

DIVIDEND_VIOLATIONS_SQL = f"""
WITH {PAIRS}
SELECT {_DIVIDEND_COLUMNS}, nullif(concat_ws(
    '; ', if(length(symbol) > 10, 'symbol is over 10 long', NULL),
        if(NOT isfinite(amount), 'amount is not finite', NULL)
), '') AS violations
FROM pair
"""

FIRST_DIVIDENDS_SQL = f"""
WITH {PAIRS}
SELECT {_DIVIDEND_COLUMNS} FROM ({_build_new_records_sql("(FROM pair WHERE NOT invalid)", "(FROM stock_dividends LIMIT 0)", "paymentDate")})
"""

UNSTORED_DIVIDENDS_SQL = f"""
WITH {PAIRS} SELECT {_DIVIDEND_COLUMNS} FROM ({_build_new_records_sql("(FROM pair WHERE NOT invalid)", "stock_dividends", "paymentDate")})
"""

ENSURED_TABLES_SQL = """
SELECT 'stock' AS table_name, false AS created, count(*) AS row_count FROM stock
UNION ALL SELECT 'stock_quotes', false, count(*) FROM stock_quotes
UNION ALL VALUES ('stock_indicators', true, 0), ('stock_dividends', true, 0)
"""

RELOADED_TICKERS_SQL = f"""
WITH {SINGLE_LOADS}
SELECT symbol, bool_or(stored) AS held_before, bool_or(NOT stored) AS held_after
FROM (SELECT symbol, true AS stored FROM stock_indicators UNION ALL SELECT symbol, false FROM new_snapshot)
GROUP BY symbol
"""
