"""DuckDB SQL reference implementations of the data quality checks, used for independent verification."""

from quotemill.functions.sql import (
    strip_ticker_suffix,
    to_exchange_time,
    normalize_text,
    instant,
    number,
    cast_text,
)
from quotemill.ingest.sql import (
    KNOWN_QUOTE_KEYS,
    QUOTE_ITEMS,
    SINGLE_LOADS,
    map_json_type,
)
from quotemill.market.sql import SERIES_CTES
from quotemill.medallion.sql import BRONZE_CTES, CSV_LINES_CTES
from quotemill.tables import QUOTES, STORED_TABLES, Field, TableSpec

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({cast_text('cell', name)}) = count(cell) THEN '{name}'"
    for name in ("int", "bigint", "double", "date", "timestamp")
)

INFER_CSV_SCHEMA_SQL = f"""
WITH {CSV_LINES_CTES},
named AS (SELECT file_id, folder, unnest(list_distinct(names)) AS column_name FROM header),
filled AS (
    SELECT n.*, nullif(cells[list_position(names, column_name)], '') AS cell
    FROM named n LEFT JOIN record USING (file_id)
    WHERE column_name <> ''
)
SELECT folder, column_name,
    CASE WHEN count(cell) = 0 THEN 'string' {_TYPE_INFERENCE_CASES}
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
    count(DISTINCT file_id) AS files, count(cell) AS filled
FROM filled
GROUP BY folder, column_name
"""

_DECLARED_COLUMNS = ", ".join(
    f"('stocks/{spec.name}', '{f.name.lower()}', '{f.type}')"
    for spec in STORED_TABLES
    for f in spec.fields
)
_CAST_FAILURE_CASES = " ".join(
    f"WHEN '{name}' THEN {cast_text('cell', name)} IS NULL"
    for name in ("int", "bigint", "double", "date", "timestamp")
)

VALIDATE_RAW_FILES_SQL = f"""
WITH {CSV_LINES_CTES},
declared (folder, name, type) AS (VALUES {_DECLARED_COLUMNS}),
empty AS (SELECT DISTINCT file_id, folder FROM export_files WHERE csv_text = ''),
headed AS (FROM header ANTI JOIN empty USING (file_id)),
checked AS (
    SELECT *, cells[list_position(names, name)] AS cell FROM record JOIN declared USING (folder)
    WHERE len(cells) = len(names)
),
found (file_id, line_no, fault, column_name, folder) AS (
    SELECT file_id, 0, 'empty_file', '', folder FROM empty
    UNION ALL
    SELECT file_id, 1, 'unknown_column', name, folder
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM headed) ANTI JOIN declared USING (folder, name)
    UNION ALL
    SELECT file_id, 1, 'missing_column', name, folder FROM headed JOIN declared USING (folder) WHERE name NOT IN names
    UNION ALL SELECT file_id, line_no, 'cell_count', '', folder FROM record WHERE len(cells) <> len(names)
    UNION ALL SELECT file_id, line_no, 'required', name, folder FROM checked
    WHERE cell = '' AND name IN ('id', 'symbol')
    UNION ALL SELECT file_id, line_no, 'bad_value', name, folder FROM checked
    WHERE cell <> '' AND CASE type {_CAST_FAILURE_CASES} END
)
FROM found SEMI JOIN declared USING (folder)
"""


def _reconciliation_status_sql(spec: TableSpec) -> str:
    stored = ", ".join(
        cast_text(f.name, f.type) if f.staged.type == "string" else f.name
        for f in spec.fields
    )
    return f"""
        SELECT '{spec.name}' AS table_name, id,
            CASE WHEN count(e.whole) = 0 THEN 'stored_only' WHEN count(s.whole) = 0 THEN 'export_only'
                WHEN bool_and(s.whole IS NOT DISTINCT FROM e.whole) THEN 'same' ELSE 'different' END AS status
        FROM (SELECT id, ({stored}) AS whole FROM {spec.name}) s
        FULL JOIN (SELECT id, ({", ".join(spec.columns)}) AS whole FROM bronze_{spec.name} WHERE id IS NOT NULL) e
            USING (id)
        GROUP BY id"""


RECONCILE_EXPORT_SQL = f"""
WITH {BRONZE_CTES}
SELECT table_name, status, count(*) AS ids, min(id) AS min_id, max(id) AS max_id
FROM ({" UNION ALL ".join(map(_reconciliation_status_sql, STORED_TABLES))})
GROUP BY ALL
"""

QUOTE_FIELD_DRIFT_SQL = f"""
WITH {QUOTE_ITEMS}
SELECT *, lower(field) IN {KNOWN_QUOTE_KEYS} AS known, min(run_id) OVER (PARTITION BY field, json_type) AS first_run
FROM (
    SELECT run_id, key AS field, {map_json_type("type")} AS json_type, count(*) AS item_count
    FROM (FROM quote_member QUALIFY place = max(place) OVER (PARTITION BY response_id, position, key))
    GROUP BY ALL
)
"""

IGNORED_QUOTE_CORRECTIONS_SQL = f"""
WITH {SINGLE_LOADS}
SELECT response_id, position, symbol, regularMarketTime, first(regularMarketPrice) OVER holders AS kept_price,
    regularMarketPrice AS offered_price, first(id) OVER holders IS NOT NULL AS was_stored
FROM (FROM stock_quotes UNION ALL BY NAME FROM valid_quote)
WHERE regularMarketTime IS NOT NULL
WINDOW holders AS (
    PARTITION BY {normalize_text("symbol")}, {normalize_text("regularMarketTime")} ORDER BY id NULLS LAST, fetched_at, response_id,
        position
)
QUALIFY id IS NULL AND kept_price IS DISTINCT FROM offered_price
"""

QUOTE_LOAD_FUNNEL_SQL = f"""
WITH {SINGLE_LOADS},
response AS (SELECT response_id, run_id, sound, symbol IN (SELECT symbol FROM stock) AS taken FROM quote_response)
SELECT r.run_id, count(DISTINCT r.response_id) AS responses, count(*) FILTER (NOT taken) AS unlisted,
    count(*) FILTER (taken AND NOT sound) AS failed, count(i.position) AS items, count(stage) AS rejected,
    count(n.position) AS appended, count(i.position) FILTER (stage IS NULL AND n.position IS NULL) AS duplicates
FROM response r
LEFT JOIN quote_item i ON i.response_id = if(taken, r.response_id, NULL)
LEFT JOIN new_quote n ON n.response_id = i.response_id AND n.position = i.position
GROUP BY r.run_id
"""

FEED_FAILURE_STREAKS_SQL = f"""
WITH {QUOTE_ITEMS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS place,
        row_number() OVER (PARTITION BY symbol, sound ORDER BY fetched_at, response_id) AS place_among_like,
        count(*) OVER (PARTITION BY symbol) AS places
    FROM quote_response
)
SELECT arg_min(response_id, place) AS first_response_id, symbol, timezone('UTC', min(fetched_at)) AS started_at,
    timezone('UTC', max(fetched_at)) AS ended_at, count(*) AS failures, bool_or(place = places) AS is_open
FROM placed
WHERE NOT sound
GROUP BY symbol, place - place_among_like
HAVING count(*) >= 2
"""

MARKET_TIME_SQL = f"""
WITH {SERIES_CTES}
SELECT id, quote_time, strftime({to_exchange_time("quote_time")}, '%Y-%m-%d %H:%M:%S') AS local_time, market_day,
    (epoch_us({instant("updatedAt")}) - epoch_us(quote_time)) / 1e6 AS delay_seconds
FROM quote
"""

QUOTE_CONSISTENCY_AUDIT_SQL = f"""
WITH {SERIES_CTES},
parts AS (
    SELECT *, regularMarketDayLow AS low, regularMarketDayHigh AS high,
        string_split(regularMarketDayRange, ' - ') AS ends
    FROM quote
)
SELECT id, 'no_price' AS rule, symbol FROM parts WHERE price IS NULL OR price <= 0
UNION ALL SELECT id, 'no_time', symbol FROM parts WHERE quote_time IS NULL
UNION ALL SELECT id, 'low_above_high', symbol FROM parts WHERE low > high
UNION ALL SELECT id, 'outside_range', symbol FROM parts WHERE low <= high AND (price < low OR price > high)
UNION ALL SELECT id, 'change', symbol FROM parts
WHERE abs(price - regularMarketPreviousClose - regularMarketChange) > 0.015
UNION ALL
SELECT id, 'range_text', symbol FROM parts
WHERE ends IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
    AND (len(ends) = 2 AND {number("ends[1]")} = low AND {number("ends[2]")} = high) IS NOT TRUE
"""

PRICE_SPIKES_SQL = f"""
WITH {SERIES_CTES}
SELECT id, symbol, quote_time, price,
    median(price)
        OVER (PARTITION BY symbol ORDER BY quote_time, id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS reference_price
FROM priced
QUALIFY count(*) OVER (PARTITION BY symbol) >= 3 AND (price > 4 * reference_price OR price < reference_price / 4)
"""


def _column_profile_sql(field: Field) -> str:
    as_number = field.name if field.type == "double" else "NULL::double"
    as_text = field.name if field.staged.type == "string" else "NULL::varchar"
    return f"""
        SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count({field.name}) AS null_count,
            count(DISTINCT {field.name}) AS distinct_count, min({as_number}) AS min_value,
                max({as_number}) AS max_value,
            max(length({as_text}))::int AS max_length
        FROM stock_quotes"""


PROFILE_QUOTE_COLUMNS_SQL = " UNION ALL ".join(map(_column_profile_sql, QUOTES.fields))

SYMBOL_COVERAGE_SQL = f"""
WITH {SERIES_CTES},
indicator AS (SELECT {strip_ticker_suffix("symbol")} AS symbol FROM stock_indicators),
dividend AS (SELECT DISTINCT id, {strip_ticker_suffix("symbol")} AS symbol FROM stock_dividends),
known AS (SELECT symbol FROM stock UNION SELECT symbol FROM quote UNION FROM indicator UNION SELECT symbol
    FROM dividend)
SELECT symbol, symbol IN (SELECT symbol FROM stock) AS listed,
    (SELECT count(*) FROM quote q WHERE q.symbol = k.symbol) AS quotes,
    (SELECT count(*) FROM quote q WHERE q.symbol = k.symbol AND quote_time IS NULL) AS undated_quotes,
    (SELECT max(quote_time) FROM quote q WHERE q.symbol = k.symbol) AS last_quote_time,
    symbol IN (FROM indicator) AS has_indicators,
    (SELECT count(*) FROM dividend d WHERE d.symbol = k.symbol) AS dividends
FROM known k
"""

QUOTE_GAPS_SQL = f"""
WITH {SERIES_CTES},
seen AS (SELECT DISTINCT symbol, market_day FROM dated SEMI JOIN stock USING (symbol)),
due AS (
    SELECT symbol, day
    FROM (SELECT symbol, min(market_day) AS since FROM seen GROUP BY symbol)
    JOIN (SELECT DISTINCT market_day AS day FROM dated) ON day > since
)
SELECT d.symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
    max(day) = (SELECT max(market_day) FROM dated) AS is_open
FROM due d ASOF JOIN seen s ON d.symbol = s.symbol AND d.day >= s.market_day
WHERE d.day <> s.market_day
GROUP BY d.symbol, s.market_day
"""
