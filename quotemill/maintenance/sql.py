"""DuckDB SQL reference implementations used to independently verify the maintenance jobs."""

from quotemill.functions.sql import date, to_exchange_time, normalize_text, instant
from quotemill.ingest.sql import LISTINGS, SINGLE_LOADS
from quotemill.market.sql import SERIES_CTES
from quotemill.medallion.sql import BRONZE_CTES, TYPED_QUOTES
from quotemill.tables import INDICATORS

_MERGED_COLUMNS = ", ".join(
    f"if(list_contains(w.names, '{name.lower()}'), w.{name}, s.{name}) AS {name}"
    for name in ("symbol", "regularMarketPrice", "marketCap", "regularMarketTime")
)

MERGE_EXPORT_INTO_BRONZE_SQL = f"""
WITH {BRONZE_CTES},
winner AS (
    FROM bronze_stock_quotes WHERE len(cells) = len(names) AND id IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT coalesce(s.id, w.id) AS id, {_MERGED_COLUMNS},
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN w.id IS NULL THEN 'kept' ELSE 'matched' END AS action
FROM (SELECT DISTINCT * FROM {TYPED_QUOTES}) s FULL JOIN winner w ON s.id = w.id
"""

UPSERT_DIVIDENDS_SQL = f"""
WITH {SINGLE_LOADS},
stored AS (
    SELECT symbol, {date("paymentDate")} AS day, first(amount ORDER BY id) AS old_amount, true AS is_stored
    FROM stock_dividends WHERE day IS NOT NULL GROUP BY ALL
),
revised AS (
    SELECT symbol, paymentDate::date AS day, sum(amount) AS new_amount
    FROM (
        FROM valid_pair WHERE paymentDate IS NOT NULL AND amount IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY symbol, paymentDate ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    GROUP BY ALL
)
SELECT symbol, day AS paymentDate, coalesce(new_amount, old_amount) AS amount, old_amount,
    CASE WHEN new_amount IS NULL THEN 'kept' WHEN is_stored THEN 'matched' ELSE 'inserted' END AS action
FROM stored FULL JOIN revised USING (symbol, day)
"""

REFRESH_GOLD_QUOTES_SQL = f"""
WITH {SINGLE_LOADS}
SELECT coalesce({to_exchange_time(instant("regularMarketTime"))}::date::varchar, 'undated') AS day,
    count(id) AS rows_before, count(*) AS rows_after, count(DISTINCT symbol) AS symbols_after,
        bool_or(id IS NULL) AS touched
FROM (FROM stock_quotes UNION ALL BY NAME FROM new_quote)
GROUP BY day
"""

COMPACT_QUOTE_HISTORY_SQL = f"""
SELECT min(id) AS id, first(symbol ORDER BY id) AS symbol, quote_time,
    first(regularMarketPrice ORDER BY id) AS regularMarketPrice, count(*) AS copies
FROM (SELECT *, {instant("regularMarketTime")} AS quote_time FROM stock_quotes) q
GROUP BY {normalize_text("q.symbol")}, quote_time, if(quote_time IS NULL, q.id, NULL)
"""

PROFILE_HISTORY_SQL = f"""
WITH {SERIES_CTES},
filled AS (
    SELECT symbol, quote_time, id, [
        last_value(shortName IGNORE NULLS) OVER past,
        last_value(longName IGNORE NULLS) OVER past,
        last_value(logourl IGNORE NULLS) OVER past
    ] AS profile
    FROM dated WINDOW past AS (PARTITION BY symbol ORDER BY quote_time, id)
),
marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY quote_time, id) AS starts
    FROM filled
),
versioned AS (SELECT *, (sum(starts::int) OVER (PARTITION BY symbol ORDER BY quote_time, id))::int AS version
    FROM marked)
SELECT symbol, version, profile[1] AS shortName, profile[2] AS longName, profile[3] AS logourl,
    min(quote_time) AS valid_from, lead(min(quote_time)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
    count(*) AS quotes
FROM versioned
GROUP BY symbol, version, profile
"""

_ATTRIBUTE_COLUMNS = ", ".join(INDICATORS.attribute_columns)

INDICATOR_HISTORY_SQL = f"""
WITH {SINGLE_LOADS},
run AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS run_before
    FROM (SELECT DISTINCT run_id FROM taken_lookup)),
marked AS (
    SELECT *, (run_before, {_ATTRIBUTE_COLUMNS}) IS DISTINCT FROM lag((run_id, {_ATTRIBUTE_COLUMNS})) OVER own AS starts
    FROM snapshot JOIN run USING (run_id)
    WINDOW own AS (PARTITION BY symbol ORDER BY run_id)
)
SELECT symbol, min(run_id) AS first_run, max(run_id) AS last_run,
    max(run_id) = (SELECT max(run_id) FROM run) AS is_current, {_ATTRIBUTE_COLUMNS}
FROM (SELECT *, sum(starts::int) OVER (PARTITION BY symbol ORDER BY run_id) AS version FROM marked)
GROUP BY symbol, version, {_ATTRIBUTE_COLUMNS}
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in INDICATORS.attribute_columns
)

INDICATOR_SNAPSHOT_DIFF_SQL = f"""
WITH {SINGLE_LOADS}
SELECT coalesce(o.symbol, n.symbol) AS symbol,
    CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    o.recomendation AS old_recomendation, n.recomendation AS new_recomendation
FROM stock_indicators o FULL JOIN new_snapshot n ON o.symbol = n.symbol
WHERE changed_columns IS DISTINCT FROM ''
"""

LISTING_LIFECYCLE_SQL = f"""
WITH {LISTINGS}
SELECT symbol, count(id) > 0 AS stored, min(run_id) AS first_run, max(run_id) AS last_run,
    count(DISTINCT run_id) AS runs,
    CASE WHEN max(run_id) = (SELECT max(run_id) FROM listing_response WHERE sound) THEN 'listed'
        WHEN count(run_id) > 0 THEN 'dropped' ELSE 'absent' END AS status
FROM (FROM stock UNION ALL BY NAME FROM valid_symbol)
GROUP BY symbol
"""
