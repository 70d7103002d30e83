"""DuckDB reference queries that independently verify each stream's final result after all input is processed."""

from quotemill.ingest.sql import QUOTE_ITEMS, SINGLE_LOADS
from quotemill.market.sql import SERIES_CTES
from quotemill.medallion.sql import (
    BRONZE_CTES,
    GOLD_STOCK_SQL,
    SILVER_COLUMNS,
    TYPED_QUOTES,
)
from quotemill.tables import STORED_TABLES

STREAM_INGEST_QUOTES_SQL = f"""
WITH {SINGLE_LOADS} SELECT response_id, position, symbol, regularMarketTime, regularMarketPrice FROM new_quote
"""

STREAM_BRONZE_FILES_SQL = f"WITH {BRONZE_CTES} " + " UNION ALL ".join(f"""
    SELECT file_id, '{spec.name}' AS table_name, count(line_no) AS records, count(DISTINCT symbol) AS symbols,
        max(id) AS max_id
    FROM (SELECT DISTINCT file_id FROM export_files WHERE folder = 'stocks/{spec.name}')
    LEFT JOIN bronze_{spec.name} USING (file_id)
    GROUP BY file_id""" for spec in STORED_TABLES)

STREAM_SILVER_QUOTES_SQL = f"SELECT DISTINCT id, {SILVER_COLUMNS} FROM {TYPED_QUOTES} SEMI JOIN stock USING (symbol)"

STREAM_GOLD_STOCK_SQL = GOLD_STOCK_SQL

STREAM_INTRADAY_BARS_SQL = f"""
WITH {SERIES_CTES}
SELECT symbol, date_trunc('hour', quote_time) AS hour_start, first(price ORDER BY quote_time, id) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY quote_time, id) AS close, count(*) AS quotes
FROM priced
GROUP BY symbol, hour_start
"""

STREAM_PRICE_ALERTS_SQL = f"""
WITH {SERIES_CTES}
SELECT symbol, market_day, if(change > 0, 'up', 'down') AS direction, first(id ORDER BY quote_time, id) AS first_id,
    min(quote_time) AS first_time, if(min(change) > 0, max(change), min(change)) AS peak_percent
FROM (SELECT *, regularMarketChangePercent AS change FROM dated)
WHERE abs(change) >= 5
GROUP BY symbol, market_day, direction
"""

STREAM_FEED_HEALTH_SQL = f"""
WITH {QUOTE_ITEMS}
SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', fetched_at)) - to_minutes(back) AS period_start,
    count(*) AS responses, count(*) FILTER (NOT sound) AS failed, count(fetch_error) AS transport_failed,
    2 * failed >= responses AS outage
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM quote_response)
GROUP BY period_start
"""
