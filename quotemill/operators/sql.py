"""DuckDB reference queries that independently verify :mod:`quotemill.operators.queries`."""

from quotemill.functions.sql import instant

_TIMED_QUOTES_CTE = f"""
WITH timed AS (SELECT symbol, id AS quote_id, {instant('regularMarketTime')} AS quote_time FROM stock_quotes)
"""

QUOTE_PRICES_SQL = (
    "SELECT id, symbol, longName AS name, regularMarketPrice AS price FROM stock_quotes"
)

FALLING_QUOTES_SQL = """
SELECT id, symbol, regularMarketChange FROM stock_quotes WHERE regularMarketChange < 0 AND regularMarketVolume > 0
"""

DIVIDENDS_BY_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, id) AS position, id, symbol, amount
FROM (SELECT DISTINCT * FROM stock_dividends)
"""

FILTER_ORDER_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY marketCap NULLS FIRST, id) AS position, id, symbol, marketCap, regularMarketVolume
FROM (SELECT DISTINCT * FROM stock_quotes)
WHERE currency = 'BRL' AND regularMarketVolume > 0
"""

STOCKS_WITH_QUOTES_SQL = f"""
{_TIMED_QUOTES_CTE} SELECT symbol, id AS stock_id, quote_id, quote_time FROM stock JOIN timed USING (symbol)
"""

STOCKS_AND_ANY_QUOTES_SQL = f"""
{_TIMED_QUOTES_CTE} SELECT symbol, id AS stock_id, quote_id, quote_time FROM stock LEFT JOIN timed USING (symbol)
"""

LATEST_QUOTES_SQL = f"""
{_TIMED_QUOTES_CTE}
SELECT DISTINCT * FROM timed QUALIFY quote_time IS NULL OR quote_time = max(quote_time) OVER (PARTITION BY symbol)
"""

LAST_QUOTE_TIMES_SQL = f"{_TIMED_QUOTES_CTE} SELECT symbol, max(quote_time) AS quote_time FROM timed GROUP BY symbol"

DISTINCT_PROFILES_SQL = (
    "SELECT symbol, shortName, longName, logourl FROM stock_quotes GROUP BY 1, 2, 3, 4"
)
