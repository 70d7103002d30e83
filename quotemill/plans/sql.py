"""DuckDB reference queries that independently verify :mod:`quotemill.plans.queries`."""

from quotemill.functions.sql import strip_ticker_suffix, date
from quotemill.tables import STORED_TABLES

QUOTES_BY_CURRENCY_SQL = """
SELECT currency, sum(quotes)::bigint AS quotes, count(*) AS symbols, max(price) AS highest_price
FROM (SELECT currency, symbol, count(*) AS quotes, max(regularMarketPrice) AS price FROM stock_quotes GROUP BY ALL)
GROUP BY currency
"""

VIEW_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS view_name, count(*) AS row_count FROM {spec.name}"
    for spec in STORED_TABLES
)

DIVIDEND_SUMMARY_SQL = f"""
SELECT s.symbol, count(d.id) AS payments, sum(amount) AS total_amount, min(day) AS first_date, max(day) AS last_date
FROM stock s
LEFT JOIN (SELECT DISTINCT *, {date("paymentDate")} AS day FROM stock_dividends) d ON {strip_ticker_suffix("d.symbol")} = s.symbol
GROUP BY s.symbol
"""
