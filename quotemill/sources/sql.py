"""DuckDB SQL for the expected results of the round trips in :mod:`quotemill.sources.queries`."""

STORED_DIVIDENDS_SQL = "SELECT * FROM stock_dividends"

DIVIDENDS_AS_CSV_SQL = """
SELECT id, nullif(symbol, '') AS symbol, nullif(paymentDate, '') AS paymentDate, amount FROM stock_dividends
"""

QUOTES_AS_PARQUET_SQL = "SELECT * FROM stock_quotes"

PUBLISHED_INDICATORS_SQL = "SELECT * FROM stock_indicators"
