-- view quotes = silver.stocks_quotes
SELECT symbol, count(*) AS n FROM quotes GROUP BY symbol
