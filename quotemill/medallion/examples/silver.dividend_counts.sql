-- view dividends = silver.stock_dividends
SELECT symbol_wihtout_sa AS symbol, count(*) AS n
FROM dividends
WHERE symbol_wihtout_sa IS NOT NULL
GROUP BY symbol_wihtout_sa
