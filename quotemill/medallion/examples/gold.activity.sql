-- view quoted = silver.quote_counts
-- view paid = silver.dividend_counts
SELECT symbol, quoted.n + paid.n AS n FROM quoted JOIN paid USING (symbol)
