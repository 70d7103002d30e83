-- Each listed stock's dividend record. Spark SQL over the views stock and stock_dividends.
WITH payment AS (
    SELECT DISTINCT
        id,
        left(symbol, length(symbol) - 3) AS symbol,
        try_cast(regexp_substr(paymentDate, r'^(?!0000)\d{4}-\d{2}-\d{2}\z') AS date) AS paid_on,
        amount
    FROM stock_dividends
),

record AS (
    SELECT
        symbol,
        count(*) AS payments,
        sum(amount) AS total_amount,
        min(paid_on) AS first_date,
        max(paid_on) AS last_date
    FROM payment
    GROUP BY symbol
)

SELECT symbol, coalesce(payments, 0) AS payments, total_amount, first_date, last_date
FROM stock
LEFT JOIN record USING (symbol)
