"""DuckDB SQL reference queries for cross-checking the market reports. They favour clarity over performance."""

from quotemill.functions.sql import date, to_exchange_time, instant

SERIES_CTES = f"""
    quote AS (
        SELECT DISTINCT *, regularMarketPrice AS price, {instant("regularMarketTime")} AS quote_time,
            {to_exchange_time("quote_time")}::date AS market_day
        FROM stock_quotes
    ),
    dated AS (FROM quote WHERE quote_time IS NOT NULL),
    priced AS (FROM dated WHERE price > 0),
    closing AS (
        SELECT symbol, market_day, price AS close, marketCap, regularMarketVolume AS volume,
            regularMarketChangePercent AS change
        FROM priced
        QUALIFY row_number() OVER (PARTITION BY symbol, market_day ORDER BY quote_time DESC, id DESC) = 1
    ),
    move AS (
        SELECT c.symbol, c.market_day, c.close / p.close - 1 AS gain, p.marketCap AS weight
        FROM closing c ASOF JOIN closing p ON c.symbol = p.symbol AND c.market_day > p.market_day
        WHERE c.market_day - p.market_day <= 5 AND c.close / p.close > 0.5 AND c.close / p.close < 2
    ),
    paid AS (
        SELECT DISTINCT id, symbol AS ticker, {date("paymentDate")} AS paid_on, amount
        FROM stock_dividends
        WHERE paid_on IS NOT NULL AND amount > 0
    )"""


def _last(relation: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_time DESC, id DESC) = 1)"


DAILY_BARS_SQL = f"""
WITH {SERIES_CTES},
tick AS (
    SELECT *, list_filter([price, regularMarketDayHigh, regularMarketDayLow], lambda level: level > 0) AS levels
    FROM priced
)
SELECT symbol, market_day,
    coalesce(
        first(regularMarketOpen ORDER BY quote_time, id) FILTER (regularMarketOpen > 0),
            first(price ORDER BY quote_time, id)
    ) AS open,
    max(list_max(levels)) AS high, min(list_min(levels)) AS low, last(price ORDER BY quote_time, id) AS close,
    max(regularMarketVolume) AS volume, count(*) AS quotes
FROM tick
GROUP BY symbol, market_day
"""

FILLED_DAILY_PRICES_SQL = f"""
WITH {SERIES_CTES},
grid AS (
    SELECT symbol, day
    FROM (SELECT symbol, min(market_day) AS since, max(market_day) AS until FROM closing GROUP BY symbol)
    JOIN (SELECT DISTINCT market_day AS day FROM closing) ON day BETWEEN since AND until
)
SELECT g.symbol, g.day AS market_day, close, c.market_day AS price_day, c.market_day < g.day AS is_filled
FROM grid g ASOF JOIN closing c ON g.symbol = c.symbol AND g.day >= c.market_day
"""

MONTHLY_PERFORMANCE_SQL = f"""
WITH {SERIES_CTES},
monthly AS (
    SELECT symbol, date_trunc('month', market_day)::date AS month, count(*) AS closes,
        arg_max(close, market_day) AS last_close
    FROM closing GROUP BY ALL
),
compared AS (
    SELECT m.*, m.last_close / p.last_close - 1 AS month_return
    FROM monthly m LEFT JOIN monthly p ON m.symbol = p.symbol AND p.month + INTERVAL 1 MONTH = m.month
)
SELECT *, if(month_return IS NULL, NULL, rank()
    OVER (PARTITION BY month ORDER BY month_return DESC NULLS LAST)) AS month_rank
FROM compared
"""

ROLLING_QUOTE_STATS_SQL = f"""
WITH {SERIES_CTES},
counted AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY market_day) AS n FROM closing)
SELECT c.symbol, c.market_day, c.close,
    avg(p.close) FILTER (c.n - p.n < 200) AS avg_close_200,
    avg(p.volume) FILTER (c.n - p.n < 10) AS avg_volume_10,
    avg(p.volume) FILTER (c.market_day - p.market_day < 90) AS avg_volume_3m,
    min(p.close) FILTER (c.market_day - p.market_day < 364) AS low_52w,
    max(p.close) FILTER (c.market_day - p.market_day < 364) AS high_52w
FROM counted c JOIN counted p ON c.symbol = p.symbol AND p.n <= c.n
GROUP BY ALL
"""


def _ema_sql(values: str, alpha: str) -> str:
    return f"list_reduce({values}, lambda so_far, next: {alpha} * next + (1 - {alpha}) * so_far)"


TREND_INDICATORS_SQL = f"""
WITH {SERIES_CTES},
stepped AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY market_day) AS step FROM closing),
history AS (
    SELECT symbol, market_day, close, list(close) OVER past AS closes,
        list(greatest(step, 0)) FILTER (step IS NOT NULL) OVER past AS gains,
        list(greatest(-step, 0)) FILTER (step IS NOT NULL) OVER past AS losses
    FROM stepped
    WINDOW past AS (PARTITION BY symbol ORDER BY market_day)
)
SELECT symbol, market_day, close, {_ema_sql("closes", "(2 / 13)")} AS ema_12,
    {_ema_sql("closes", "(2 / 27)")} AS ema_26,
    100 * {_ema_sql("gains", "(1 / 14)")}
        / nullif({_ema_sql("gains", "(1 / 14)")} + {_ema_sql("losses", "(1 / 14)")}, 0) AS rsi_14
FROM history
"""

DIVIDEND_YIELD_AT_PAYMENT_SQL = f"""
WITH {SERIES_CTES}
SELECT id, ticker, paid_on AS paymentDate, amount, market_day AS price_day, close, amount / close AS dividend_yield
FROM paid ASOF LEFT JOIN closing ON ticker = symbol || '.SA' AND paid_on > market_day
"""

TRAILING_DIVIDEND_YIELD_SQL = f"""
WITH {SERIES_CTES}
SELECT symbol, market_day, close, count(id) AS payments, coalesce(sum(amount), 0) AS dividends_12m,
    dividends_12m / close AS trailing_yield
FROM closing LEFT JOIN paid ON ticker = symbol || '.SA' AND paid_on <= market_day AND paid_on >= market_day - 364
GROUP BY symbol, market_day, close
"""

ANNUAL_DIVIDENDS_SQL = f"""
WITH {SERIES_CTES},
yearly AS (SELECT ticker, year(paid_on)::int AS year, count(*) AS payments, sum(amount) AS total
    FROM paid GROUP BY ALL),
streaked AS (SELECT *, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS streak FROM yearly)
SELECT y.ticker, y.year, y.payments, y.total, y.total / p.total AS growth_factor,
    (row_number() OVER (PARTITION BY y.ticker, y.streak ORDER BY y.year))::int AS streak_years
FROM streaked y LEFT JOIN yearly p ON y.ticker = p.ticker AND y.year = p.year + 1
"""

DIVIDEND_ADJUSTED_PRICES_SQL = f"""
WITH {SERIES_CTES},
adjustment AS (
    SELECT symbol, paid_on, (close - amount) / close AS multiplier
    FROM paid ASOF JOIN closing c ON ticker = symbol || '.SA' AND paid_on > market_day
    WHERE amount < close AND paid_on <= (SELECT max(market_day) FROM closing l WHERE l.symbol = c.symbol)
)
SELECT c.symbol, market_day, close, coalesce(product(multiplier), 1) AS factor, close * factor AS adjusted_close
FROM closing c LEFT JOIN adjustment a ON c.symbol = a.symbol AND paid_on > market_day
GROUP BY c.symbol, market_day, close
"""

RISK_SUMMARY_SQL = f"""
WITH {SERIES_CTES},
grown AS (SELECT *, product(1 + gain) OVER (PARTITION BY symbol ORDER BY market_day) AS wealth FROM move),
peaked AS (SELECT *, greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY market_day)) AS peak FROM grown)
SELECT symbol, count(*) AS "returns", stddev_samp(gain) * sqrt(252) AS volatility,
    list(gain ORDER BY gain)[ceil(count(*) / 20)::int] AS worst_5pct, max(1 - wealth / peak) AS max_drawdown
FROM peaked
GROUP BY symbol
HAVING count(*) >= 20
"""

MARKET_BETA_SQL = f"""
WITH {SERIES_CTES}
SELECT symbol, count(*) AS "returns",
    if(count(DISTINCT market) > 1, regr_slope(gain, market), NULL) AS beta,
    if(count(DISTINCT market) > 1, regr_intercept(gain, market), NULL) AS alpha,
    if(count(DISTINCT market) > 1 AND count(DISTINCT gain) > 1, corr(gain, market), NULL) AS correlation
FROM (SELECT *, avg(gain) OVER (PARTITION BY market_day) AS market FROM move)
GROUP BY symbol
HAVING count(*) >= 30
"""

PEER_CORRELATIONS_SQL = f"""
WITH {SERIES_CTES},
member AS (
    SELECT c.symbol, industry, last(marketCap ORDER BY market_day) AS worth
    FROM closing c JOIN stock_indicators i ON i.symbol = c.symbol || '.SA'
    WHERE industry IS NOT NULL
    GROUP BY ALL
),
leader AS (FROM member WHERE worth > 0
    QUALIFY row_number() OVER (PARTITION BY industry ORDER BY worth DESC, symbol) <= 10)
SELECT m.symbol, l.symbol AS leader, m.industry, count(*) AS days,
    if(count(DISTINCT a.gain) > 1 AND count(DISTINCT b.gain) > 1, corr(a.gain, b.gain), NULL) AS correlation
FROM member m
JOIN leader l ON m.industry = l.industry AND m.symbol <> l.symbol
JOIN move a ON a.symbol = m.symbol
JOIN move b ON b.symbol = l.symbol AND b.market_day = a.market_day
GROUP BY m.symbol, l.symbol, m.industry
HAVING count(*) >= 30
"""

SECTOR_SUMMARY_SQL = f"""
WITH {SERIES_CTES},
valued AS (
    SELECT coalesce(sector, 'Unknown') AS s, coalesce(industry, 'Unknown') AS i, marketCap, ebitda, debt, dy
    FROM stock_indicators f LEFT JOIN {_last("dated WHERE marketCap > 0")} q ON f.symbol = q.symbol || '.SA'
)
SELECT CASE grouping(s, i) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
    coalesce(s, 'All') AS sector, coalesce(i, 'All') AS industry, count(*) AS stocks, sum(marketCap) AS market_cap,
    sum(ebitda) AS total_ebitda, sum(debt) AS total_debt, median(dy) AS median_dy
FROM valued
GROUP BY ROLLUP (s, i)
HAVING count(*) > 0
"""


def _cume_dist_sql(metric: str) -> str:
    return f"if({metric} IS NULL, NULL, cume_dist() OVER (PARTITION BY sector, {metric} IS NULL ORDER BY {metric}))"


SECTOR_PERCENTILES_SQL = f"""
WITH {SERIES_CTES}
SELECT *, {_cume_dist_sql("dy")} AS dy_pct, {_cume_dist_sql("pe")} AS pe_pct, {_cume_dist_sql("leverage")} AS leverage_pct
FROM (
    SELECT f.symbol AS ticker, sector, dy, if(priceEarnings > 0, priceEarnings, NULL) AS pe,
        if(ebitda > 0, debt / ebitda, NULL) AS leverage
    FROM stock_indicators f LEFT JOIN {_last("dated")} q ON f.symbol = q.symbol || '.SA'
    WHERE sector IS NOT NULL
)
"""

SECTOR_INDEX_SQL = f"""
WITH {SERIES_CTES}
SELECT *, 100 * product(day_factor) OVER (PARTITION BY sector ORDER BY market_day) AS index_level
FROM (
    SELECT sector, market_day, count(*) AS members, 1 + sum(weight * gain) / sum(weight) AS day_factor
    FROM move m JOIN stock_indicators f ON f.symbol = m.symbol || '.SA'
    WHERE weight > 0 AND sector IS NOT NULL
    GROUP BY ALL
)
"""

STOCK_OVERVIEW_SQL = f"""
WITH {SERIES_CTES}
SELECT s.symbol, longName AS name, price, marketCap, quote_time, sector, dy, recomendation,
    count(p.id) AS dividends, max(paid_on) AS last_dividend_date,
        last(amount ORDER BY paid_on, p.id) AS last_dividend_amount
FROM stock s
LEFT JOIN {_last("priced")} q ON q.symbol = s.symbol
LEFT JOIN stock_indicators f ON f.symbol = s.symbol || '.SA'
LEFT JOIN paid p ON p.ticker = s.symbol || '.SA'
GROUP BY ALL
"""

TOP_MOVERS_SQL = f"""
WITH {SERIES_CTES},
entry AS (
    SELECT *, 'gainers' AS board, change AS figure, -change AS sort_key FROM closing WHERE change > 0
    UNION ALL SELECT *, 'losers', change, change FROM closing WHERE change < 0
    UNION ALL SELECT *, 'traded', close * volume, -close * volume FROM closing WHERE volume > 0
)
SELECT market_day, board, (row_number() OVER (PARTITION BY market_day, board ORDER BY sort_key, symbol))::int AS place,
    symbol, close, figure
FROM entry SEMI JOIN stock USING (symbol)
QUALIFY place <= 10
"""

MARKET_BREADTH_SQL = f"""
WITH {SERIES_CTES},
compared AS (
    SELECT c.symbol, c.market_day, c.close, arg_max(p.close, p.market_day) AS previous,
        max(p.close) FILTER (c.market_day - p.market_day <= 364) AS high,
        min(p.close) FILTER (c.market_day - p.market_day <= 364) AS low
    FROM closing c LEFT JOIN closing p ON c.symbol = p.symbol AND p.market_day < c.market_day
    GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY market_day))::bigint AS advance_decline_line
FROM (
    SELECT market_day, count(*) AS symbols, count(*) FILTER (close > previous) AS advancers,
        count(*) FILTER (close < previous) AS decliners, count(*) FILTER (close = previous) AS unchanged,
        count(*) FILTER (close > high) AS new_highs, count(*) FILTER (close < low) AS new_lows
    FROM compared
    GROUP BY market_day
)
"""

BACKTEST_MOMENTUM_SQL = f"""
WITH {SERIES_CTES},
candidate AS (
    SELECT month, symbol, round(product(1 + gain) FILTER (market_day < month), 9) AS momentum,
        coalesce(product(1 + gain) FILTER (market_day >= month), 1) AS growth
    FROM (SELECT DISTINCT date_trunc('month', market_day)::date AS month FROM move)
    JOIN move ON market_day >= month - INTERVAL 3 MONTH AND market_day < month + INTERVAL 1 MONTH
    GROUP BY month, symbol
    HAVING count(*) FILTER (market_day < month) >= 30
),
member AS (
    SELECT *, ceil(5 * row_number() OVER (PARTITION BY month ORDER BY momentum, symbol)
        / count(*) OVER (PARTITION BY month))::int AS portfolio
    FROM candidate
)
SELECT m.month, m.portfolio, count(*) AS members, count(*) - count(was.symbol) AS entered,
    avg(m.growth) AS month_factor, product(avg(m.growth)) OVER (PARTITION BY m.portfolio ORDER BY m.month) AS wealth
FROM member m
LEFT JOIN member was ON (was.symbol, was.portfolio) = (m.symbol, m.portfolio) AND was.month + INTERVAL 1 MONTH = m.month
GROUP BY m.month, m.portfolio
"""

DIVIDEND_EVENT_STUDY_SQL = f"""
WITH {SERIES_CTES},
excess AS (
    SELECT symbol || '.SA' AS ticker, market_day, dense_rank() OVER (ORDER BY market_day) AS day_no,
        gain - avg(gain) OVER (PARTITION BY market_day) AS excess
    FROM move
),
event AS (
    SELECT DISTINCT ticker, day_no AS event_no
    FROM paid ASOF JOIN (SELECT DISTINCT market_day, day_no FROM excess) ON paid_on <= market_day
    WHERE paid_on >= (SELECT min(market_day) FROM move)
)
SELECT (day_no - event_no)::int AS day_offset, count(*) AS events, avg(excess) AS mean_excess,
    stddev_samp(excess) AS stddev_excess, sum(mean_excess) OVER (ORDER BY day_offset) AS cumulative_excess
FROM event JOIN excess USING (ticker)
WHERE abs(day_no - event_no) <= 10
GROUP BY day_offset
"""

_SELECT_TICKS = f"SELECT id, symbol, regularMarketPrice AS price, {instant('regularMarketTime')} AS quote_time FROM"

_SPLIT_CTES = f"""
closing AS (
    SELECT symbol, {to_exchange_time("quote_time")}::date AS market_day,
        last(price ORDER BY quote_time, id, price) AS close
    FROM ({_SELECT_TICKS} quote_archive UNION ALL {_SELECT_TICKS} stock_quotes)
    WHERE price > 0 AND quote_time IS NOT NULL
    GROUP BY ALL
),
framed AS (
    SELECT *, lag(market_day) OVER own AS previous_day, lag(close) OVER own AS previous_close,
        median(close) OVER (own ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS level_before,
        median(close) OVER (own ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS level_after
    FROM closing
    WINDOW own AS (PARTITION BY symbol ORDER BY market_day)
    QUALIFY lag(close, 5) OVER own IS NOT NULL AND lead(close, 4) OVER own IS NOT NULL
),
measured AS (
    SELECT *, if(close < previous_close, 'split', 'reverse') AS kind,
        greatest(close, previous_close) / least(close, previous_close) AS jump, round(jump) AS whole,
        if(kind = 'split', level_before / level_after, level_after / level_before) AS shift
    FROM framed
),
split AS (
    SELECT symbol, market_day, previous_day, kind, whole::int AS ratio, previous_close, close, level_before, level_after
    FROM measured
    WHERE whole BETWEEN 2 AND 1000 AND jump / whole BETWEEN 0.9 AND 1.1 AND shift / whole BETWEEN 0.8 AND 1.2
)"""

SUSPECTED_SPLITS_SQL = f"WITH {_SPLIT_CTES} FROM split"

SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {_SPLIT_CTES}
SELECT c.symbol, c.market_day, c.close, coalesce(product(if(kind = 'split', ratio, 1 / ratio)), 1) AS shares,
    c.close / shares AS adjusted_close
FROM closing c LEFT JOIN split s ON s.symbol = c.symbol AND s.market_day > c.market_day
GROUP BY c.symbol, c.market_day, c.close
"""
