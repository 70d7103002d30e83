"""DuckDB reference SQL for independently validating issuer groups. The ML models have no SQL equivalent."""

ISSUER_GROUPS_SQL = """
WITH RECURSIVE
known AS (SELECT symbol FROM stock UNION SELECT symbol FROM stock_quotes),
clue AS (
    SELECT symbol, 'name' AS kind, lower(trim(longName, ' ')) AS text FROM stock_quotes
    UNION
    SELECT k.symbol, 'site', lower(trim(website, ' '))
    FROM known k JOIN stock_indicators i ON i.symbol = k.symbol || '.SA'
),
link AS (SELECT DISTINCT a.symbol AS here, b.symbol AS there FROM clue a JOIN clue b USING (kind, text)
    WHERE text <> ''),
reach (symbol, other) AS (
    SELECT symbol, symbol FROM known
    UNION
    SELECT symbol, there FROM reach JOIN link ON other = here
)
SELECT symbol, min(other) AS issuer, count(*) AS members FROM reach GROUP BY symbol
"""
