"""DuckDB reference SQL for independently validating the bronze, silver and gold tables."""

from quotemill.functions.sql import strip_ticker_suffix, date, instant, cast_text
from quotemill.ingest.sql import WHOLE_EXTRACT
from quotemill.medallion.models import GOLD_QUOTE_COLUMNS, SILVER_QUOTE_SOURCES
from quotemill.tables import DIVIDENDS, INDICATORS, QUOTES, STORED_TABLES, TableSpec

CSV_LINES_CTES = r"""
    raw_line AS (
        SELECT *, generate_subscripts(lines, 1)::int AS line_no, unnest(lines) AS line
        FROM (SELECT DISTINCT file_id, folder, written_at, regexp_split_to_array(csv_text, '\r?\n') AS lines
            FROM export_files)
    ),
    split_line AS (
        SELECT file_id, folder, written_at, line_no, line, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
        ) AS cells
        FROM raw_line
    ),
    header AS (
        SELECT file_id, folder, list_transform(cells, lambda name: lower(name)) AS names FROM split_line
        WHERE line_no = 1
    ),
    record AS (FROM split_line JOIN header USING (file_id, folder) WHERE line_no > 1 AND line <> '')"""


def _bronze_cte(spec: TableSpec) -> str:
    column_exprs = [
        cast_text(f"cells[list_position(names, '{f.name.lower()}')]", f.type)
        + f" AS {f.name}"
        for f in spec.fields
    ]
    return f"bronze_{spec.name} AS (SELECT *, {', '.join(column_exprs)} FROM record WHERE folder = 'stocks/{spec.name}')"


BRONZE_CTES = ", ".join([CSV_LINES_CTES, *map(_bronze_cte, STORED_TABLES)])

TYPED_QUOTES = f"(SELECT * REPLACE ({instant('regularMarketTime')} AS regularMarketTime) FROM stock_quotes)"
SILVER_COLUMNS = ", ".join(
    f'{source} AS "{name}"' for name, source in SILVER_QUOTE_SOURCES.items()
)


def _stock_directory_sql(stocks: str, quotes: str) -> str:
    """Build SQL joining each stock to the distinct profiles from its latest quotes and any with a null timestamp."""
    return f"""
        SELECT DISTINCT symbol, shortName, longName, logourl
        FROM (SELECT symbol FROM {stocks}) LEFT JOIN (
            FROM {quotes} QUALIFY (regularMarketTime < max(regularMarketTime) OVER (PARTITION BY symbol)) IS NOT TRUE
        ) USING (symbol)"""


LOAD_BRONZE_SQL = (
    f"WITH {BRONZE_CTES} SELECT {', '.join(QUOTES.columns)} FROM bronze_stock_quotes"
)

CLEAN_TABLE_SQL = f"WITH {BRONZE_CTES} SELECT {', '.join(SILVER_QUOTE_SOURCES.values())} FROM bronze_stock_quotes"

SILVER_STOCKS_QUOTES_SQL = f"SELECT {SILVER_COLUMNS} FROM {TYPED_QUOTES} WHERE symbol IN (SELECT symbol FROM stock)"

SILVER_STOCK_INDICATORS_SQL = f"SELECT {strip_ticker_suffix('symbol')} AS symbol_wihtout_sa, * FROM stock_indicators"

SILVER_STOCK_DIVIDENDS_SQL = f"""
SELECT {strip_ticker_suffix("symbol")} AS symbol_wihtout_sa, * REPLACE ({date("paymentDate")} AS paymentDate) FROM stock_dividends
"""

GOLD_STOCK_SQL = _stock_directory_sql("stock", TYPED_QUOTES)

GOLD_STOCK_QUOTES_SQL = f"SELECT {', '.join(GOLD_QUOTE_COLUMNS)} FROM {TYPED_QUOTES}"

GOLD_STOCK_INDICATORS_SQL = (
    f"SELECT symbol, * EXCLUDE (id, symbol) FROM ({SILVER_STOCK_INDICATORS_SQL})"
)

GOLD_STOCK_DIVIDENDS_SQL = (
    f"SELECT symbol, * EXCLUDE (id, symbol) FROM ({SILVER_STOCK_DIVIDENDS_SQL})"
)

_ROW_COUNT_SOURCES = {
    **{("bronze", spec.name): f"bronze_{spec.name}" for spec in STORED_TABLES},
    ("silver", "stocks_quotes"): "bronze_stock JOIN bronze_stock_quotes USING (symbol)",
    ("silver", "stock_indicators"): "bronze_stock_indicators",
    ("silver", "stock_dividends"): "bronze_stock_dividends",
    **{("gold", spec.name): f"bronze_{spec.name}" for spec in STORED_TABLES},
    (
        "gold",
        "stock",
    ): f"({_stock_directory_sql('bronze_stock', 'bronze_stock_quotes')})",
}

RUN_MEDALLION_SQL = f"WITH {BRONZE_CTES} " + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count, "
    f"count(DISTINCT symbol) AS symbol_count FROM {source}"
    for (layer, table), source in _ROW_COUNT_SOURCES.items()
)

FEEDS_TO_GOLD_SQL = f"""
WITH {WHOLE_EXTRACT},
exported AS (
    SELECT nullif(symbol, '') AS symbol, nullif(shortName, '') AS shortName, nullif(longName, '') AS longName,
        nullif(logourl, '') AS logourl, {instant("regularMarketTime")} AS regularMarketTime
    FROM (FROM stock_quotes UNION ALL BY NAME FROM new_quote)
)
{_stock_directory_sql("(SELECT nullif(symbol, '') AS symbol FROM listed)", "exported")}
"""

_DECLARED_COLUMNS = ", ".join(
    f"('stocks/{spec.name}', '{field.name.lower()}', '{field.type}')"
    for spec in (INDICATORS, DIVIDENDS)
    for field in spec.fields
)
_CASTS_BY_TYPE = {
    name: cast_text("cell", name)
    for name in ("int", "bigint", "double", "date", "timestamp")
} | {
    "boolean": "if(lower(cell) IN ('true', 'false'), lower(cell), NULL)",
    "string": "cell",
}
_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({value}) = count(cell) THEN '{name}'"
    for name, value in _CASTS_BY_TYPE.items()
)


def _count_by_type_sql(quantifier: str) -> str:
    counts = " ".join(
        f"WHEN '{name}' THEN count({quantifier} {value})"
        for name, value in _CASTS_BY_TYPE.items()
    )
    return f"CASE data_type {counts} END"


CONVERT_CSV_SETS_SQL = f"""
WITH {CSV_LINES_CTES},
known (folder, column_name, type) AS (VALUES {_DECLARED_COLUMNS}),
named AS (
    FROM (SELECT DISTINCT folder, unnest(names) AS column_name FROM header) FULL JOIN known USING (folder, column_name)
    WHERE column_name <> '' AND folder IN (SELECT folder FROM header)
)
SELECT folder, column_name, type IS NOT NULL AS declared,
    coalesce(type, CASE WHEN count(cell) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} END) AS data_type,
    count(line_no) AS row_count, {_count_by_type_sql("ALL")} AS filled, {_count_by_type_sql("DISTINCT")} AS distinct_values
FROM (
    SELECT *, nullif(cells[list_position(names, column_name)], '') AS cell FROM named LEFT JOIN record USING (folder)
)
GROUP BY folder, column_name, type
"""
