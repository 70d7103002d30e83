"""DuckDB SQL equivalents of the column expressions, for independent verification. Other ``sql`` modules reuse them."""

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def instant(text: str) -> str:
    """Build SQL that parses a string as a UTC timestamp."""
    return rf"""timezone('UTC', CASE
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN try_cast({text} AS timestamptz)
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN timezone('America/Sao_Paulo', try_cast({text} AS timestamp))
    END)"""


def to_exchange_time(utc_timestamp: str) -> str:
    return f"timezone('America/Sao_Paulo', timezone('UTC', {utc_timestamp}))"


def date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE}') THEN try_cast({text} AS date) END"


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS double)) THEN try_cast({text} AS double) END"""


def cast_text(text: str, data_type: str) -> str:
    """Build SQL that casts a string to one of the lake's data types."""
    if data_type in ("int", "bigint"):
        return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {data_type}) END"
    parsers = {"double": number, "date": date, "timestamp": instant}
    return parsers[data_type](text) if data_type in parsers else f"nullif({text}, '')"


def normalize_text(text: str) -> str:
    return f"lower(strip_accents(rtrim({text}, ' ')))"


def strip_ticker_suffix(ticker: str) -> str:
    return f"left({ticker}, greatest(length({ticker}) - 3, 0))"


STOCK_TICKERS_SQL = "SELECT symbol, symbol || '.SA' AS ticker FROM stock"

DIVIDEND_SYMBOLS_SQL = f"SELECT id, d.symbol AS ticker, {strip_ticker_suffix('d.symbol')} AS symbol FROM stock_dividends d"

QUOTE_URLS_SQL = (
    "SELECT symbol, 'https://feed.example/api/quote/' || symbol AS url FROM stock"
)

SERIES_DATES_SQL = f"""
SELECT response_id, position::int AS position, ({date("left(written, 10)")})::varchar AS paymentDate
FROM (
    SELECT response_id, generate_subscripts(dates, 1) AS position, unnest(dates) AS written
    FROM (SELECT DISTINCT response_id, dates FROM dividend_responses)
)
"""
