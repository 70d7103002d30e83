"""Built-in transports for :class:`quotemill.sources.services.Service`. They run on executors."""

import json
from urllib.parse import quote
from urllib.request import Request, urlopen

TIMEOUT_SECONDS = 30


def http_text(url: str, timeout: float = TIMEOUT_SECONDS) -> str:
    """Fetch a URL and return the response body as text. Raise on a timeout or an HTTP error status."""
    request = Request(
        quote(url, safe=":/?&=%@"), headers={"Accept": "application/json"}
    )
    with urlopen(request, timeout=timeout) as response:
        return response.read().decode(
            response.headers.get_content_charset() or "utf-8", errors="replace"
        )


def http_series(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[list, list]:
    """Fetch a JSON object from a URL and return its ``dates`` and ``amounts`` lists."""
    document = json.loads(http_text(url, timeout))
    return document["dates"], document["amounts"]


def yfinance_attributes(ticker: str) -> str:
    """Fetch a ticker's attributes as JSON. Requires the optional ``yfinance`` package on the executors."""
    return to_strict_json(_yfinance_ticker(ticker).info)


def to_strict_json(document: object) -> str:
    """Serialize a document to JSON, replacing NaN and infinite values with null because JSON does not support them."""
    return json.dumps(
        json.loads(json.dumps(document, default=str), parse_constant=lambda _: None)
    )


def yfinance_dividends(ticker: str) -> tuple[list, list]:
    """Fetch a ticker's dividends with exchange-local timestamps.

    Requires the optional ``yfinance`` package on the executors.
    """
    series = _yfinance_ticker(ticker).dividends
    return [timestamp.isoformat() for timestamp in series.index], series.tolist()


def _yfinance_ticker(ticker: str):
    try:
        import yfinance
    except ImportError as error:
        raise ImportError(
            "Install yfinance on the executors, or give the feed an HTTP endpoint"
        ) from error
    return yfinance.Ticker(ticker)
