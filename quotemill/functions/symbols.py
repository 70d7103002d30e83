"""Helpers for symbols (``BKTRN3``), tickers (``BKTRN3.SA``) and staging key normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange's ticker suffix and the symbol suffix for fractional lots.
EXCHANGE_SUFFIX = ".SA"
FRACTIONAL_LOT_SUFFIX = "F"

_LATIN_GREEK_CYRILLIC = (*range(0x00C0, 0x0530), *range(0x1E00, 0x2000))


def add_suffix(symbol: Column) -> Column:
    """Convert a symbol to a ticker by appending the exchange suffix."""
    return F.concat(symbol, F.lit(EXCHANGE_SUFFIX))


def strip_suffix(ticker: Column) -> Column:
    """Remove the last three characters without checking that they are the suffix. Shorter strings become empty."""
    return F.left(ticker, F.length(ticker) - len(EXCHANGE_SUFFIX))


def has_suffix(ticker: Column) -> Column:
    """Check whether the ticker ends with the exact exchange suffix."""
    return ticker.endswith(EXCHANGE_SUFFIX)


def is_fractional(symbol: Column) -> Column:
    """Check whether the symbol has the fractional-lot (odd-lot) suffix."""
    return symbol.endswith(FRACTIONAL_LOT_SUFFIX)


def fold_key(text: Column) -> Column:
    """Normalize a key by lowercasing it and removing accents and trailing spaces.

    Unlike a collated string, the result compares bytewise, so it supports hash aggregation and sorts cheaply.
    """
    lowered = F.lower(F.rtrim(text))
    unaccented = F.regexp_replace(
        F.translate(lowered, *_build_accent_table()), r"\p{Mn}", ""
    )
    return F.when(F.length(text) == F.octet_length(text), lowered).otherwise(unaccented)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented lowercase letters and their Unicode NFD base letters, as arguments for ``translate``."""
    letters = [letter for letter in map(chr, _LATIN_GREEK_CYRILLIC) if letter.islower()]
    base_by_letter = {
        letter: base
        for letter in letters
        if (base := unicodedata.normalize("NFD", letter)[0]) != letter
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())
