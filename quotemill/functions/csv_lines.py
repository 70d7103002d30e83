"""Split CSV text into lines and cells when the column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_COMMA_AND_CELL = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, keeping empty lines."""
    return F.when(text.contains("\r"), F.split(text, r"\r?\n")).otherwise(
        F.split(text, "\n")
    )


def split_blocks(text: Column, lines_per_block: int) -> Column:
    """Split text into blocks of up to ``lines_per_block`` complete lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:[^\n]*+(?:\n|\z)){{1,{lines_per_block}}}+"), 0
    )


def first_line(text: Column) -> Column:
    """Return the first line without scanning the whole text."""
    return split_lines(F.substring_index(text, "\n", 2))[0]


def split_cells(line: Column) -> Column:
    """Split a line into cells. Quoted cells escape quotes by doubling; backslashes and stray quotes are literal."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_CELL))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, lowercased for case-insensitive matching."""
    return split_cells(F.lower(line))


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & cell.rlike(rf"^{_QUOTED}\z"), content
    ).otherwise(cell)
