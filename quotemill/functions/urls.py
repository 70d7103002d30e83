"""Build request URLs and keep access tokens out of stored data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED_TOKEN = "[token hidden]"

_TOKEN_PARAMETER = r'(?i)token(?:=|%3d|\\u003d)[^&\s"]*'


def build_request_url(endpoint: str, key: Column) -> Column:
    """Build the URL for a key. The token is added only at request time, so it never appears in a query plan."""
    return F.concat(F.lit(endpoint), key)


def hide_tokens(text: Column) -> Column:
    """Redact the ``token`` parameter of any URL in the text."""
    return F.regexp_replace(text, _TOKEN_PARAMETER, REDACTED_TOKEN)
