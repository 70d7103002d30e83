"""Parse the feeds' timestamp and date strings, and convert timestamps to exchange-local time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange's time zone.
MARKET_ZONE = "America/Sao_Paulo"

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = rf"{_DATE}[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"
_SECONDS_PER_DAY = 86_400


def read_time(text: Column, zone: str = MARKET_ZONE) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][offset]`` as a timestamp. Return null for other formats or invalid dates.

    A space may replace the ``T``. Strings without an offset are interpreted as local time in ``zone``.
    """
    zoned_text = F.when(text.rlike(rf"^{_TIMESTAMP_PATTERN}{_OFFSET}\z"), text).when(
        text.rlike(rf"^{_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit(f" {zone}"))
    )
    return zoned_text.try_cast("timestamp")


def read_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for other formats or invalid dates."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text).try_cast("date")


def market_day(timestamp: Column, zone: str = MARKET_ZONE) -> Column:
    """Return the exchange-local date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(_to_local_epoch_seconds(timestamp, zone) / _SECONDS_PER_DAY).cast("int")
    )


def format_market_time(timestamp: Column, zone: str = MARKET_ZONE) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in exchange-local time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "SECOND", _to_local_epoch_seconds(timestamp, zone), epoch
    ).cast("string")


def written_date(text: Column) -> Column:
    """Return the date prefix of a timestamp string without time zone conversion, or null if the date is invalid."""
    date_prefix = F.substring(text, 1, len("yyyy-MM-dd"))
    return F.when(read_date(date_prefix).isNotNull(), date_prefix)


def format_dates(timestamp_strings: Column) -> Column:
    """Extract the date prefix of each timestamp string in an array."""
    return F.transform(timestamp_strings, written_date)


def _to_local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    """Return wall-clock seconds since 1970 in ``zone``. This avoids casts, which would apply the session time zone."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
