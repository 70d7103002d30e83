"""Schemas for the four stored tables, the four response logs, the export log and the quote archive."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its data lake type and the constraints enforced in staging."""

    name: str
    type: str = "double"
    max_length: int | None = None
    required: bool = False

    @property
    def staged(self) -> "Field":
        """The staging version of this field, with timestamps and dates kept as raw strings from the feed."""
        if self.type in ("timestamp", "date"):
            return Field(self.name, "string", self.max_length, self.required)
        return self


ID = Field("id", "bigint", required=True)
SYMBOL = Field("symbol", "string", 10, required=True)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table with an id, a symbol and additional attribute columns.

    Snapshot tables are overwritten on each load; other tables only append rows with a new ``key``. ``recent_loads``
    indicates that each load covers only the most recent timestamps of a long history.
    """

    name: str
    key: tuple[str, ...]
    attributes: tuple[Field, ...] = ()
    snapshot: bool = False
    recent_loads: bool = False

    @property
    def fields(self) -> list[Field]:
        return [ID, SYMBOL, *self.attributes]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attribute_columns(self) -> list[str]:
        return [field.name for field in self.attributes]

    @property
    def record_fields(self) -> list[Field]:
        """The fields supplied by a feed: all staging columns except the id."""
        return [field.staged for field in (SYMBOL, *self.attributes)]

    @property
    def staging_schema(self) -> str:
        return ", ".join(f"{field.name} {field.staged.type}" for field in self.fields)

    @property
    def bronze_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# Column names, order, lengths and unique keys of the published tables. The misspellings "employes" and
# "recomendation" are kept for compatibility with downstream consumers.
STOCK = TableSpec("stock", key=("symbol",))

QUOTES = TableSpec(
    "stock_quotes",
    key=("symbol", "regularMarketTime"),
    recent_loads=True,
    attributes=(
        Field("shortName", "string", 100),
        Field("longName", "string", 100),
        Field("currency", "string", 10),
        Field("regularMarketPrice"),
        Field("regularMarketDayHigh"),
        Field("regularMarketDayLow"),
        Field("regularMarketDayRange", "string", 50),
        Field("regularMarketChange"),
        Field("regularMarketChangePercent"),
        Field("regularMarketTime", "timestamp", 50),
        Field("marketCap"),
        Field("regularMarketVolume"),
        Field("regularMarketPreviousClose"),
        Field("regularMarketOpen"),
        Field("averageDailyVolume10Day"),
        Field("averageDailyVolume3Month"),
        Field("fiftyTwoWeekLowChange"),
        Field("fiftyTwoWeekLowChangePercent"),
        Field("fiftyTwoWeekRange", "string", 50),
        Field("fiftyTwoWeekHighChange"),
        Field("fiftyTwoWeekHighChangePercent"),
        Field("fiftyTwoWeekLow"),
        Field("fiftyTwoWeekHigh"),
        Field("twoHundredDayAverage"),
        Field("twoHundredDayAverageChange"),
        Field("twoHundredDayAverageChangePercent"),
        Field("priceEarnings"),
        Field("earningsPerShare"),
        Field("logourl", "string", 250),
        Field("updatedAt", "timestamp", 50),
    ),
)

INDICATORS = TableSpec(
    "stock_indicators",
    key=("symbol",),
    snapshot=True,
    attributes=(
        Field("website", "string", 100),
        Field("country", "string", 100),
        Field("industry", "string", 100),
        Field("sector", "string", 100),
        Field("employes", "int"),
        Field("dy"),
        Field("pegRatio"),
        Field("recomendation", "string", 30),
        Field("ebitda"),
        Field("debt"),
        Field("earningsGrowth"),
    ),
)

DIVIDENDS = TableSpec(
    "stock_dividends",
    key=("symbol", "paymentDate"),
    attributes=(Field("paymentDate", "date", 50), Field("amount")),
)

STORED_TABLES = (STOCK, QUOTES, INDICATORS, DIVIDENDS)

_RESPONSE = "response_id bigint, run_id bigint, fetched_at timestamp"

INPUT_SCHEMAS = {
    **{spec.name: spec.staging_schema for spec in STORED_TABLES},
    "listing_responses": f"{_RESPONSE}, body string, fetch_error string",
    "quote_responses": f"{_RESPONSE}, symbol string, body string, fetch_error string",
    "indicator_responses": f"{_RESPONSE}, ticker string, body string, fetch_error string",
    "dividend_responses": f"{_RESPONSE}, ticker string, dates array<string>, amounts array<double>, fetch_error string",
    "export_files": "file_id bigint, folder string, file_name string, written_at timestamp, csv_text string",
    "quote_archive": (
        "id bigint, symbol string, regularMarketPrice double, regularMarketTime string, regularMarketVolume double"
    ),
}
