"""Factories for test input rows and tables. Omitted columns default to null, and ids auto-increment."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.tables import INPUT_SCHEMAS

START_TIME = datetime(2024, 4, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_ids = itertools.count(1)


def stored(symbol: str, **columns) -> dict:
    return {"id": next(_ids), "symbol": symbol, **columns}


def quote(symbol: str, time: str | None, price: float | None = 10.0, **columns) -> dict:
    return stored(symbol, regularMarketTime=time, regularMarketPrice=price, **columns)


def make_daily_quotes(
    symbol: str, prices: Iterable[float], start_date: date = date(2023, 1, 2), **columns
) -> list[dict]:
    return [
        quote(
            symbol, f"{start_date + timedelta(day_offset)}T18:00:00Z", price, **columns
        )
        for day_offset, price in enumerate(prices)
    ]


def response(body=None, minute: float = 0, run_id: int = 1, **columns) -> dict:
    """Build a response row, JSON-encoding the body unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_ids),
        "run_id": run_id,
        "fetched_at": START_TIME + timedelta(minutes=minute),
        "body": body_text,
        **columns,
    }


def make_export_file(table_name: str, csv_text: str, minute: int = 0) -> dict:
    file_id = next(_ids)
    written_at = START_TIME + timedelta(minutes=minute)
    return {
        "file_id": file_id,
        "folder": f"stocks/{table_name}",
        "file_name": f"{file_id}.csv",
        "written_at": written_at,
        "csv_text": csv_text,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
