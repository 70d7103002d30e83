"""Calling a remote service once per key, from all executors, with failures as values.

Calls are side effects that every action would repeat, so the answers are landed before anything reads them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.json_values import is_json, is_json_object
from quotemill.functions.symbols import add_suffix
from quotemill.functions.times import format_dates
from quotemill.functions.urls import hide_tokens, build_request_url
from quotemill.sources.lake import open_table
from quotemill.sources.pacing import Pacing

DOCUMENT_SCHEMA = "body string"
SERIES_SCHEMA = "dates array<string>, amounts array<double>"

_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Service:
    """How to ask a feed about one key.

    ``transport`` gets the address, which is ``endpoint``, the key and any ``token``. It returns the document's text,
    or for a series the pair of dates and amounts, and raises if the request fails. ``connections`` limits how many
    requests run at once. ``hints`` may hold one row per ``key`` whose other columns, such as a cache validator, the
    transport gets as keyword arguments. ``pacing`` sets the timeout, the retries and any rate limit.
    """

    transport: Callable[..., Any]
    endpoint: str = ""
    token: str = field(default="", repr=False)
    connections: int | None = None
    hints: DataFrame | None = None
    pacing: Pacing = Pacing()


def fetch_per_key(
    keys: DataFrame, service: Service, answer: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """One row per distinct key of the one-column ``keys``: ``key``, ``fetched_at``, the answer and ``fetch_error``."""
    requests = keys.toDF("key").distinct()
    if service.hints is not None:
        requests = requests.join(service.hints, "key", "left")
    # Requests wait on the network, so their number of tasks must not follow the few bytes that the keys take.
    connections = (
        service.connections or keys.sparkSession.sparkContext.defaultParallelism
    )
    requests = requests.repartition(connections, "key")

    schema = StructType.fromDDL(
        f"key string, fetched_at timestamp, {answer}, fetch_error string"
    )
    arrow_schema = to_arrow_schema(schema)
    answer_fields = list(arrow_schema)[2:-1]
    transport = service.transport
    token = service.token
    pacing = service.pacing

    def call(send: Callable[..., Any], /, key: str, url: str, **hints: Any) -> dict:
        row = {"key": key, "fetched_at": datetime.now(UTC)}
        try:
            returned = send(
                f"{url}{'&' if '?' in url else '?'}token={token}" if token else url,
                **hints,
            )
            values = returned if len(answer_fields) > 1 else [returned]
            # Converting here makes an answer of the wrong type fail its own request rather than the task.
            return row | {
                f.name: pa.scalar(v, f.type).as_py()
                for f, v in zip(answer_fields, values, strict=True)
            }
        except Exception as error:
            return row | {
                "fetch_error": _redact_token(f"{type(error).__name__}: {error}", token)
            }

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = pacing.applied_to(transport, connections)
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                answers = [
                    call(send, **request)
                    for request in batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(answers, arrow_schema)

    answers = requests.withColumn(
        "url", build_request_url(service.endpoint, F.col("key"))
    ).mapInArrow(call_all, schema)
    return answers.withColumn("fetch_error", hide_tokens(F.col("fetch_error")))


def fetch_documents(stock: DataFrame, service: Service, landing: str) -> DataFrame:
    """Request one JSON document per symbol; ``status`` tells a failed transport from an undecodable body."""
    answers = _persist_responses(
        fetch_per_key(stock.select("symbol"), service), landing
    )
    status = (
        F.when(F.col("fetch_error").isNotNull(), "transport")
        .when(is_json(F.col("body")), "ok")
        .otherwise("decode")
    )
    undecodable = F.when(
        F.col("status") == "decode", "the body is not well-formed JSON"
    )
    return answers.withColumn("status", status).select(
        F.col("key").alias("symbol"),
        build_request_url(service.endpoint, F.col("key")).alias("url"),
        "status",
        "body",
        F.coalesce("fetch_error", undecodable).alias("error"),
    )


def fetch_attribute_documents(
    stock: DataFrame, service: Service, landing: str
) -> DataFrame:
    """Look up each stock's attributes by its ticker. Only a JSON object is a success."""
    answers = _persist_responses(
        fetch_per_key(stock.select(add_suffix(F.col("symbol"))), service), landing
    )
    error = F.coalesce(
        "fetch_error",
        F.when(~is_json_object(F.col("body")), "the body is no JSON object"),
    )
    ok = F.col("error").isNull()
    return answers.withColumn("error", error).select(
        F.col("key").alias("ticker"),
        ok.alias("ok"),
        F.when(ok, F.col("body")).alias("body"),
        "error",
    )


def fetch_dividend_series(
    stock: DataFrame, service: Service, landing: str
) -> DataFrame:
    """Look up each stock's whole dividend history by its ticker, with the dates as the exchange wrote them."""
    answers = _persist_responses(
        fetch_per_key(
            stock.select(add_suffix(F.col("symbol"))), service, SERIES_SCHEMA
        ),
        landing,
    )
    ok = F.col("fetch_error").isNull()
    return answers.select(
        F.col("key").alias("ticker"),
        ok.alias("ok"),
        F.when(ok, F.coalesce(format_dates(F.col("dates")), F.array())).alias(
            "paymentDate"
        ),
        F.when(ok, F.coalesce("amounts", F.array())).alias("amount"),
        F.col("fetch_error").alias("error"),
    )


def _persist_responses(answers: DataFrame, landing: str) -> DataFrame:
    return open_table(answers.sparkSession, landing).overwrite(answers).read()


def _redact_token(message: str, token: str) -> str:
    return (
        message.replace(token, "***").replace(quote(token), "***") if token else message
    )
