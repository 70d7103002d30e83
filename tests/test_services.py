"""Test feed services using stub transports, local files and a fake token."""

import json
import math
import time
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest

from quotemill.ingest.extract import extract_by_run
from quotemill.ingest.polling import Services, poll_feeds, summarize_poll
from quotemill.ingest.staging import Staging
from quotemill.runtime import create_local_dataframe
from quotemill.sources.inputs import read_input
from quotemill.sources.pacing import Pacing
from quotemill.sources.services import (
    Service,
    fetch_per_key,
    fetch_attribute_documents,
    fetch_dividend_series,
    fetch_documents,
)
from quotemill.sources.transports import http_series, http_text, to_strict_json
from quotemill.tables import DIVIDENDS, QUOTES, STOCK
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.rows import make_dataframe, stored

TOKEN = "made-up-secret"


@pytest.fixture
def stock(spark):
    return make_dataframe(
        spark,
        "stock",
        [stored(symbol) for symbol in ("GOOD3", "LIST3", "HTML3", "DOWN3")],
    )


@pytest.fixture
def transport(tmp_path):
    """Return a stub transport that responds based on the symbol in the URL and logs each call to a file."""
    call_log_path = str(tmp_path / "calls.txt")

    def stub_transport(url: str) -> str:
        with open(call_log_path, "a") as call_log:
            call_log.write(f"{url}\n")
        if "DOWN3" in url:
            raise ConnectionError(f"cannot reach {url} as {url.partition('=')[2]}")
        return (
            '{"error": true}'
            if "GOOD3" in url
            else "[]" if "LIST3" in url else "<html>"
        )

    return stub_transport


def test_fetch_documents_retries_only_transport_errors_and_returns_failures_as_rows(
    stock, transport, tmp_path
):
    service = Service(transport, "https://feed.example/", TOKEN)
    responses = fetch_documents(stock, service, str(tmp_path / "landing"))
    expected = [
        ("GOOD3", "ok", '{"error": true}'),
        ("LIST3", "ok", "[]"),
        ("HTML3", "decode", "<html>"),
        ("DOWN3", "transport", None),
    ]
    assert_rows_equal(responses.select("symbol", "status", "body"), expected)
    assert all(bool(row.error) == (row.status != "ok") for row in responses.collect())
    assert TOKEN not in f"{responses.collect()} {service}"
    calls = sorted((tmp_path / "calls.txt").read_text().split())
    expected_symbols = ["DOWN3"] * service.pacing.attempts + ["GOOD3", "HTML3", "LIST3"]
    assert calls == [
        f"https://feed.example/{symbol}?token={TOKEN}" for symbol in expected_symbols
    ]


def test_fetch_attribute_documents_requires_json_object_and_omits_unset_token(
    stock, transport, tmp_path
):
    responses = fetch_attribute_documents(
        stock, Service(transport), str(tmp_path / "landing")
    )
    assert_rows_equal(
        responses.filter("ok"), [("GOOD3.SA", True, '{"error": true}', None)]
    )
    assert responses.filter("NOT ok AND body IS NULL AND error <> ''").count() == 3
    assert "?" not in (tmp_path / "calls.txt").read_text()


def test_fetch_dividend_series_preserves_local_dates_and_nan_or_null_amounts(
    stock, tmp_path
):
    series_by_ticker = {
        "GOOD3.SA": (["2023-08-01T22:30:00-03:00", "NaT"], [math.nan, None, 1.0]),
        "LIST3.SA": (None, None),
        "HTML3.SA": ([1], ["x"]),
    }
    responses = fetch_dividend_series(
        stock, Service(lambda ticker: series_by_ticker[ticker]), str(tmp_path)
    )
    expected = [
        ("GOOD3.SA", True, ["2023-08-01", None], [math.nan, None, 1.0]),
        ("LIST3.SA", True, [], []),
        ("HTML3.SA", False, None, None),
        ("DOWN3.SA", False, None, None),
    ]
    assert_rows_equal(responses.drop("error"), expected)


def test_hints_are_passed_to_transport(spark, stock):
    hints = create_local_dataframe(spark, [("GOOD3", "v1")], "key string, etag string")
    responses = fetch_per_key(
        stock.select("symbol"),
        Service(lambda _, etag: etag, connections=2, hints=hints),
    )
    assert_rows_equal(
        responses.filter("body IS NOT NULL").select("key", "body"), [("GOOD3", "v1")]
    )


def test_polled_runs_can_be_ingested(spark, tmp_path):
    documents = {
        "list": {"stocks": ["AÇÃO3", "AÇÃO3F", "GONE3"]},
        "quote-AÇÃO3": {
            "results": [
                {"symbol": "AÇÃO3", "regularMarketTime": "2024-04-01T15:00:00Z"}
            ]
        },
        "info-AÇÃO3.SA": {"sector": "Finance"},
        "dividends-AÇÃO3.SA": {
            "dates": ["2024-03-01T00:00:00-03:00"],
            "amounts": [0.5],
        },
    }
    for name, document in documents.items():
        Path(tmp_path, name).write_text(json.dumps(document))
    base_url = f"file://{tmp_path}"
    log_dir = str(tmp_path / "logs")
    endpoints = Services(
        Service(http_text, f"{base_url}/list"),
        Service(http_text, f"{base_url}/quote-"),
        Service(http_text, f"{base_url}/info-"),
        Service(http_series, f"{base_url}/dividends-"),
    )
    staging = Staging(spark, str(tmp_path / "staging"))
    staging.ensure_tables()

    assert poll_feeds(staging.read(STOCK), endpoints, log_dir) == 1
    extract_by_run(log_dir, staging)
    assert_rows_equal(staging.read(QUOTES).select("symbol"), [("AÇÃO3",)])
    assert_rows_equal(
        staging.read(DIVIDENDS).drop("id"), [("AÇÃO3.SA", "2024-03-01", 0.5)]
    )
    assert staging.read_rejects().filter("stage = 'transport'").count() == 3

    assert poll_feeds(staging.read(STOCK), endpoints, log_dir) == 2
    assert ("quote_responses", 2, 2, 1) in to_sorted_rows(
        summarize_poll(spark, log_dir, 2)
    )
    assert (
        read_input(spark, log_dir, "quote_responses")
        .select("response_id")
        .distinct()
        .count()
        == 4
    )


def test_slow_request_times_out_and_token_is_appended_to_existing_query_string(stock):
    def echo_transport(url: str) -> str:
        time.sleep(60 * ("DOWN3" in url))
        return url

    service = Service(
        echo_transport,
        "https://feed.example/q?symbol=",
        TOKEN,
        pacing=Pacing(timeout_seconds=1, attempts=1),
    )
    responses = {
        row.key: row for row in fetch_per_key(stock.select("symbol"), service).collect()
    }
    assert (
        responses["GOOD3"].body == f"https://feed.example/q?symbol=GOOD3&token={TOKEN}"
    )
    assert responses["DOWN3"].fetch_error == "TimeoutError: no answer within 1 s"


@pytest.mark.parametrize("status, calls", [(503, 3), (429, 3), (404, 1)])
def test_retries_only_transient_errors_with_exponential_backoff(status, calls):
    call_times = []

    def failing_transport(url: str) -> str:
        call_times.append(time.monotonic())
        raise HTTPError(url, status, "refused", {}, None)

    with pytest.raises(HTTPError):
        Pacing(backoff_seconds=0.05).applied_to(failing_transport, connections=1)(
            "address"
        )
    assert len(call_times) == calls
    assert all(
        after - before >= 0.05 * 2**attempt
        for attempt, (before, after) in enumerate(pairwise(call_times))
    )


def test_retry_can_succeed_and_connections_share_rate_limit():
    call_times = []

    def flaky_transport(url: str) -> str:
        call_times.append(time.monotonic())
        if len(call_times) == 1:
            raise ConnectionError(url)
        return url

    send = Pacing(backoff_seconds=0, requests_per_second=40).applied_to(
        flaky_transport, connections=4
    )
    assert [send(url) for url in "abc"] == ["a", "b", "c"]
    assert call_times[-1] - call_times[0] > 0.25


def test_non_finite_attributes_are_serialized_as_null(stock, tmp_path):
    service = Service(
        lambda _: to_strict_json({"sector": "NaN", "unused": [math.nan, -math.inf]})
    )
    bodies = (
        fetch_attribute_documents(stock, service, str(tmp_path))
        .select("body")
        .distinct()
    )
    assert_rows_equal(bodies, [('{"sector": "NaN", "unused": [null, null]}',)])
