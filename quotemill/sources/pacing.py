"""Timeouts, retries with exponential backoff and rate limiting for requests to a remote service."""

import random
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Any
from urllib.error import HTTPError, URLError

_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Pacing:
    """Timeout, retry and rate limit settings for a service.

    Each attempt times out after ``timeout_seconds``. Transient errors are retried, up to ``attempts`` tries in total.
    The backoff starts at ``backoff_seconds`` and doubles with each retry, plus up to 50% jitter.
    ``requests_per_second`` limits the combined rate of all connections to the service.
    """

    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 0.5
    requests_per_second: float | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A request needs at least one attempt")

    def applied_to(
        self, transport: Callable[..., Any], connections: int
    ) -> Callable[..., Any]:
        """Wrap ``transport`` with this policy for one connection, dividing the rate limit among ``connections``."""
        min_interval = (
            connections / self.requests_per_second if self.requests_per_second else 0.0
        )
        next_request_at = time.monotonic() + random.uniform(0, min_interval)

        def send_with_policy(address: str, **hints: Any) -> Any:
            nonlocal next_request_at
            for attempt in range(self.attempts):
                time.sleep(max(next_request_at - time.monotonic(), 0))
                next_request_at = time.monotonic() + min_interval
                try:
                    return _call_with_timeout(
                        self.timeout_seconds, lambda: transport(address, **hints)
                    )
                except Exception as error:
                    if attempt + 1 == self.attempts or not _is_transient_error(error):
                        raise
                    time.sleep(
                        self.backoff_seconds * 2**attempt * random.uniform(1, 1.5)
                    )

        return send_with_policy


def _call_with_timeout(timeout_seconds: float, request: Callable[[], Any]) -> Any:
    """Enforce a timeout on a request whose client library sets none. The worker thread is not cancelled on timeout."""
    future: Future = Future()

    def run_request() -> None:
        try:
            future.set_result(request())
        except BaseException as error:
            future.set_exception(error)

    worker = threading.Thread(target=run_request, daemon=True)
    worker.start()
    worker.join(timeout_seconds)
    if not future.done():
        raise TimeoutError(f"no answer within {timeout_seconds:g} s")
    return future.result()


def _is_transient_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _TRANSIENT_STATUSES
    return isinstance(
        error.reason if isinstance(error, URLError) else error,
        TimeoutError | ConnectionError,
    )
