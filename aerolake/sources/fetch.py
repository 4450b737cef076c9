"""Paged API fetcher that runs on the executors and lands every attempt.

A request table (one row per key and date range) is spread over a fixed number
of partitions, which caps the number of concurrent connections to what the
API's rate limit allows; each task walks its requests page by page:

* pages start at 1 with ``limit=page_size``; a request stops after an empty or
  short page, or after a page that keeps failing; a failed request never
  stops the other requests, and its earlier pages are kept;
* each page gets up to ``max_attempts`` attempts; HTTP 429 waits for the
  ``x-ratelimit-reset`` header plus one second when it is numeric, other
  429s, 5xx responses and transport errors back off ``min(cap, 2**attempt +
  U(0, 1))`` seconds; other 4xx responses are not retried;
* after a success that leaves fewer than ``low_remaining`` requests in the
  rate window, the task pauses 1 to 2 seconds;
* with a budget of requests a minute, each task takes an equal share of it, so
  all tasks together never exceed the budget.

Every attempt becomes one landed row (``request_id, key, params, page, attempt,
fetched_at, status, error, body, wait_seconds``). Writing the result to the
landing folder before parsing makes later actions re-read the pages instead of
fetching again. The API key is read on the executor from an environment
variable, so it never appears in plans or tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

LANDED_SCHEMA = ("request_id bigint, key bigint, params string, page int, attempt int, fetched_at timestamp, status int, "
                 "error string, body string, wait_seconds double")


@dataclass
class Response:
    status: int | None
    body: str | None = None
    headers: dict = field(default_factory=dict)
    error: str | None = None


@dataclass
class RetryPolicy:
    max_attempts: int = 6
    cap_seconds: float = 60.0
    low_remaining: int = 5
    timeout_seconds: float = 30.0


class HttpTransport:
    """GET ``base_url + path`` with query parameters; the key travels in an ``X-API-Key`` header."""

    def __init__(self, base_url: str, api_key_env: str = "AEROLAKE_API_KEY", timeout_seconds: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.api_key_env = api_key_env
        self.timeout_seconds = timeout_seconds

    def __call__(self, path: str, params: dict) -> Response:
        import urllib.error
        import urllib.parse
        import urllib.request

        url = f"{self.base_url}/{path.lstrip('/')}?{urllib.parse.urlencode(params)}"
        headers = {"Accept": "application/json"}
        key = os.environ.get(self.api_key_env)
        if key:
            headers["X-API-Key"] = key
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                return Response(resp.status, resp.read().decode("utf-8"), dict(resp.headers))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return Response(err.code, body, dict(err.headers or {}), f"{err.code} {err.reason}")
        except OSError as err:
            return Response(None, None, {}, f"{type(err).__name__}: {err}")


def _n_results(body: str | None) -> int:
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return 0
    results = doc.get("results") if isinstance(doc, dict) else None
    return len(results) if isinstance(results, list) else 0


def _header(headers: dict, name: str) -> str | None:
    for k, v in headers.items():
        if k.lower() == name:
            return v
    return None


def _wait_after(resp: Response, attempt: int, policy: RetryPolicy, rng: random.Random) -> float | None:
    """Seconds to wait before the next attempt, or None when the failure is not retried."""
    backoff = min(policy.cap_seconds, 2 ** attempt + rng.random())
    if resp.status == 429:
        reset = _header(resp.headers, "x-ratelimit-reset")
        try:
            return float(reset) + 1.0
        except (TypeError, ValueError):
            return backoff
    if resp.status is None or resp.status >= 500:
        return backoff
    return None


def fetch_request(request: dict, transport: Callable[[str, dict], Response], page_size: int, policy: RetryPolicy,
                  sleep: Callable[[float], None], rng: random.Random) -> list[dict]:
    """Walk one request's pages; returns one landed row per attempt. A request with ``paged`` false has one page."""
    rows = []
    paged = request.get("paged", True)
    params = json.loads(request.get("params") or "{}")
    page = 1
    while True:
        succeeded = False
        wait = 0.0
        for attempt in range(1, policy.max_attempts + 1):
            resp = transport(request["path"], {**params, "page": page, "limit": page_size} if paged else params)
            rows.append({"request_id": request["request_id"], "key": request["key"], "params": request.get("params"),
                         "page": page, "attempt": attempt, "fetched_at": dt.datetime.now(dt.timezone.utc),
                         "status": resp.status, "error": resp.error, "body": resp.body, "wait_seconds": wait})
            if resp.status == 200:
                succeeded = True
                remaining = _header(resp.headers, "x-ratelimit-remaining")
                if remaining is not None and remaining.isdigit() and int(remaining) < policy.low_remaining:
                    sleep(1.0 + rng.random())
                break
            wait = _wait_after(resp, attempt, policy, rng)
            if wait is None or attempt == policy.max_attempts:
                break
            sleep(wait)
        if not paged or not succeeded or _n_results(rows[-1]["body"]) < page_size:
            return rows
        page += 1


class Pace:
    """Keeps the requests of one task a number of seconds apart."""

    def __init__(self, seconds: float, sleep: Callable[[float], None], clock: Callable[[], float] = time.monotonic):
        self.seconds = seconds
        self.sleep = sleep
        self.clock = clock
        self.free_at = clock()

    def wait(self) -> None:
        now = self.clock()
        if self.free_at > now:
            self.sleep(self.free_at - now)
        self.free_at = max(self.free_at, now) + self.seconds

    def hold(self, transport: Callable[[str, dict], Response]) -> Callable[[str, dict], Response]:
        """The transport, with a wait before each of its requests."""
        def paced(path: str, params: dict) -> Response:
            self.wait()
            return transport(path, params)
        return paced


def paged_scan(requests: DataFrame, transport_factory: Callable[[dict], Callable[[str, dict], Response]],
               page_size: int = 1000, policy: RetryPolicy | None = None, partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep, seed: int = 0,
               requests_per_minute: float | None = None) -> DataFrame:
    """Fetch every request of ``requests`` (``request_id, key, path, params`` JSON, perhaps ``paged``) on the executors.

    ``transport_factory`` builds the transport for one request row inside the
    task (for HTTP it ignores the row), so nothing unpicklable is shipped.
    ``requests_per_minute`` is the budget of the whole scan and needs ``partitions``.
    A task holds the pages of one request at a time.
    """
    if requests_per_minute and not partitions:
        raise ValueError("a request budget can only be shared out among a known number of partitions")
    policy = policy or RetryPolicy()
    seconds_apart = 60.0 * partitions / requests_per_minute if requests_per_minute else 0.0
    cols = ["request_id", "key", "params", "page", "attempt", "fetched_at", "status", "error", "body", "wait_seconds"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(seconds_apart, sleep)
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                rng = random.Random(f"{seed}:{rec['request_id']}")
                rows = fetch_request(rec, pace.hold(transport_factory(rec)), page_size, policy, sleep, rng)
                frame = pd.DataFrame(rows, columns=cols)
                yield frame.astype({"status": "Int32", "page": "int32", "attempt": "int32"})

    if partitions:
        requests = requests.repartition(partitions, "request_id")
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return requests.mapInPandas(run, LANDED_SCHEMA)
