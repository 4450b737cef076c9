"""The paged fetcher against an in-process fake API (no network, no server)."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from aerolake.sources.fetch import Pace, Response, RetryPolicy, fetch_request, paged_scan


def _page(n: int) -> str:
    return json.dumps({"meta": {"found": n}, "results": [{"value": 1.0}] * n})


class FakeApi:
    """A made-up API answering from a script: {(page, attempt): Response}; unscripted pages fail with 502."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, path, params):
        page = params["page"]
        self.calls[page] = self.calls.get(page, 0) + 1
        return self.script.get((page, self.calls[page]), Response(502, None, {}, "502 Bad Gateway"))


def _run(script, waits=None):
    waits = waits if waits is not None else []
    api = FakeApi(script)
    rows = fetch_request({"request_id": 1, "key": 9, "path": "x", "params": "{}"}, api, 1000, RetryPolicy(),
                         waits.append, random.Random(0))
    return rows, waits


def test_stops_after_a_short_page():
    rows, _ = _run({(1, 1): Response(200, _page(1000)), (2, 1): Response(200, _page(1000)),
                    (3, 1): Response(200, _page(3))})
    assert [(r["page"], r["attempt"]) for r in rows] == [(1, 1), (2, 1), (3, 1)]


def test_stops_after_an_empty_page():
    rows, _ = _run({(1, 1): Response(200, _page(1000)), (2, 1): Response(200, _page(0))})
    assert len(rows) == 2


def test_rate_limit_waits_for_the_reset_header():
    rows, waits = _run({(1, 1): Response(429, None, {"x-ratelimit-reset": "3"}), (1, 2): Response(200, _page(5))})
    assert waits == [4.0] and [r["status"] for r in rows] == [429, 200]


def test_failing_page_keeps_earlier_pages_and_gives_up_after_six_attempts():
    rows, waits = _run({(1, 1): Response(200, _page(1000))})
    assert [r["page"] for r in rows] == [1] + [2] * 6
    assert len(waits) == 5 and all(w <= 60 for w in waits)


def test_client_errors_are_not_retried():
    rows, waits = _run({(1, 1): Response(404, "{}")})
    assert len(rows) == 1 and waits == []


def test_scan_runs_on_executors(spark):
    requests = spark.createDataFrame([(i, 100 + i, "x", "{}") for i in range(6)],
                                     "request_id bigint, key bigint, path string, params string")
    script = {(1, 1): Response(200, _page(1000)), (2, 1): Response(200, _page(7))}
    landed = paged_scan(requests, lambda row: FakeApi(script), partitions=3, sleep=lambda s: None)
    assert landed.count() == 12
    assert landed.where("page = 2").count() == 6


def test_tasks_keep_to_their_share_of_the_budget():
    now, waits = [0.0], []

    def sleep(seconds):
        waits.append(seconds)
        now[0] += seconds

    pace = Pace(2.0, sleep, lambda: now[0])
    api = pace.hold(lambda path, params: now[0])
    assert [api("x", {}), api("x", {})] == [0.0, 2.0]
    now[0] = 9.0
    assert [api("x", {}), api("x", {})] == [9.0, 11.0] and waits == [2.0, 2.0]


def test_budget_needs_a_number_of_partitions(spark):
    with pytest.raises(ValueError):
        paged_scan(spark.range(1), lambda row: None, requests_per_minute=60)
