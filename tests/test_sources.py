"""Parsing of landed API responses and the paging rules, on small made-up responses."""

from __future__ import annotations

import datetime as dt
import json
import math

from aerolake.sources import  requests

FETCHED = dt.datetime(2024, 12, 25, 6, 0, tzinfo=dt.timezone.utc)


def _docs(spark, bodies, status=200):
    rows = [(i + 1, 10 + i, FETCHED, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, location_key bigint, fetched_at timestamp, status int, body string")


def _page(spark, rows):
    schema = ("page_id bigint, request_id bigint, sensor_key bigint, page int, attempt int, date_from string, "
              "date_to string, fetched_at timestamp, status int, error string, body string")
    return spark.createDataFrame(
        [(pid, req, sensor, page, att, "2024-12-18", "2024-12-25", FETCHED + dt.timedelta(seconds=pid), status,
          None, body) for pid, req, sensor, page, att, status, body in rows], schema)


def _record(value, utc="2024-12-18T00:00:00Z", **extra):
    rec = {"value": value, "parameter": {"name": "o3", "units": "µg/m³"},
           "period": {"datetimeFrom": {"utc": utc, "local": "2024-12-18T01:00:00+01:00"}}}
    rec.update(extra)
    return rec


def _body(records):
    return json.dumps({"meta": {"limit": 1000, "found": len(records)}, "results": records})


def test_discover_sensors(spark):
    rows = [(1, [(5, "a"), (5, "b"), (0, "z"), (None, "n")]), (2, None), (3, [])]
    df = spark.createDataFrame(rows, "id bigint, sensors array<struct<id: bigint, name: string>>")
    assert [r.sensor_id for r in requests.discover_sensors(df).collect()] == [5]


def test_load_range_bounds(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 12, d, 12, tzinfo=dt.timezone.utc)) for d in (10, 17, 18, 24, 25)]
                               + [(1, None)], "sensor_id bigint, datetime_utc timestamp")
    got = sorted(r.datetime_utc.day for r in requests.load_range(df, as_of="2024-12-25").collect())
    assert got == [18, 24]
    got = sorted(r.datetime_utc.day for r in requests.load_range(df, date_from="2024-12-17").collect())
    assert got == [17, 18, 24, 25]
