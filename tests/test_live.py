"""A whole live load against a made-up API, without network."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from aerolake.plans import live
from aerolake.schemas import BRONZE_LOCATIONS, BRONZE_MEASUREMENTS, BRONZE_SENSORS, struct_type
from aerolake.sources.fetch import Response

# Made-up answers: location 1 lists sensors 10 and 11, and location 2 is unknown to the API.
SENSORS = [{"id": 10, "name": "o3"}, {"id": 11, "name": "no2"}]


def _reading(hour: int) -> dict:
    time = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    return {"value": hour, "parameter": {"name": "o3", "units": "ppm"}, "locationId": 1,
            "period": {"datetimeFrom": {"utc": f"{time.isoformat()}Z", "local": f"{time.isoformat()}+00:00"}}}


class MadeUpApi:
    """Sensor 10 has 1,003 readings on two pages, sensor 11 has none. The first request for each path is throttled."""

    def __init__(self):
        self.called = set()

    def __call__(self, path, params):
        if path not in self.called:
            self.called.add(path)
            return Response(429, None, {"x-ratelimit-reset": "1"}, "429")
        if path == "locations/1":
            results = [{"id": 1, "name": "Site", "sensors": SENSORS}]
        elif path in ("sensors/10", "sensors/11"):
            results = {"id": int(path[-2:]), "name": "sensor"}
        elif path == "sensors/10/measurements":
            assert params["date_from"] == "2024-03-01" and params["limit"] == 1000
            results = [_reading(h) for h in range(1003)][1000 * (params["page"] - 1):][:1000]
        elif path == "sensors/11/measurements":
            results = []
        else:
            return Response(404, "{}", {}, "404")
        return Response(200, json.dumps({"meta": {}, "results": results}))


def _offline(row):
    raise ConnectionError("everything had landed")


@pytest.fixture()
def start(spark, warehouse):
    rows = {"locations": spark.createDataFrame([(1,), (2,), (None,)], "id bigint").selectExpr("id", *[
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in struct_type(BRONZE_LOCATIONS).fields[1:]]),
            "sensors": spark.createDataFrame([], BRONZE_SENSORS), "measurements": spark.createDataFrame([], BRONZE_MEASUREMENTS)}
    for name, table in rows.items():
        table.write.parquet(f"{warehouse}/start/{name}.parquet")
    return f"{warehouse}/start"


def test_live_load_lands_responses_and_takes_them_over(spark, start, warehouse, sf0001):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    load = {"landed_dir": f"{warehouse}/landed", "warehouse": f"{warehouse}/house", "as_of": "2024-03-08",
            "partitions": 2, "sleep": lambda seconds: None}
    loaded = live.live_load(spark, start, transport_factory=lambda row: MadeUpApi(), **load)
    assert loaded.count() == 1003 and {r.sensor_id for r in loaded.select("sensor_id").distinct().collect()} == {10}

    statuses = {}
    for name in ("location_docs", "sensor_docs", "measurement_pages"):
        landed = spark.read.parquet(f"{warehouse}/landed/{name}.parquet").drop("run")
        assert landed.dtypes == spark.read.parquet(f"{sf0001}/{name}.parquet").dtypes
        statuses[name] = sorted(r.status for r in landed.collect())
    # Location 2 is throttled, then unknown; that doesn't stop the others.
    assert statuses == {"location_docs": [200, 404, 429, 429], "sensor_docs": [200, 200, 429, 429],
                        "measurement_pages": [200, 200, 200, 429, 429]}

    again = live.live_load(spark, start, transport_factory=_offline, **load)
    assert again.count() == 1003
