"""A load straight from the API: fetch, land, and take over what was landed, stage by stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.derived import MARKER, matching
from aerolake.plans.common import lakehouse, landing
from aerolake.plans.loads import merge_location_docs, merge_measurement_pages, merge_sensor_docs
from aerolake.sources import fetch, requests

DEFAULT_PARTITIONS = 8


def as_docs(landed: DataFrame, key: str) -> DataFrame:
    """Fetched responses in the form of landed location or sensor responses."""
    return landed.select(F.monotonically_increasing_id().alias("doc_id"), F.col("key").alias(key), "fetched_at", "status", "body")


def as_pages(landed: DataFrame) -> DataFrame:
    """Fetched responses in the form of landed measurement pages."""
    dates = [F.get_json_object("params", f"$.{name}").alias(name) for name in ("date_from", "date_to")]
    return landed.select(F.monotonically_increasing_id().alias("page_id"), "request_id", F.col("key").alias("sensor_key"),
                         "page", "attempt", *dates, "fetched_at", "status", "error", "body")


def live_load(spark: SparkSession, start_dir: str, landed_dir: str, warehouse: str,
              transport_factory: Callable[[dict], Callable[[str, dict], fetch.Response]], as_of=None,
              location_ids: DataFrame | None = None, partitions: int = DEFAULT_PARTITIONS,
              requests_per_minute: float | None = None, **options) -> DataFrame:
    """Fetch locations, their sensors and the readings of these, and upsert them into bronze; returns the measurements.

    Each stage asks for what the stage before has stored. Raw responses land in `landed_dir`, one folder
    for this load, as `location_docs.parquet`, `sensor_docs.parquet` and `measurement_pages.parquet`, failed
    attempts included. A stage counts as landed once all of it is written: repeated after a stop, the load
    fetches only the stages that had not landed. Bronze tables that are missing start from `start_dir`.
    `location_ids` (one column) defaults to all locations known there, `as_of` to the current UTC date;
    `options` go to the fetcher.
    """
    land = landing(spark, start_dir)
    house = lakehouse(spark, start_dir, warehouse)

    def landed(name: str, wanted: DataFrame, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
        folder = f"{landed_dir.rstrip('/')}/{name}.parquet"
        if not matching(spark, f"{folder}/*/{MARKER}"):
            responses = fetch.paged_scan(requests.for_fetcher(wanted), transport_factory, partitions=partitions,
                                         requests_per_minute=requests_per_minute, **options)
            shape(responses).write.parquet(f"{folder}/run=r{uuid.uuid4().hex}")
        return spark.read.parquet(folder).drop("run")

    ids = land.locations.select("id") if location_ids is None else location_ids
    locations = merge_location_docs(house, land.locations, landed(
        "location_docs", requests.single_requests("locations", ids), lambda rows: as_docs(rows, "location_key")))
    sensors = merge_sensor_docs(house, land.sensors, landed(
        "sensor_docs", requests.single_requests("sensors", requests.discover_sensors(locations)),
        lambda rows: as_docs(rows, "sensor_key")))
    return merge_measurement_pages(house, land.measurements, landed(
        "measurement_pages", requests.paged_requests(sensors, as_of), as_pages))
