"""Bronze -> silver: unnest location sensors, attach coverage, enrich readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.time import iso_instant, local_time
from aerolake.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from aerolake.schemas import SILVER_COLUMNS

LOCATION_SENSOR_COLUMNS = [
    "location_id", "location_name", "locality", "timezone", "country_code", "latitude", "longitude",
    "sensor_id", "sensor_name", "parameter_id", "parameter_name", "parameter_units", "parameter_display_name",
]
COVERAGE_COLUMNS = ["percent_coverage", "observed_count", "expected_count", "datetime_first", "datetime_last"]


def location_sensors(locations: DataFrame) -> DataFrame:
    """One metadata row per location and listed sensor.

    NULL or empty sensor lists give no rows; every listed element gives one,
    including placeholder entries with id 0 or no parameter.
    """
    s = F.col("s")
    return (locations
            .select("id", "name", "locality", "timezone", "country", "coordinates", F.explode("sensors").alias("s"))
            .select(
                F.col("id").cast("bigint").alias("location_id"),
                F.col("name").alias("location_name"),
                "locality",
                "timezone",
                F.col("country.code").alias("country_code"),
                F.col("coordinates.latitude").cast("double").alias("latitude"),
                F.col("coordinates.longitude").cast("double").alias("longitude"),
                s["id"].cast("bigint").alias("sensor_id"),
                s["name"].alias("sensor_name"),
                s["parameter"]["id"].cast("int").alias("parameter_id"),
                s["parameter"]["name"].alias("parameter_name"),
                s["parameter"]["units"].alias("parameter_units"),
                s["parameter"]["displayName"].alias("parameter_display_name"),
            ))


def sensor_coverage(sensors: DataFrame) -> DataFrame:
    """Coverage figures and coverage period of each bronze sensor row."""
    return sensors.select(
        F.col("id").cast("bigint").alias("sensor_id"),
        F.col("coverage.percentCoverage").cast("double").alias("percent_coverage"),
        F.col("coverage.observedCount").cast("int").alias("observed_count"),
        F.col("coverage.expectedCount").cast("int").alias("expected_count"),
        iso_instant(F.col("coverage.datetimeFrom.utc")).alias("datetime_first"),
        iso_instant(F.col("coverage.datetimeTo.utc")).alias("datetime_last"),
    )


def sensor_metadata(locations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Location sensors with their coverage; sensors without details keep NULL coverage."""
    flat = location_sensors(locations)
    coverage = sensor_coverage(sensors)
    return flat.join(coverage, "sensor_id", "left").select(*LOCATION_SENSOR_COLUMNS, *COVERAGE_COLUMNS)


def enrich_measurements(measurements: DataFrame, metadata: DataFrame, local_time_mode: str = "wall",
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Silver readings: every reading with the metadata of its sensor.

    A reading whose sensor is listed under two locations appears once per
    location; a reading of an unknown sensor is kept with NULL metadata, and
    its ``location_id`` is NULL too (it always comes from the metadata).
    ``keys`` are the columns that readings and metadata match on.
    """
    meta = metadata.select(
        *keys,
        F.col("location_id").alias("meta_location_id"),
        "location_name",
        F.col("locality").alias("city"),
        "country_code", "latitude", "longitude", "timezone", "sensor_name", "parameter_display_name",
        "percent_coverage",
    )
    facts = measurements.select(*keys, "datetime_utc", "datetime_local", "value", "unit", "parameter")
    joined = lookup_join(facts, meta, list(keys), "left", max_broadcast_rows)
    return joined.select(
        F.col("datetime_utc"),
        local_time(F.col("datetime_local"), local_time_mode).alias("datetime_local"),
        "value", "unit", "parameter",
        F.col("meta_location_id").alias("location_id"),
        "location_name", "city", "country_code", "latitude", "longitude", "timezone",
        "sensor_id", "sensor_name", "parameter_display_name", "percent_coverage",
    ).select(*SILVER_COLUMNS)


def silver(locations: DataFrame, sensors: DataFrame, measurements: DataFrame, local_time_mode: str = "wall",
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Bronze tables -> silver readings."""
    return enrich_measurements(measurements, sensor_metadata(locations, sensors), local_time_mode, max_broadcast_rows)
