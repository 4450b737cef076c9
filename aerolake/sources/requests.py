"""Request tables of the sensor and measurement loads, and the reload window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LOOKBACK_DAYS = 7
PAGE_SIZE = 1000


def discover_sensors(locations: DataFrame) -> DataFrame:
    """Distinct sensor ids listed under any location, without NULL and 0 placeholders."""
    return (locations
            .select(F.explode("sensors").alias("s"))
            .select(F.col("s.id").cast("bigint").alias("sensor_id"))
            .where(F.col("sensor_id").isNotNull() & (F.col("sensor_id") != F.lit(0)))
            .distinct())


def _date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    return F.lit(str(value)).cast("date")


def load_bounds(as_of=None, date_from=None, date_to=None) -> tuple[Column, Column]:
    """``[date_from, date_to)`` of a load as date columns.

    With neither bound the load covers ``as_of - 7 days`` to ``as_of`` (today
    in UTC by default); with one bound the other side stays open (NULL).
    """
    start, end = _date(date_from), _date(date_to)
    if start is None and end is None:
        anchor = _date(as_of) if as_of is not None else F.current_date()
        return F.date_sub(anchor, DEFAULT_LOOKBACK_DAYS), anchor
    null_date = F.lit(None).cast("date")
    return (start if start is not None else null_date), (end if end is not None else null_date)


def measurement_requests(sensors: DataFrame, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """One date-bounded request per distinct known sensor id."""
    start, end = load_bounds(as_of, date_from, date_to)
    return (sensors.select(F.col("id").cast("bigint").alias("sensor_id"))
            .where(F.col("sensor_id").isNotNull()).distinct()
            .select("sensor_id", start.alias("date_from"), end.alias("date_to")))


def load_requests(location_ids: DataFrame, locations: DataFrame, sensors: DataFrame, as_of=None) -> DataFrame:
    """Every request of a full load: stage, id, path, page, page_limit, date_from and date_to.

    Locations are asked for by the given ids, sensors as the locations list
    them, and measurements for every known sensor. Only measurements are paged
    and dated.
    """
    return single_requests("locations", location_ids).unionByName(
        single_requests("sensors", discover_sensors(locations))).unionByName(paged_requests(sensors, as_of))


def single_requests(stage: str, ids: DataFrame) -> DataFrame:
    """One request for each distinct id, the first column of `ids`, of the stage 'locations' or 'sensors'."""
    no_number, no_date = F.lit(None).cast("int"), F.lit(None).cast("date")
    key = F.col(ids.columns[0]).cast("bigint")
    return ids.select(F.lit(stage).alias("stage"), key.alias("id")).where(F.col("id").isNotNull()).distinct().select(
        "stage", "id", F.concat(F.lit(f"{stage}/"), F.col("id").cast("string")).alias("path"),
        no_number.alias("page"), no_number.alias("page_limit"), no_date.alias("date_from"), no_date.alias("date_to"))


def paged_requests(sensors: DataFrame, as_of=None) -> DataFrame:
    """The requests of the stage 'measurements': one for each known sensor."""
    return measurement_requests(sensors, as_of).select(
        F.lit("measurements").alias("stage"), F.col("sensor_id").alias("id"),
        F.concat(F.lit("sensors/"), F.col("sensor_id").cast("string"), F.lit("/measurements")).alias("path"),
        F.lit(1).alias("page"), F.lit(PAGE_SIZE).alias("page_limit"), "date_from", "date_to")


def for_fetcher(load: DataFrame) -> DataFrame:
    """Requests of `load_requests` in the form that the paged fetcher takes; it counts the pages itself."""
    return load.select(F.xxhash64("path", "date_from", "date_to").alias("request_id"), F.col("id").alias("key"), "path",
                       F.to_json(F.struct("date_from", "date_to")).alias("params"), F.col("page").isNotNull().alias("paged"))


def load_range(measurements: DataFrame, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Readings with ``date_from 00:00 UTC <= datetime_utc < date_to 00:00 UTC``; an open side is unbounded.

    The bounds are literals, so the filter pushes into the Parquet scan and
    prunes date partitions of a partitioned table.
    """
    start, end = load_bounds(as_of, date_from, date_to)
    cond = F.col("datetime_utc").isNotNull()
    if date_from is not None or (date_from is None and date_to is None):
        cond = cond & (F.col("datetime_utc") >= start.cast("timestamp"))
    if date_to is not None or (date_from is None and date_to is None):
        cond = cond & (F.col("datetime_utc") < end.cast("timestamp"))
    return measurements.where(cond)
