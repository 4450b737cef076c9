"""Low-cost locations checked against the nearest reference-grade monitor."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numeric import exact_mean, exact_sums, is_non_finite

SERIES = ["location_id", "parameter", "unit"]
MEAN_PLACES = 4
EARTH_RADIUS_KM = 6371.0
#: Edges of the grid cells searched in turn, in earth radii: 13, 100 and 800 km, then the whole globe.
CELL_EDGES = (0.002, 0.016, 0.128, 2.1)


def hourly_means(silver: DataFrame) -> DataFrame:
    """Mean of the finite values of each location, pollutant, unit and UTC hour, to 4 places. Repeated rows count."""
    value = F.col("value")
    usable = silver.where(value.isNotNull() & ~is_non_finite(value)).dropna(subset=[*SERIES, "datetime_utc"])
    sums = usable.groupBy(*SERIES, F.date_trunc("hour", "datetime_utc").alias("hour")).agg(
        F.count("*").alias("n"), *[total.alias(name) for name, total in exact_sums(value).items()])
    return sums.select(*SERIES, "hour", exact_mean(F.col("n"), MEAN_PLACES).alias("mean"))


def places(locations: DataFrame) -> DataFrame:
    """Smallest latitude and longitude of each location id that has both, and whether any row calls it a monitor."""
    spot = F.struct(F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude"))
    both = F.col("coordinates.latitude").isNotNull() & F.col("coordinates.longitude").isNotNull()
    return locations.where("id IS NOT NULL").groupBy(F.col("id").alias("location_id")).agg(
        F.min(F.when(both, spot)).alias("place"),
        F.bool_or(F.coalesce("isMonitor", F.lit(False))).alias("is_monitor")).where("place IS NOT NULL")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two places."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cell(place: str, edge: float) -> list[Column]:
    """Grid cell of a place on the unit globe; in space there are no poles and no date line to mind."""
    lat, lon = F.radians(f"{place}.latitude"), F.radians(f"{place}.longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / edge).alias(name) for axis, name in zip(axes, "xyz")]


def nearest_monitors(hourly: DataFrame, where: DataFrame) -> DataFrame:
    """For each series of a location that is no monitor: the nearest monitor with an hour of the same pollutant and unit.

    Monitors are looked for in the cells around a location, first small ones, then larger. So only series
    without a fitting monitor within 800 km meet monitors all over the globe. Ties go to the smaller id.
    Shared hours are found on one bit mask a day instead of hours.
    """
    days = hourly.groupBy(*SERIES, F.to_date("hour").alias("day")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(hour))")).alias("hours")).join(where, "location_id").checkpoint()
    checked = days.where(~F.col("is_monitor")).drop("is_monitor")
    monitors = days.where("is_monitor").select(
        F.col("location_id").alias("monitor_id"), "parameter", "unit", "day", F.col("hours").alias("monitor_hours"),
        F.col("place").alias("monitor_place"))
    measured = monitors.groupBy("parameter", "unit", "day").agg(F.bit_or("monitor_hours").alias("monitor_hours"))
    shares_hour = F.col("hours").bitwiseAND(F.col("monitor_hours")) != 0
    left = checked.join(measured, ["parameter", "unit", "day"]).where(shares_hour).select(*SERIES, "place").distinct().checkpoint()
    offered = monitors.select("monitor_id", "parameter", "unit", "monitor_place").distinct()

    found = None
    for edge in CELL_EDGES:
        around = offered.select("*", *_cell("monitor_place", edge))
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        near = left.select("*", *_cell("place", edge)).join(around, ["parameter", "unit", "x", "y", "z"]).select(
            *SERIES, "monitor_id", distance_km("place", "monitor_place").alias("distance_km"))
        fitting = near.join(checked.drop("place"), SERIES).join(
            monitors.drop("monitor_place"), ["monitor_id", "parameter", "unit", "day"]).where(shares_hour)
        best = fitting.groupBy(*SERIES).agg(F.min(F.struct("distance_km", "monitor_id")).alias("best")).select(*SERIES, "best.*")
        # A monitor further away than a cell's edge may have nearer ones outside the cells searched.
        reach = 2 * EARTH_RADIUS_KM * math.asin(edge / 2) * (1 - 1e-9) if edge < 2 else math.inf
        settled = best.where(F.col("distance_km") <= reach).checkpoint()
        found = settled if found is None else found.unionByName(settled)
        left = left.join(settled, SERIES, "left_anti").checkpoint()
        if left.isEmpty():
            break
    return found


def _difference(a: str, b: str) -> Column:
    """Exact difference of two means, unless they are too large for a decimal."""
    exact = F.col(a).try_cast("decimal(33,4)") - F.col(b).try_cast("decimal(33,4)")
    return F.coalesce(exact.cast("double"), F.col(a) - F.col(b))


def _correlation(a: str, b: str) -> Column:
    """Pearson's correlation; null where either side is constant. `corr` itself fails on a constant in ANSI mode."""
    constant = (F.min(a) == F.max(a)) | (F.min(b) == F.max(b))
    return F.when(~constant, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def check_against_monitors(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Bias, mean absolute error and correlation of hourly means against the nearest monitor, over shared hours.

    One row per location, pollutant and unit that has such a monitor. The correlation is null where either
    side is constant. Needs a checkpoint folder.
    """
    hourly = hourly_means(silver).checkpoint()
    pairs = nearest_monitors(hourly, places(locations))
    theirs = hourly.select(F.col("location_id").alias("monitor_id"), "parameter", "unit", "hour",
                           F.col("mean").alias("monitor_mean"))
    shared = hourly.join(pairs, SERIES).join(theirs, ["monitor_id", "parameter", "unit", "hour"]).withColumn(
        "gap", _difference("mean", "monitor_mean"))
    sums = {"bias": exact_sums(F.col("gap")), "mae": exact_sums(F.abs("gap"))}
    out = shared.groupBy(*SERIES, "monitor_id", "distance_km").agg(
        F.count("*").alias("n_hours"), _correlation("mean", "monitor_mean").alias("correlation"),
        *[total.alias(f"{figure}_{name}") for figure, totals in sums.items() for name, total in totals.items()])
    for figure, totals in sums.items():
        named = out.withColumnsRenamed({f"{figure}_{name}": name for name in totals})
        out = named.withColumn(figure, exact_mean(F.col("n_hours"), MEAN_PLACES)).drop(*totals)
    return out.select(*SERIES, "monitor_id", "distance_km", "n_hours", "bias", "mae", "correlation")
