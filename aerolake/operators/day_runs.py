"""Unbroken runs of days: pollution episodes, and days for which a sensor's readings are missing.

Both reduce readings to one row per series and day before any window, so the
windows only see days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.aqi import health_risk
from aerolake.functions.numeric import is_non_finite
from aerolake.functions.time import iso_instant

#: Daily maximum from which on a day counts as high.
HIGH_FROM = 100.0
SERIES = ["location_id", "parameter", "unit"]


def pollution_episodes(silver: DataFrame, high_from: float = HIGH_FROM) -> DataFrame:
    """Maximal runs of consecutive local days whose largest value is at least `high_from`, per series.

    A series is a location, pollutant and unit, NULLs of the last two included.
    Readings without location, local time or finite value don't count.
    """
    usable = silver.where(F.col("location_id").isNotNull() & F.col("datetime_local").isNotNull()
                          & F.col("value").isNotNull() & ~is_non_finite(F.col("value")))
    days = (usable.groupBy(*SERIES, F.to_date("datetime_local").alias("day"))
            .agg(F.max("value").alias("peak")).where(F.col("peak") >= high_from))
    # Within a run, day and row number grow together, so their difference names the run.
    number = F.row_number().over(Window.partitionBy(*SERIES).orderBy("day"))
    runs = days.withColumn("_run", F.date_sub("day", number)).groupBy(*SERIES, "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"),
        F.max("peak").alias("peak_value"), F.min(F.struct(-F.col("peak"), "day"))["day"].alias("peak_day"))
    return runs.drop("_run").withColumn("health_risk", health_risk(F.col("peak_value")))


def missing_days(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Date ranges inside each sensor's reporting period without any reading: sensor_id, date_from, date_to, n_days.

    `date_to` is the day after the last missing one. The period runs from a
    sensor's earliest first to its latest last time, both days included; sensors
    that lack either give no rows.
    """
    periods = (sensors.where(F.col("id").isNotNull()).groupBy(F.col("id").cast("bigint").alias("sensor_id"))
               .agg(F.to_date(F.min(iso_instant(F.col("datetimeFirst.utc")))).alias("_start"),
                    F.to_date(F.max(iso_instant(F.col("datetimeLast.utc")))).alias("_end"))
               .where(F.col("_start") <= F.col("_end")))
    seen = (measurements.where(F.col("datetime_utc").isNotNull())
            .select("sensor_id", F.to_date("datetime_utc").alias("_day")).distinct()
            .join(periods, "sensor_id").where(F.col("_day").between(F.col("_start"), F.col("_end"))))
    # The day after the period closes its last gap.
    closed = seen.unionByName(periods.withColumn("_day", F.date_add("_end", 1)))
    before = F.lag("_day").over(Window.partitionBy("sensor_id").orderBy("_day"))
    gaps = closed.withColumn("date_from", F.coalesce(F.date_add(before, 1), F.col("_start")))
    return gaps.where(F.col("date_from") < F.col("_day")).select(
        "sensor_id", "date_from", F.col("_day").alias("date_to"), F.datediff("_day", "date_from").alias("n_days"))
