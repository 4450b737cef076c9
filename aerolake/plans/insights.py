"""Analytic questions over silver and the latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import day_runs, insights, summary
from aerolake.plans.common import landing, silver_readings
from aerolake.plans.enrich import LATEST_READINGS_SQL, SILVER_READINGS_SQL


def _latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    return summary.latest_readings(silver_readings(spark, landing_dir))


def _newest_reading_time(silver: DataFrame):
    """The time of the newest reading, as a scalar subquery."""
    return silver.agg(F.max("datetime_utc")).scalar()


def ozone_aqi(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ozone index, category and health message of every ozone reading in µg/m³."""
    return insights.ozone_readings_aqi(silver_readings(spark, landing_dir))


def current_conditions(spark: SparkSession, landing_dir: str, location_id: int | None = None,
                       location_name: str | None = None, parameter: str | None = None) -> DataFrame:
    """Newest reading of one location with its ozone index, category and advice."""
    return insights.current_conditions(_latest(spark, landing_dir), location_id, location_name, parameter)


def current_conditions_busiest(spark: SparkSession, landing_dir: str, parameter: str | None = None) -> DataFrame:
    """Current conditions of the location with the most readings (ties by smaller id)."""
    silver = silver_readings(spark, landing_dir)
    busiest = (silver.where(F.col("location_id").isNotNull())
               .groupBy("location_id").count()
               .orderBy(F.col("count").desc(), F.col("location_id").asc())
               .limit(1).select("location_id"))
    latest = summary.latest_readings(silver).join(busiest, "location_id", "left_semi")
    return insights.current_conditions_all(latest, parameter).drop("location_id")


def current_conditions_all(spark: SparkSession, landing_dir: str, parameter: str | None = None) -> DataFrame:
    """Current conditions of every location, one row per location."""
    return insights.current_conditions_all(_latest(spark, landing_dir), parameter)


def _all_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    return landing(spark, landing_dir).locations.select(F.col("name").alias("location_name"))


def compare_locations(spark: SparkSession, landing_dir: str, names=None, period_hours: int = 24, as_of=None,
                      parameter: str | None = None) -> DataFrame:
    """Compare locations over the trailing period before ``as_of``.

    ``names`` defaults to every location name and ``as_of`` to the current
    time. ``"newest"`` stands for the time of the newest reading, so that the
    comparison covers the last period with data.
    """
    silver = silver_readings(spark, landing_dir)
    if names is None:
        names = _all_names(spark, landing_dir)
    if isinstance(as_of, str) and as_of == "newest":
        as_of = _newest_reading_time(silver)
    return insights.compare_locations(silver, names, period_hours, as_of, parameter)


def compare_pair(spark: SparkSession, landing_dir: str, first: str | None = None, second: str | None = None,
                 as_of=None) -> DataFrame:
    """Compare two locations by name over the last 24 hours.

    Without names, the two first location names in name order are compared.
    """
    if first is None or second is None:
        names = (_all_names(spark, landing_dir).where(F.col("location_name").isNotNull()).distinct()
                 .orderBy("location_name").limit(2))
        return compare_locations(spark, landing_dir, names, 24, as_of)
    return compare_locations(spark, landing_dir, [first, second], 24, as_of)


def comparison_extremes(spark: SparkSession, landing_dir: str, names=None, period_hours: int = 24, as_of=None,
                        parameter: str | None = None) -> DataFrame:
    """Count of compared locations, the cleanest and the most polluted."""
    comparison = compare_locations(spark, landing_dir, names, period_hours, as_of, parameter)
    return insights.comparison_extremes(comparison, period_hours)


def location_statistics(spark: SparkSession, landing_dir: str, parameter: str | None = None) -> DataFrame:
    """Mean, peak, minimum and variability per location over all silver readings."""
    return insights.location_statistics(silver_readings(spark, landing_dir), parameter)


def dataset_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count and time range of the silver readings."""
    return insights.dataset_profile(silver_readings(spark, landing_dir))


def series_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count and time range of each (location, pollutant) series."""
    return insights.series_profile(silver_readings(spark, landing_dir))


def pollution_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unbroken runs of days in the high or hazardous band, per location and pollutant."""
    return day_runs.pollution_episodes(silver_readings(spark, landing_dir))


# Reference SQL (DuckDB) for the jobs with a fixed answer; the comparison jobs
# use the newest reading as ``as_of`` and every location name, as the jobs do.

OZONE_AQI_CASE_SQL = """
CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN {c}
     ELSE printf('%.1f', CASE WHEN {c} <= 108 THEN (50.0/108.0) * {c}
          WHEN {c} <= 140 THEN 51 + (49.0/32.0) * ({c} - 108)
          WHEN {c} <= 170 THEN 101 + (49.0/30.0) * ({c} - 140)
          WHEN {c} <= 210 THEN 151 + (49.0/40.0) * ({c} - 170)
          WHEN {c} <= 400 THEN 201 + (99.0/190.0) * ({c} - 210)
          ELSE 300 END)::DOUBLE END
"""
OZONE_CATEGORY_CASE_SQL = """
CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= 108 THEN 'Good' WHEN {c} <= 140 THEN 'Moderate'
     WHEN {c} <= 170 THEN 'Unhealthy for Sensitive Groups' WHEN {c} <= 210 THEN 'Unhealthy'
     WHEN {c} <= 400 THEN 'Very Unhealthy' ELSE 'Hazardous' END
"""
HEALTH_MESSAGE_CASE_SQL = """
CASE {k} WHEN 'Good' THEN 'Air quality is satisfactory. No health concerns.'
     WHEN 'Moderate' THEN 'Acceptable for most. Unusually sensitive people should consider limiting prolonged outdoor exertion.'
     WHEN 'Unhealthy for Sensitive Groups' THEN 'Sensitive groups may experience health effects.'
     WHEN 'Unhealthy' THEN 'Everyone may begin to experience health effects.'
     WHEN 'Very Unhealthy' THEN 'Health alert: everyone may experience serious health effects.'
     WHEN 'Hazardous' THEN 'Health alert: everyone may experience serious health effects.' END
"""

OZONE_AQI_SQL = f"""
WITH silver AS ({SILVER_READINGS_SQL})
SELECT location_id, sensor_id, datetime_utc, value, {OZONE_AQI_CASE_SQL.format(c='value')} AS aqi,
       {OZONE_CATEGORY_CASE_SQL.format(c='value')} AS category,
       {HEALTH_MESSAGE_CASE_SQL.format(k=OZONE_CATEGORY_CASE_SQL.format(c='value'))} AS health_implications
FROM silver WHERE parameter = 'o3' AND unit = 'µg/m³'
"""

LOCATION_STATISTICS_SQL = f"""
WITH silver AS ({SILVER_READINGS_SQL})
SELECT location_name, avg(value) AS avg_pollution, max(value) AS peak_pollution, min(value) AS min_pollution,
       coalesce(stddev_samp(value), 0) AS variability
FROM silver WHERE location_name IS NOT NULL GROUP BY location_name
"""

DATASET_PROFILE_SQL = f"""
WITH silver AS ({SILVER_READINGS_SQL})
SELECT count(*) AS n_rows, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc FROM silver
"""

SERIES_PROFILE_SQL = f"""
WITH silver AS ({SILVER_READINGS_SQL})
SELECT location_id, parameter, count(*) AS n_rows, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc
FROM silver GROUP BY location_id, parameter
"""

def compare_locations_sql(names_sql: str = "SELECT name FROM locations") -> str:
    return f"""
WITH silver AS ({SILVER_READINGS_SQL}),
rows AS (
  SELECT * FROM silver
  WHERE location_name IN ({names_sql})
    AND datetime_utc >= (SELECT max(datetime_utc) FROM silver) - INTERVAL 24 HOUR
),
stats AS (
  SELECT location_name AS location, avg(value) AS avg_pollution, max(value) AS peak, min(value) AS min,
         coalesce(stddev_samp(value), 0) AS variability
  FROM rows GROUP BY location_name
)
SELECT location, avg_pollution, peak, min, variability,
       {OZONE_CATEGORY_CASE_SQL.format(c='avg_pollution')} AS aqi_category,
       CAST(row_number() OVER (ORDER BY avg_pollution DESC, location ASC) AS INTEGER) AS rank
FROM stats
"""


COMPARE_LOCATIONS_SQL = compare_locations_sql()
COMPARE_PAIR_SQL = compare_locations_sql(
    "SELECT DISTINCT name FROM locations WHERE name IS NOT NULL ORDER BY name LIMIT 2")

COMPARISON_EXTREMES_SQL = f"""
WITH c AS ({COMPARE_LOCATIONS_SQL})
SELECT 24 AS period_hours, count(*) AS locations_compared, arg_max(location, rank) AS cleanest,
       arg_min(location, rank) AS most_polluted
FROM c HAVING count(*) > 0
"""

CURRENT_CONDITIONS_ALL_SQL = f"""
WITH latest AS ({{latest}}),
pick AS (
  SELECT location_id, arg_max(latest, (datetime_utc, -sensor_id)) AS r
  FROM latest WHERE location_id IS NOT NULL GROUP BY location_id
)
SELECT location_id, r.location_name AS location, r.city, r.country_code AS country,
       strftime(r.datetime_local, '%Y-%m-%d %H:%M:%S') AS timestamp, r.parameter AS pollutant,
       r.value AS concentration, r.unit,
       {OZONE_AQI_CASE_SQL.format(c='r.value')} AS aqi,
       {OZONE_CATEGORY_CASE_SQL.format(c='r.value')} AS category,
       {HEALTH_MESSAGE_CASE_SQL.format(k=OZONE_CATEGORY_CASE_SQL.format(c='r.value'))} AS health_implications,
       {{'lat': r.latitude, 'lon': r.longitude}} AS coordinates
FROM pick
""".replace("{latest}", LATEST_READINGS_SQL)

CURRENT_CONDITIONS_BUSIEST_SQL = f"""
SELECT location, city, country, timestamp, pollutant, concentration, unit, aqi, category, health_implications,
       coordinates
FROM ({CURRENT_CONDITIONS_ALL_SQL})
WHERE location_id = (SELECT location_id FROM ({SILVER_READINGS_SQL}) WHERE location_id IS NOT NULL
                     GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
"""

POLLUTION_EPISODES_SQL = f"""
WITH days AS (
  SELECT location_id, parameter, unit, CAST(datetime_local AS DATE) AS day, max(value) AS peak
  FROM ({SILVER_READINGS_SQL})
  WHERE location_id IS NOT NULL AND datetime_local IS NOT NULL AND isfinite(value)
  GROUP BY ALL HAVING max(value) >= 100
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id, parameter, unit ORDER BY day) AS INTEGER) AS run
  FROM days
)
SELECT location_id, parameter, unit, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       max(peak) AS peak_value, arg_min(day, (-peak, day)) AS peak_day,
       CASE WHEN max(peak) < 180 THEN 'High (Unhealthy)' ELSE 'Hazardous' END AS health_risk
FROM runs GROUP BY location_id, parameter, unit, run
"""
