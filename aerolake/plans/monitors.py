"""How well low-cost locations agree with reference-grade monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import monitors
from aerolake.plans.common import landing, silver_readings
from aerolake.plans.enrich import SILVER_READINGS_SQL
from aerolake.session import ensure_checkpoint_dir, warehouse_root


def check_against_monitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each low-cost location, pollutant and unit against the nearest monitor that measured it in the same hours."""
    ensure_checkpoint_dir(spark, f"{warehouse_root(spark, landing_dir)}/_checkpoints")
    return monitors.check_against_monitors(silver_readings(spark, landing_dir), landing(spark, landing_dir).locations)


# Reference SQL (DuckDB). Means are whole numbers of ten-thousandths, rounded half away from zero.
CHECK_AGAINST_MONITORS_SQL = f"""
WITH silver AS ({SILVER_READINGS_SQL}),
sums AS (
  SELECT location_id, parameter, unit, date_trunc('hour', datetime_utc) AS hour, count(*) AS n,
         (sum(value::DECIMAL(28, 10)) * 10000000000)::HUGEINT AS u
  FROM silver
  WHERE isfinite(value) AND location_id IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL AND datetime_utc IS NOT NULL
  GROUP BY ALL
),
hourly AS (
  SELECT location_id, parameter, unit, hour, sign(u) * ((2 * abs(u) + n * 1000000) // (2 * n * 1000000)) AS m FROM sums
),
places AS (
  SELECT id, min((coordinates.latitude, coordinates.longitude)) FILTER (
           coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL) AS place,
         bool_or(coalesce(isMonitor, false)) AS is_monitor
  FROM locations WHERE id IS NOT NULL GROUP BY id
),
compared AS (
  SELECT a.location_id, a.parameter, a.unit, b.location_id AS monitor_id, any_value(p.place) AS p, any_value(q.place) AS q,
         count(*) AS n_hours, sum(a.m - b.m) AS gap, sum(abs(a.m - b.m)) AS size,
         CASE WHEN min(a.m) < max(a.m) AND min(b.m) < max(b.m) THEN corr(a.m / 10000.0, b.m / 10000.0) END AS correlation
  FROM hourly a JOIN hourly b USING (parameter, unit, hour)
  JOIN places p ON p.id = a.location_id AND NOT p.is_monitor AND p.place IS NOT NULL
  JOIN places q ON q.id = b.location_id AND q.is_monitor AND q.place IS NOT NULL
  GROUP BY a.location_id, a.parameter, a.unit, b.location_id
),
measured AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(q[1]) - radians(p[1])) / 2), 2)
           + cos(radians(p[1])) * cos(radians(q[1])) * pow(sin((radians(q[2]) - radians(p[2])) / 2), 2)))) AS distance_km
  FROM compared
)
SELECT location_id, parameter, unit, monitor_id, distance_km, n_hours,
       (sign(gap) * ((2 * abs(gap) + n_hours) // (2 * n_hours)))::DOUBLE / 10000 AS bias,
       ((2 * size + n_hours) // (2 * n_hours))::DOUBLE / 10000 AS mae, correlation
FROM measured
QUALIFY row_number() OVER (PARTITION BY location_id, parameter, unit ORDER BY distance_km, monitor_id) = 1
"""
