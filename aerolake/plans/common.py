"""Shared context of the jobs: landed inputs, the lakehouse and silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.enrich import silver as build_silver_frame
from aerolake.session import ensure_checkpoint_dir, ensure_utc, run_root, warehouse_root
from aerolake.sources.landing import Landing
from aerolake.storage import Lakehouse


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    ensure_utc(spark)
    return Landing(spark, landing_dir)


def lakehouse(spark: SparkSession, landing_dir: str, warehouse: str | None = None,
              catalog_prefix: str | None = None) -> Lakehouse:
    """The named lakehouse, or a new one of this run's own."""
    ensure_utc(spark)
    root = warehouse or run_root(spark, landing_dir)
    house = Lakehouse(spark, root, catalog_prefix)
    ensure_checkpoint_dir(spark, f"{house.root}/_checkpoints")
    return house


def derived_root(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> str:
    """Where jobs over the same landing zone keep derived data that never changes once written."""
    ensure_utc(spark)
    return f"{warehouse or warehouse_root(spark, landing_dir)}/derived"


def silver_readings(spark: SparkSession, landing_dir: str, local_time: str = "wall") -> DataFrame:
    """Silver readings derived from the landed bronze tables (lazy)."""
    land = landing(spark, landing_dir)
    return build_silver_frame(land.locations, land.sensors, land.measurements, local_time)
