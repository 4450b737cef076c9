"""Tables landed by earlier loads, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import ensure_utc


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read ``<landing_dir>/<name>.parquet``; filters and projections push into the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


class Landing:
    """The landed tables of one zone: bronze state and raw API responses."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.dir = landing_dir

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.dir, name)

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def sensors(self) -> DataFrame:
        return self.table("sensors")

    @property
    def measurements(self) -> DataFrame:
        return self.table("measurements")

    @property
    def location_docs(self) -> DataFrame:
        return self.table("location_docs")

    @property
    def sensor_docs(self) -> DataFrame:
        return self.table("sensor_docs")

    @property
    def measurement_pages(self) -> DataFrame:
        return self.table("measurement_pages")

    @property
    def location_polls(self) -> DataFrame:
        return self.table("location_polls")

    @property
    def sensor_polls(self) -> DataFrame:
        return self.table("sensor_polls")
