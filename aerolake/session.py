"""Session settings the library relies on.

All timestamps are interpreted in UTC: calendar days of ``datetime_utc``,
instants parsed from ISO strings and the wall clock of local times all assume
a UTC session zone, so every job pins it before building a plan.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def build_session(app_name: str = "aerolake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions (one monitoring site can hold a large
    share of all readings).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (daily partials, newest reading per series) lives in
        # RocksDB on local disk with checkpointed snapshots, not on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession, landing_dir: str) -> str:
    """Default lakehouse root for a landing zone.

    Tables live under the session's ``spark.sql.warehouse.dir`` (shared storage
    on a cluster), in a folder keyed by the landing zone so that two zones never
    share bronze state.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    place = landing_dir if "://" in landing_dir else os.path.abspath(landing_dir)
    zone = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/aerolake/{zone}"


def run_root(spark: SparkSession, landing_dir: str) -> str:
    """A lakehouse root for one run alone, so that jobs without a named lakehouse never share tables."""
    return f"{warehouse_root(spark, landing_dir)}/runs/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Make ``DataFrame.checkpoint`` usable.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    given fallback, which callers place inside the shared lakehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    sc.setCheckpointDir(target)
    return target
