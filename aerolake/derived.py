"""Derived data that many jobs share, such as the training set and the fitted forecaster.

Every build goes to a new folder and is never changed afterwards, so jobs that
run side by side can't disturb each other. A build counts from the moment its
marker file exists; one that was stopped is ignored. Old builds stay until
somebody removes them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, sorted."""
    path, files = _path(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(path) or [])


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under one of the paths is added, removed or rewritten."""
    found = []
    for path in paths:
        place, files = _path(spark, path)
        listing = files.listFiles(place, True)
        while listing.hasNext():
            status = listing.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def stored(spark: SparkSession, root: str, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of `build` for the present state of its input files; built if there is none."""
    folder = f"{root}/{name}/{fingerprint(spark, inputs)}"
    complete = matching(spark, f"{folder}/*/{MARKER}")
    if complete:
        path = complete[0].removesuffix(f"/{MARKER}")
    else:
        path = f"{folder}/{uuid.uuid4().hex}"
        build().write.parquet(path)
    return spark.read.parquet(path)
