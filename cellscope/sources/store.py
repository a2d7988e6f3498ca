"""Versioned, append-only table folders with an atomic commit marker.

A job never rewrites or deletes earlier output. Each run writes all of its
tables into a new version folder and, only after every table is written,
a ``_committed`` marker. Readers take the newest committed version, so a
run that fails part-way leaves the previous version in force, and several
tables written together become visible together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_committed"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Mapping[str, list[str]] | None = None,
) -> str:
    """Write every table under a new version folder, then commit it; returns the folder."""
    version = new_version()
    folder = f"{root.rstrip('/')}/{version}"
    for name, frame in tables.items():
        packed = {"compression": "zstd"} if fmt == "parquet" else {}
        writer = frame.write.format(fmt).options(**packed | dict(options or {}))
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.mode("errorifexists").save(f"{folder}/{name}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("errorifexists").text(
        f"{folder}/{MARKER}"
    )
    return folder


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """The names of all committed versions under ``root``, oldest first."""
    try:
        markers = spark.read.text(f"{root.rstrip('/')}/*/{MARKER}")
    except Exception as exc:  # the pattern matches nothing yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return [row["value"] for row in markers.orderBy("value").collect()]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None when there is none."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None
