"""Spark session defaults and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps and adaptive execution, which
#: coalesces small shuffle partitions, splits skewed join partitions and turns
#: joins into broadcasts once a side is measured small at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pqrforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library defaults (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` or, where that is unset, a folder
    in the session's warehouse, which all executors reach as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        unset = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or unset)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/pqrforge-{name}-{uuid.uuid4().hex[:12]}"
