"""Writing tables, and tables whose groups are replaced as new data arrives.

An updatable table is a folder that only grows.  Every update appends the rows
of the groups it replaces (``rows``) and then one entry per replaced group
(``groups``), also for those left without rows.  Readers take each group's
rows of its latest entry.  An update therefore costs as much as the groups it
touches.  One that stops midway leaves rows that no entry names, and the held
rows stay in force.  A table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new table; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def new_update() -> str:
    """The name of an update; later updates have greater names."""
    return f"u{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_groups(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """(``key``, ``_update``, ``_version``) of each group's latest entry."""
    entries = read_if_exists(spark, f"{path}/groups")
    if entries is None:
        return None
    return entries.groupBy(key).agg(F.max(F.struct("_update", "_version")).alias("_e")).select(key, "_e.*")


def read_groups(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame:
    """The rows in force of the table at ``path``; no rows if there is no table yet."""
    groups = latest_groups(spark, path, key)
    rows = read_if_exists(spark, f"{path}/rows") if groups is not None else None
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(groups.select(key, "_update"), [key, "_update"], "left_semi").select(*schema.fieldNames())


def replace_groups(spark: SparkSession, path: str, rows: DataFrame, key: str, replaced: DataFrame | None = None,
                   update: str | None = None) -> None:
    """Replace groups of ``key`` by their rows in ``rows``.

    Replaced are the groups in ``replaced`` (``key`` and, optionally, ``_version``) or,
    by default, those in ``rows``.  A replaced group without rows becomes empty; all
    others stay as they are.
    """
    update = update or new_update()
    rows.write.mode("errorifexists").parquet(f"{path}/rows/_update={update}")
    if replaced is None:
        replaced = spark.read.schema(rows.schema).parquet(f"{path}/rows/_update={update}").select(key)
    if "_version" not in replaced.columns:
        replaced = replaced.withColumn("_version", F.lit(None).cast("timestamp"))
    replaced.select(key, "_version").distinct().withColumn("_update", F.lit(update)) \
        .write.mode("append").parquet(f"{path}/groups")


def upsert_newer(spark: SparkSession, path: str, incoming: DataFrame, deliveries: DataFrame, key: str,
                 version: str) -> None:
    """Replace each group by its newest delivery, if that is newer than the held one.

    ``deliveries`` names every delivery (``key``, ``version``), also those without rows
    in ``incoming``.  Merging old or repeated deliveries changes nothing.
    """
    newest = deliveries.groupBy(key).agg(F.max(version).alias("_version"))
    held = latest_groups(spark, path, key)
    if held is not None:
        held = held.select(key, F.col("_version").alias("_held"))
        newest = newest.join(held, key, "left").filter(F.col("_held").isNull() | (F.col("_version") > F.col("_held"))).drop("_held")
    newest = newest.checkpoint(eager=True)
    rows = incoming.join(newest, key).filter(F.col(version) == F.col("_version")).drop("_version")
    replace_groups(spark, path, rows, key, replaced=newest)
