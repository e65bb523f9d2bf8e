"""The request log: current requests, their history and file bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["structure_id", "request_id", "topology_id", "ff_id", "submitted_at"]


def current_manifest(manifest: DataFrame) -> DataFrame:
    """One current request per structure: greatest submitted_at, then request_id.

    A single aggregation with a partial (map-side) step; exact repeats do not
    matter because the greatest row is the same however often it occurs.
    """
    pick = F.max(F.struct("submitted_at", "request_id", "topology_id", "ff_id"))
    out = manifest.groupBy("structure_id").agg(
        pick.alias("_r"), F.countDistinct("request_id").alias("n_requests"))
    return out.select("structure_id", F.col("_r.request_id").alias("request_id"),
                      F.col("_r.topology_id").alias("topology_id"),
                      F.col("_r.ff_id").alias("ff_id"),
                      F.col("_r.submitted_at").alias("submitted_at"), "n_requests")


def manifest_history(manifest: DataFrame) -> DataFrame:
    """Every distinct request with the span in which it was current."""
    requests = manifest.dropDuplicates(["request_id"])
    w = Window.partitionBy("structure_id").orderBy("submitted_at", "request_id")
    nxt = F.lead("submitted_at").over(w)
    is_last = F.lead("request_id").over(w).isNull()
    return requests.select("request_id", "structure_id", "topology_id", "ff_id",
                           F.col("submitted_at").alias("valid_from"), nxt.alias("valid_to"),
                           is_last.alias("is_current"))


def arrival_lag(current: DataFrame, pdb_lines: DataFrame) -> DataFrame:
    files = pdb_lines.groupBy("structure_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    joined = current.select("structure_id", "submitted_at").join(files, "structure_id")
    micros = F.unix_micros("last_received_at") - F.unix_micros("submitted_at")
    lag = F.expr("_m div 1000000")
    return joined.withColumn("_m", micros).select(
        "structure_id", "submitted_at", "first_received_at", "last_received_at",
        lag.cast("bigint").alias("lag_seconds"))


def orphan_files(current: DataFrame, pdb_lines: DataFrame, itp_lines: DataFrame) -> DataFrame:
    structures = pdb_lines.groupBy("structure_id").agg(F.max("received_at").alias("last_received_at"))
    used_s = current.select("structure_id")
    s = structures.join(used_s, "structure_id", "left_anti").select(
        F.lit("structure").alias("kind"), F.col("structure_id").alias("source_id"), "last_received_at")
    topologies = itp_lines.groupBy("topology_id").agg(F.max("received_at").alias("last_received_at"))
    used_t = current.filter(F.col("topology_id").isNotNull()).select("topology_id")
    t = topologies.join(used_t, "topology_id", "left_anti").select(
        F.lit("topology").alias("kind"), F.col("topology_id").alias("source_id"), "last_received_at")
    return s.unionByName(t)
