"""Summaries of the PQR table, topologies and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pqrforge.functions.text import utc_day


def structure_net_charge(pqr: DataFrame) -> DataFrame:
    return pqr.groupBy("structure_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("charge").alias("net_charge"),
        F.count(F.when(F.col("charge").isNull(), 1)).alias("n_null_charge"),
        F.count(F.when(F.col("radius").isNull(), 1)).alias("n_null_radius"))


def structure_extents(pqr: DataFrame) -> DataFrame:
    placed = pqr.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    box = placed.groupBy("structure_id").agg(
        *[F.min(a).alias(f"min_{a}") for a in "xyz"], *[F.max(a).alias(f"max_{a}") for a in "xyz"],
        F.max("radius").alias("max_radius"))
    return box.select("structure_id", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
                      *[((F.col(f"min_{a}") + F.col(f"max_{a}")) / 2).alias(f"centre_{a}") for a in "xyz"],
                      "max_radius")


def residue_charge_summary(pqr: DataFrame) -> DataFrame:
    return pqr.groupBy("structure_id", "residue_name", "residue_number").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("charge").alias("charge_sum"),
        F.count(F.when(F.col("charge").isNull(), 1)).alias("n_null_charge"))


def template_net_charge(templates: DataFrame) -> DataFrame:
    return templates.groupBy("topology_id", "state").agg(
        F.first("resnr").alias("resnr"), F.count(F.lit(1)).alias("n_atoms"),
        F.sum("charge").alias("net_charge"))


def topology_usage(current: DataFrame, pqr: DataFrame, itp_lines: DataFrame) -> DataFrame:
    req = current.filter(F.col("topology_id").isNotNull()).select("structure_id", "topology_id")
    converted = pqr.select("structure_id").distinct().withColumn("_ok", F.lit(1))
    files = itp_lines.select("topology_id").distinct().withColumn("_file", F.lit(True))
    joined = req.join(converted, "structure_id", "left")
    counts = joined.groupBy("topology_id").agg(
        F.count(F.lit(1)).alias("n_structures"), F.count("_ok").alias("n_converted"))
    return counts.join(files, "topology_id", "left").select(
        "topology_id", "n_structures", "n_converted",
        F.coalesce("_file", F.lit(False)).alias("has_file"))


def deliveries(pdb_lines: DataFrame) -> DataFrame:
    """One row per delivery (structure_id, received_at) with its row counts.

    Rows are first reduced per (delivery, line_no), so a huge delivery is
    spread over many tasks before it is summarised.
    """
    per_line = pdb_lines.groupBy("structure_id", "received_at", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("structure_id", "received_at").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("max_line_no"))


def delivery_audit(pdb_lines: DataFrame) -> DataFrame:
    d = deliveries(pdb_lines)
    latest = Window.partitionBy("structure_id")
    return d.select("structure_id", "received_at", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"), "max_line_no",
                    (F.col("received_at") == F.max("received_at").over(latest)).alias("is_latest"))


def daily_intake(pdb_lines: DataFrame) -> DataFrame:
    d = pdb_lines.groupBy("structure_id", "received_at").agg(F.count(F.lit(1)).alias("n_rows"))
    first = F.min("received_at").over(Window.partitionBy("structure_id"))
    d = d.withColumn("_redelivery", F.col("received_at") > first)
    return d.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("_redelivery"), 1)).alias("n_redeliveries"),
        F.countDistinct("structure_id").alias("n_structures"))


def delivery_line_changes(lines: DataFrame, key: str, kind: str) -> DataFrame:
    """Changed, added and removed lines between a file's last two versions."""
    versions = lines.select(key, "received_at").distinct()
    ranked = versions.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key).orderBy(F.col("received_at").desc())))
    pair = ranked.filter(F.col("_rank") <= 2)
    multi = pair.groupBy(key).agg(F.max("_rank").alias("_m"),
                                  F.max("received_at").alias("new_received_at"),
                                  F.min("received_at").alias("old_received_at")) \
        .filter(F.col("_m") == 2).drop("_m")
    # Few files have two versions: the others' lines are dropped before the shuffle.
    tagged = lines.join(pair.join(multi.select(key), key), [key, "received_at"]).select(key, "line_no", "line", "_rank")
    per_line = tagged.groupBy(key, "line_no").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("line"))).alias("_new"),
        F.max(F.when(F.col("_rank") == 2, F.col("line"))).alias("_old"),
        F.max((F.col("_rank") == 1).cast("int")).alias("_in_new"),
        F.max((F.col("_rank") == 2).cast("int")).alias("_in_old"))
    counts = per_line.groupBy(key).agg(
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 1)
                       & (F.col("_new") != F.col("_old")), 1)).alias("n_changed"),
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 0), 1)).alias("n_added"),
        F.count(F.when((F.col("_in_new") == 0) & (F.col("_in_old") == 1), 1)).alias("n_removed"))
    out = multi.join(counts, key)
    return out.select(F.lit(kind).alias("kind"), F.col(key).alias("source_id"), "old_received_at",
                      "new_received_at", "n_changed", "n_added", "n_removed")
