"""Input problems that stop a requested structure from converting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.operators import structure as st

ISSUE_COLUMNS = ["source_kind", "source_id", "line_no", "code", "detail"]


def _kind(issues: DataFrame, kind: str) -> DataFrame:
    return issues.select(F.lit(kind).alias("source_kind"), "source_id",
                         F.col("line_no").cast("bigint").alias("line_no"), "code", "detail")


def request_issues(current: DataFrame, atoms: DataFrame, templates: DataFrame,
                   pdb_ids: DataFrame, itp_ids: DataFrame, ff_ids: DataFrame) -> DataFrame:
    """Request-level problems of each current request.

    ``pdb_ids``, ``itp_ids`` and ``ff_ids`` hold the file keys that have rows
    (columns structure_id, topology_id and ff_id).
    """
    req = current.select("structure_id", "topology_id", "ff_id")
    missing_field = req.filter(F.col("topology_id").isNull() | F.col("ff_id").isNull()).select(
        "structure_id", F.lit("missing_request_field").alias("code"),
        F.concat_ws(" and ", F.when(F.col("topology_id").isNull(), F.lit("topology_id")),
                    F.when(F.col("ff_id").isNull(), F.lit("ff_id"))).alias("_what"))
    missing_field = missing_field.select("structure_id", "code",
                                         F.concat(F.col("_what"), F.lit(" not set")).alias("detail"))
    no_structure = req.join(pdb_ids, "structure_id", "left_anti").select(
        "structure_id", F.lit("missing_structure").alias("code"),
        F.lit("no coordinate file").alias("detail"))
    no_topology = req.filter(F.col("topology_id").isNotNull()).join(
        itp_ids, "topology_id", "left_anti").select(
        "structure_id", F.lit("missing_topology").alias("code"),
        F.concat(F.lit("no topology file "), F.col("topology_id")).alias("detail"))
    no_ff = req.filter(F.col("ff_id").isNotNull()).join(ff_ids, "ff_id", "left_anti").select(
        "structure_id", F.lit("missing_force_field").alias("code"),
        F.concat(F.lit("no radius table "), F.col("ff_id")).alias("detail"))

    needed = st.classify_residues(atoms).filter(F.col("state").isNotNull()) \
        .select("structure_id", "state").distinct()
    needed = needed.join(req.filter(F.col("topology_id").isNotNull()), "structure_id")
    have = templates.select("topology_id", "state").distinct()
    no_template = needed.join(have, ["topology_id", "state"], "left_anti").select(
        "structure_id", F.lit("missing_template").alias("code"),
        F.concat(F.lit("no "), F.col("state"), F.lit(" template")).alias("detail"))

    rows = missing_field.unionByName(no_structure).unionByName(no_topology) \
        .unionByName(no_ff).unionByName(no_template)
    return rows.select(F.lit("manifest").alias("source_kind"), F.col("structure_id").alias("source_id"),
                       F.lit(None).cast("bigint").alias("line_no"), "code", "detail")


def input_issue_report(pdb_issues: DataFrame, topology_issues: DataFrame,
                       alignment_issues: DataFrame, request_level: DataFrame) -> DataFrame:
    at_position = F.concat(F.lit("core atom "), F.col("atom_idx"), F.lit(": "), F.col("detail"))
    rows = _kind(pdb_issues, "structure") \
        .unionByName(_kind(topology_issues, "topology")) \
        .unionByName(_kind(alignment_issues.withColumn("detail", at_position), "structure")) \
        .unionByName(request_level.select(*ISSUE_COLUMNS))
    return rows.distinct()


def blocked_structures(issues: DataFrame, current: DataFrame) -> DataFrame:
    """structure_id of every current request that an issue blocks."""
    req = current.select("structure_id", "topology_id")
    direct = issues.filter(F.col("source_kind").isin("structure", "manifest")) \
        .select(F.col("source_id").alias("structure_id"))
    via_topology = issues.filter(F.col("source_kind") == "topology").select(
        F.col("source_id").alias("topology_id")).distinct().join(req, "topology_id").select("structure_id")
    return direct.unionByName(via_topology).distinct()


def structure_status(current: DataFrame, pqr: DataFrame, issues: DataFrame) -> DataFrame:
    req = current.select("structure_id", "topology_id")
    sizes = pqr.groupBy("structure_id").agg(F.count(F.lit(1)).alias("_rows"))
    own = issues.filter(F.col("source_kind").isin("structure", "manifest")).select(
        F.col("source_id").alias("structure_id"), "code")
    own = req.join(own, "structure_id").select("structure_id", "code")
    topo = issues.filter(F.col("source_kind") == "topology").select(
        F.col("source_id").alias("topology_id"), "code")
    # Counted per topology first, so a popular one adds a row per structure, not per issue.
    per_topology = topo.groupBy("topology_id").agg(F.count(F.lit(1)).alias("_n"), F.min("code").alias("code"))
    shared = req.join(per_topology, "topology_id").select("structure_id", "_n", "code")
    counted = own.withColumn("_n", F.lit(1).cast("bigint")).unionByName(shared).groupBy("structure_id").agg(
        F.sum("_n").alias("_issues"), F.min("code").alias("first_code"))
    out = req.join(sizes, "structure_id", "left").join(counted, "structure_id", "left")
    return out.select(
        "structure_id",
        F.when(F.col("_rows") > 0, F.lit("converted")).otherwise(F.lit("dropped")).alias("status"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("n_atoms"),
        F.coalesce("_issues", F.lit(0)).cast("bigint").alias("n_issues"), "first_code")
