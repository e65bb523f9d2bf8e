"""Convert every request ever made with the files that were in force when it was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.operators import structure as st
from pqrforge.operators.enrich import PQR_COLUMNS
from pqrforge.operators.enrich_sql import CONVERSION
from pqrforge.operators.scans import running
from pqrforge.operators.sql_common import with_
from pqrforge.plans.corpus import Corpus
from pqrforge.plans.jobs import convert_inputs
from pqrforge.session import work_dir

#: Times are ordered in stretches of a day, so that a file requested very often spreads over tasks.
STRETCH = 2 * 86_400_000_000


def versions_in_force(requests: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """(``request_id``, ``version``): for each request, the latest ``received_at`` of its file at that time.

    If none had arrived by then, the earliest one; requests for files that never came are
    absent.  Requests and arrivals are put in one order of time, in which each request takes
    the last arrival before it; an arrival at the very time of a request counts.
    """
    arrivals = files.select(key, "received_at").distinct()
    micros = F.unix_micros("received_at")
    events = arrivals.select(key, (2 * micros).alias("at"), F.col("received_at").alias("arrived"), F.lit(None).cast("bigint").alias("request_id")) \
        .unionByName(requests.select(key, (2 * F.unix_micros("submitted_at") + 1).alias("at"), F.lit(None).cast("timestamp").alias("arrived"), "request_id"))
    found = running(events, [key], "at", {"version": ("last", F.col("arrived"))}, size=STRETCH).filter("request_id IS NOT NULL")
    earliest = arrivals.groupBy(key).agg(F.min("received_at").alias("earliest"))
    return found.join(earliest, key).select("request_id", F.coalesce("version", "earliest").alias("version"))


def _version_id(key: str, time: str) -> Column:
    return F.concat_ws("@", key, F.unix_micros(time))


def requests_as_submitted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The PQR rows of every request that names a topology and a radius table, superseded ones included.

    Files and requests that come later change no row of a request whose files had arrived.
    Each delivery is parsed once, however many requests use it.
    """
    given, out = Corpus(spark, tables_dir), out_dir.rstrip("/") if out_dir else work_dir(spark, "as-submitted")
    requests = given.manifest.filter("topology_id IS NOT NULL AND ff_id IS NOT NULL").dropDuplicates(["request_id"])
    structures = versions_in_force(requests, given.pdb_lines, "structure_id").withColumnRenamed("version", "delivered")
    topologies = versions_in_force(requests, given.itp_lines, "topology_id").withColumnRenamed("version", "revised")
    requests.select("request_id", "structure_id", "topology_id", "ff_id", "submitted_at").join(structures, "request_id", "left") \
        .join(topologies, "request_id", "left").write.parquet(f"{out}/requests")
    chosen = spark.read.parquet(f"{out}/requests")

    # Every delivery in use becomes a structure of its own, then every request a copy of its delivery's atoms.
    used = chosen.select("structure_id", F.col("delivered").alias("received_at")).distinct()
    lines = given.pdb_lines.join(used, ["structure_id", "received_at"], "left_semi").withColumn("structure_id", _version_id("structure_id", "received_at"))
    deliveries = Corpus.of_frames(spark, pdb_lines=lines)
    deliveries.materialize(f"{out}/deliveries", "atoms")
    per_request = chosen.filter("delivered IS NOT NULL").select(_version_id("structure_id", "delivered").alias("_delivery"),
                                                               F.col("request_id").cast("string").alias("structure_id"))
    atoms = deliveries.atoms.withColumnRenamed("structure_id", "_delivery").join(per_request, "_delivery") \
        .select(*st.ATOM_COLUMNS, "line_no", "received_at", "line_length")
    revisions = chosen.select("topology_id", F.col("revised").alias("received_at")).distinct()
    corpus = Corpus.of_frames(
        spark, pdb_lines=per_request, atoms=atoms, ff_lines=given.ff_lines,
        itp_lines=given.itp_lines.join(revisions, ["topology_id", "received_at"], "left_semi")
        .withColumn("topology_id", _version_id("topology_id", "received_at")),
        manifest=chosen.select("request_id", F.col("request_id").cast("string").alias("structure_id"),
                               _version_id("topology_id", "revised").alias("topology_id"), "ff_id", "submitted_at"))
    convert_inputs(spark, corpus, f"{out}/conversion", export_files=False)
    names = chosen.select("request_id", F.col("structure_id").alias("_name"))
    return corpus.pqr.withColumn("request_id", F.col("structure_id").cast("bigint")).join(names, "request_id") \
        .select("request_id", F.col("_name").alias("structure_id"), *PQR_COLUMNS[1:])


def _in_force(table: str, key: str) -> str:
    return f"""(SELECT coalesce(max(f.received_at) FILTER (WHERE f.received_at <= m.submitted_at), min(f.received_at))
    FROM main.{table} f WHERE f.{key} = m.{key})"""


#: The same in SQL: requests stand in for structures, and the input tables are those in force.
REQUESTS_AS_SUBMITTED_SQL = with_(f"""chosen AS (
  SELECT DISTINCT request_id, structure_id, topology_id, ff_id, submitted_at,
         {_in_force("pdb_lines", "structure_id")} AS delivered, {_in_force("itp_lines", "topology_id")} AS revised
  FROM main.manifest m WHERE topology_id IS NOT NULL AND ff_id IS NOT NULL)""", """pdb_lines AS (
  SELECT c.request_id::VARCHAR AS structure_id, p.line_no, p.line, p.received_at
  FROM main.pdb_lines p JOIN chosen c ON c.structure_id = p.structure_id AND c.delivered = p.received_at)""", """itp_lines AS (
  SELECT DISTINCT i.topology_id || '@' || i.received_at AS topology_id, i.line_no, i.line, i.received_at
  FROM main.itp_lines i JOIN chosen c ON c.topology_id = i.topology_id AND c.revised = i.received_at)""", """manifest AS (
  SELECT request_id, request_id::VARCHAR AS structure_id, topology_id || '@' || revised AS topology_id, ff_id, submitted_at FROM chosen)""",
                                  *CONVERSION) + """
SELECT c.request_id, c.structure_id, p.* EXCLUDE (structure_id)
FROM pqr p JOIN chosen c ON c.request_id::VARCHAR = p.structure_id"""
