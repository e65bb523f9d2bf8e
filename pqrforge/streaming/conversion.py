"""Continuous conversion as coordinate files, topologies and requests arrive.

Three file streams (coordinate lines, topology lines, requests) append their
micro-batches to bucketed staging tables and append *marks* naming what each
batch touched: structure ids for coordinate lines and requests, topology ids
for topology lines.  After the streams have drained what is available, the
structures marked since the last conversion — including every structure whose
current request names a marked topology — are converted again from all
staged input (the batch conversion, run on that subset), and their PQR rows
are replaced.  Each run writes its PQR files to a folder of its own;
``current_pqr_folders`` tells which one holds a structure's file.  A record of each finished conversion is appended
last, so a run that stops between staging and converting leaves its marks
pending and the next run picks them up.  Radius tables are static.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge import schemas
from pqrforge.operators import export
from pqrforge.operators import manifest as mf
from pqrforge.plans.corpus import Corpus
from pqrforge.plans.jobs import convert_inputs
from pqrforge.session import work_dir
from pqrforge.sources.tables import read_table
from pqrforge.sources.writers import latest_groups, new_update, read_groups, read_if_exists, replace_groups
from pqrforge.streaming.atoms import stage_rows, staged_for
from pqrforge.streaming.sources import read_stream, run_available

MARKS = schemas._schema("kind STRING, key STRING, marked_at TIMESTAMP")
CONVERSIONS = schemas._schema("started_at TIMESTAMP")


def _staged(spark: SparkSession, state: str, name: str, schema) -> DataFrame:
    held = read_if_exists(spark, f"{state}/staged_{name}")
    if held is None:
        return spark.createDataFrame([], schema)
    return held.select(*schema.fieldNames())


def _mark(batch: DataFrame, state: str, kind: str, key: str) -> None:
    marks = batch.select(F.lit(kind).alias("kind"), F.col(key).alias("key")).distinct() \
        .withColumn("marked_at", F.current_timestamp())
    marks.write.mode("append").parquet(f"{state}/marks")


def pending_structures(spark: SparkSession, state: str) -> tuple[DataFrame, dt.datetime | None]:
    """Structures marked since the last finished conversion, and that time."""
    done = read_if_exists(spark, f"{state}/conversions", schema=CONVERSIONS)
    since = None
    if done is not None:
        since = done.agg(F.max("started_at")).first()[0]
    marks = read_if_exists(spark, f"{state}/marks", schema=MARKS)
    if marks is None:
        return spark.createDataFrame([], "structure_id STRING"), since
    if since is not None:
        marks = marks.filter(F.col("marked_at") > F.lit(since))
    direct = marks.filter(F.col("kind") == "structure").select(F.col("key").alias("structure_id"))
    topologies = marks.filter(F.col("kind") == "topology").select(F.col("key").alias("topology_id"))
    current = mf.current_manifest(_staged(spark, state, "manifest", schemas.MANIFEST))
    via = current.join(topologies, "topology_id", "left_semi").select("structure_id")
    return direct.unionByName(via).distinct(), since


def reconvert(spark: SparkSession, tables_dir: str, state: str, affected: DataFrame) -> None:
    """Convert the affected structures again and replace their PQR output."""
    affected = affected.select("structure_id").distinct().checkpoint(eager=True)
    requests = _staged(spark, state, "manifest", schemas.MANIFEST) \
        .join(affected, "structure_id", "left_semi")
    if read_if_exists(spark, f"{state}/staged_pdb_lines") is None:
        pdb = spark.createDataFrame([], schemas.PDB_LINES)
    else:
        pdb = staged_for(spark, f"{state}/staged_pdb_lines", affected, "structure_id")
    topologies = mf.current_manifest(requests).filter(F.col("topology_id").isNotNull()) \
        .select("topology_id").distinct()
    # A batch that was replayed after staging has its rows there twice.
    itp = _staged(spark, state, "itp_lines", schemas.ITP_LINES).join(topologies, "topology_id", "left_semi") \
        .dropDuplicates(["topology_id", "received_at", "line_no"])
    corpus = Corpus.of_frames(spark, pdb_lines=pdb.select(*schemas.PDB_LINES.fieldNames()),
                              itp_lines=itp.select(*schemas.ITP_LINES.fieldNames()),
                              ff_lines=read_table(spark, tables_dir, "ff_lines"),
                              manifest=requests.select(*schemas.MANIFEST.fieldNames()))
    convert_inputs(spark, corpus, work_dir(spark, "reconvert"), export_files=False)
    update = new_update()
    export.write_text_files(export.pqr_text(corpus.pqr), f"{state}/pqr_files/{update}")
    replace_groups(spark, f"{state}/pqr", corpus.pqr, "structure_id", replaced=affected, update=update)


def current_pqr_folders(spark: SparkSession, state: str) -> DataFrame:
    """(``structure_id``, ``folder``) with the PQR file of each converted structure."""
    held = latest_groups(spark, f"{state}/pqr", "structure_id")
    if held is None:
        return spark.createDataFrame([], "structure_id STRING, folder STRING")
    converted = read_groups(spark, f"{state}/pqr", "structure_id", schemas.PQR).select("structure_id").distinct()
    return held.join(converted, "structure_id").select("structure_id", F.concat(
        F.lit(f"{state}/pqr_files/"), "_update", F.lit("/structure_id="), "structure_id").alias("folder"))


def stream_pqr_conversion(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the three input streams, convert what they affected; return the PQR table."""
    state = state_dir.rstrip("/") if state_dir else work_dir(spark, "pqr-stream")

    def on_pdb(batch: DataFrame, _batch_id: int) -> None:
        stage_rows(batch, f"{state}/staged_pdb_lines", "structure_id")
        _mark(batch, state, "structure", "structure_id")

    def on_itp(batch: DataFrame, _batch_id: int) -> None:
        stage_rows(batch, f"{state}/staged_itp_lines", "topology_id")
        _mark(batch, state, "topology", "topology_id")

    def on_manifest(batch: DataFrame, _batch_id: int) -> None:
        stage_rows(batch, f"{state}/staged_manifest", "structure_id")
        _mark(batch, state, "structure", "structure_id")

    for name, handle in (("manifest", on_manifest), ("itp_lines", on_itp), ("pdb_lines", on_pdb)):
        stream = read_stream(spark, tables_dir, name, max_files_per_trigger)
        run_available(stream, f"{state}/_checkpoints/{name}", handle)

    started = spark.range(1).select(F.current_timestamp().alias("started_at")).first()[0]
    affected, _ = pending_structures(spark, state)
    reconvert(spark, tables_dir, state, affected)
    spark.createDataFrame([(started,)], CONVERSIONS).write.mode("append").parquet(f"{state}/conversions")

    return read_groups(spark, f"{state}/pqr", "structure_id", schemas.PQR)
