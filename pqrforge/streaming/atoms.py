"""Streaming ingestion of coordinate lines into the atoms table.

Each micro-batch appends its raw rows to a staging table (bucketed by
structure_id) and re-parses only the structures it touched, from all of
their staged rows, so a delivery split over several batches ends up whole
and a late, older delivery never replaces a newer one.  The touched structures are
replaced in the atoms and line-issue tables, also those left without atoms or
issues.  Replayed batches append rows that are already staged; de-duplication
of delivery rows makes that harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge import schemas
from pqrforge.operators import structure as st
from pqrforge.session import work_dir
from pqrforge.sources.writers import read_groups, replace_groups
from pqrforge.streaming.sources import read_stream, run_available


#: Line issues as kept per structure by the stream.
STREAM_ISSUES = schemas._schema("structure_id STRING, line_no BIGINT, code STRING, detail STRING")


#: Staging tables are dealt into folders by a hash of their key, so that a batch
#: reads only the folders of the keys it touches.
STAGING_BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(STAGING_BUCKETS)).cast("int")


def stage_rows(batch: DataFrame, path: str, key: str) -> None:
    batch.withColumn("bucket", bucket_of(key)).write.mode("append").partitionBy("bucket").parquet(path)


def staged_for(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """Staged rows of the given keys (bucket pruning through the join)."""
    staged = spark.read.parquet(path)
    wanted = keys.select(key).distinct().withColumn("bucket", bucket_of(key))
    return staged.join(wanted, [key, "bucket"], "left_semi").drop("bucket")


def refresh_structures(spark: SparkSession, state: str, touched: DataFrame) -> None:
    """Re-parse the touched structures from their staged rows."""
    lines = staged_for(spark, f"{state}/staged_pdb_lines", touched, "structure_id").checkpoint(eager=True)
    numbered = st.current_atom_lines(lines).checkpoint(eager=True)
    atoms = st.parse_atoms(numbered, extra=("received_at",))
    replace_groups(spark, f"{state}/atoms", atoms, "structure_id", replaced=touched)
    issues = st.check_atom_lines(numbered)
    replace_groups(spark, f"{state}/pdb_issues", issues.withColumnRenamed("source_id", "structure_id"),
                   "structure_id", replaced=touched)


def ingest_atoms_stream(spark: SparkSession, tables_dir: str, state: str,
                        max_files_per_trigger: int | None = None) -> None:
    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            stage_rows(batch, f"{state}/staged_pdb_lines", "structure_id")
            touched = batch.select("structure_id").distinct().checkpoint(eager=True)
            refresh_structures(spark, state, touched)
        finally:
            batch.unpersist()

    stream = read_stream(spark, tables_dir, "pdb_lines", max_files_per_trigger)
    run_available(stream, f"{state}/_checkpoints/pdb_lines", handle)


def stream_atoms_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingestion stream over what is available and return the atoms table.

    ``state_dir`` holds the checkpoint, staging and output tables; calling
    again with the same folder resumes where the last run stopped.
    """
    state = state_dir.rstrip("/") if state_dir else work_dir(spark, "atoms-stream")
    ingest_atoms_stream(spark, tables_dir, state, max_files_per_trigger)
    return read_groups(spark, f"{state}/atoms", "structure_id", schemas.ATOMS_WITH_TIME)


def stream_issue_rows(spark: SparkSession, state: str) -> DataFrame:
    return read_groups(spark, f"{state}/pdb_issues", "structure_id", STREAM_ISSUES) \
        .withColumnRenamed("structure_id", "source_id")
