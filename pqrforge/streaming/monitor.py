"""Hourly counts of atom-line problems as coordinate deliveries stream in.

Every delivery counts, not only the latest, and in the hour of its own
received_at however late it arrives, so no watermark drops data.  Each
micro-batch adds the problems of its rows to a bucketed issue table keyed by
(structure_id, received_at, line_no, code), skipping keys already held; a
replayed batch therefore adds nothing.  The hourly report is an aggregation
of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.functions.text import utc_hour_start
from pqrforge.operators import structure as st
from pqrforge.session import work_dir
from pqrforge.sources.writers import read_if_exists
from pqrforge.streaming.atoms import bucket_of
from pqrforge.streaming.sources import read_stream, run_available

ISSUE_KEY = ["structure_id", "received_at", "line_no", "code"]


def batch_issues(batch: DataFrame) -> DataFrame:
    """Problems of the rows of one batch, one row per (delivery line, code)."""
    rows = batch.dropDuplicates(["structure_id", "received_at", "line_no"])
    issues = st.check_atom_lines(rows, keys=("received_at",))
    return issues.withColumnRenamed("source_id", "structure_id").dropDuplicates(ISSUE_KEY)


def add_new_issues(spark: SparkSession, path: str, issues: DataFrame) -> None:
    fresh = issues.withColumn("bucket", bucket_of("structure_id"))
    held = read_if_exists(spark, path, schema=fresh.schema)
    if held is not None:
        fresh = fresh.join(held.select(*ISSUE_KEY, "bucket"), [*ISSUE_KEY, "bucket"], "left_anti")
    fresh.write.mode("append").partitionBy("bucket").parquet(path)


def hourly_issue_counts(issues: DataFrame) -> DataFrame:
    return issues.groupBy(utc_hour_start("received_at").alias("hour_start"), "code").agg(
        F.count(F.lit(1)).alias("n_issues"), F.countDistinct("structure_id").alias("n_structures"))


def stream_issue_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor stream over what is available and return the hourly counts."""
    state = state_dir.rstrip("/") if state_dir else work_dir(spark, "issue-monitor")
    path = f"{state}/delivery_issues"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        add_new_issues(spark, path, batch_issues(batch).checkpoint(eager=True))

    stream = read_stream(spark, tables_dir, "pdb_lines", max_files_per_trigger)
    run_available(stream, f"{state}/_checkpoints/pdb_lines", handle)
    held = read_if_exists(spark, path)
    if held is None:
        return hourly_issue_counts(batch_issues(spark.createDataFrame([], stream.schema)))
    return hourly_issue_counts(held)
