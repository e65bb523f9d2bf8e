"""Streaming reads of the line tables and the micro-batch runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pqrforge import schemas
from pqrforge.sources.tables import table_path


def stream_path(tables_dir: str, name: str) -> str:
    """Path pattern for a streamed table.

    The table may be one Parquet file or a folder that new files arrive in.
    Spark's file stream wants a folder unless the path is a glob, so the name
    is written as a one-name glob (``name.parque[t]``), which matches the same
    file or folder.
    """
    path = table_path(tables_dir, name)
    return path[:-1] + "[t]"


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, name))


def run_available(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is recorded in ``checkpoint``; a later call with the same
    checkpoint resumes after the last committed batch.  ``handle`` must be
    idempotent, because a batch interrupted before its commit is replayed.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
