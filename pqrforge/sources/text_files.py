"""Read raw text files (PDB, ITP, PQR, radius tables) into line tables.

Each file becomes rows (source_id, line_no, line) with 1-based line numbers,
so files on disk enter the same jobs as the stored line tables.  Files are
read line by line and large ones in several blocks; no row or task holds a
whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path: Column) -> Column:
    """A path as its folders are named, without the escapes of special characters."""
    return F.url_decode(F.url_decode(F.replace(path, F.lit("+"), F.lit("%252B"))))


def read_text_files(spark: SparkSession, paths: str | list[str], key_column: str | None = None,
                    line_end: str | None = "\n") -> DataFrame:
    """(source_id, line_no, line) of every line of every file.

    The file key is the file name without its extension, or, with
    ``key_column``, the text after ``<key_column>=`` in the name of the folder
    that a job wrote the file to.  Lines end at a line feed; a carriage return
    before it stays part of the line, as in the stored tables.  With
    ``line_end=None`` they end at either or both together.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    path = F.col("_path")
    key = _decoded(F.regexp_extract(path, f"/{key_column}=([^/]*)/", 1) if key_column
                   else F.regexp_extract(path, r"([^/]*?)(?:\.[^./]*)?$", 1))
    rows = reader.text(paths).select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                                     F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # A block's lines are read one after another, so a line's number follows from that of the block's first
    # line.  This table has a row per block, and a file's key is found there, not for each line.
    blocks = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")) \
        .select("_path", "_block", key.alias("source_id"), (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(blocks.hint("shuffle_hash"), ["_path", "_block"]).select("source_id", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def as_pdb_lines(lines: DataFrame, received_at: str) -> DataFrame:
    """Coordinate-file lines shaped like ``pdb_lines`` (one delivery)."""
    return lines.select(F.col("source_id").alias("structure_id"), "line_no", "line",
                        F.lit(received_at).cast("timestamp").alias("received_at"))


def as_itp_lines(lines: DataFrame, received_at: str) -> DataFrame:
    """Topology-file lines shaped like ``itp_lines`` (one version)."""
    return lines.select(F.col("source_id").alias("topology_id"), "line_no", "line",
                        F.lit(received_at).cast("timestamp").alias("received_at"))


def as_ff_lines(lines: DataFrame) -> DataFrame:
    """Radius-table lines shaped like ``ff_lines``."""
    return lines.select(F.col("source_id").alias("ff_id"), "line_no", "line")
