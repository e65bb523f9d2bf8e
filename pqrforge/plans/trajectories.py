"""Convert simulation trajectories: coordinate files that hold many frames of one particle.

A frame stands between the lines MODEL and ENDMDL.  Each is converted like a structure of
its own, so a broken frame costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pqrforge.functions.text import to_long
from pqrforge.operators import export
from pqrforge.operators.enrich import PQR_COLUMNS
from pqrforge.operators.scans import chunk_of, running
from pqrforge.operators.structure import is_atom_record
from pqrforge.plans.corpus import Corpus
from pqrforge.plans.jobs import convert_inputs
from pqrforge.session import work_dir


def split_frames(lines: DataFrame) -> DataFrame:
    """Atom records with their frame: (``trajectory_id``, ``model``, ``frame``, ``line_no``, ``line``, ``rank``).

    ``lines`` has ``trajectory_id``, ``line_no`` and ``line``.  ``model`` counts the MODEL lines
    of a file, ``frame`` is the number on the line (or that count, if there is none): programs
    that append to a file may start their numbers anew.  A file without MODEL lines is one
    frame; otherwise records outside of all frames are left out.  A long trajectory spreads
    over many tasks by its line numbers; ``rank`` grows by 1 from record to record of a frame
    within such a chunk of lines.
    """
    key, line = ["trajectory_id"], F.col("line")
    begins = line.rlike(r"^MODEL\b")
    # The few lines around frames are numbered first, so that the text is shuffled once.
    marks = lines.filter(begins | line.startswith("ENDMDL")).select(*key, "line_no", "line").dropDuplicates([*key, "line_no"])
    marks = running(marks, key, "line_no", {"model": ("sum", begins.cast("bigint"))}).select(
        *key, "line_no", begins.alias("inside"), "model", F.when(begins, to_long(F.substring("line", 6, 80))).alias("number"))
    # Files with frames start outside of them.
    starts = marks.filter("inside").select(*key).distinct().select(
        *key, F.lit(-1).cast("bigint").alias("line_no"), F.lit(False).alias("inside"), F.lit(0).cast("bigint").alias("model"), F.lit(None).cast("bigint").alias("number"))
    marks = marks.unionByName(starts).select(*key, "line_no", F.struct("inside", "model", "number").alias("mark"))
    rows = lines.filter(is_atom_record(line)).select(*key, "line_no", "line").unionByName(marks, allowMissingColumns=True)
    found = running(rows, key, "line_no", {"_now": ("last", F.col("mark"))}, rank="rank", never_null=True)
    model = F.greatest(F.coalesce("_now.model", F.lit(1)), F.lit(1))
    return found.filter(line.isNotNull() & F.coalesce("_now.inside", F.lit(True))).select(
        *key, model.alias("model"), F.coalesce("_now.number", model).alias("frame"), "line_no", "line", "rank")


def frame_parts(records: DataFrame) -> DataFrame:
    """The frames of ``split_frames``, with a row for each chunk of lines that a frame reaches into.

    ``_first`` is the smallest rank there and ``_before`` the number of the frame's records in earlier chunks.
    """
    before = Window.partitionBy("structure_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = records.groupBy("structure_id", "trajectory_id", "model", "frame", chunk_of("line_no").alias("_part")) \
        .agg(F.min("rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def convert_trajectories(spark: SparkSession, lines: DataFrame, requests: DataFrame, itp_lines: DataFrame, ff_lines: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """Every atom of every frame with charge, radius and chain; writes one PQR file per frame.

    ``lines`` holds the trajectories (see ``split_frames``), and ``requests`` names the
    ``topology_id`` and ``ff_id`` of each ``trajectory_id``.  Frames with an issue are left
    out; ``<out_dir>/issues`` lists them as ``<trajectory_id>:<model>``, which is also how the
    folders of the PQR files are named.
    """
    out = out_dir.rstrip("/") if out_dir else work_dir(spark, "trajectories")
    frame_id = F.concat_ws(":", "trajectory_id", "model")
    split_frames(lines).withColumn("structure_id", frame_id).write.parquet(f"{out}/frames")
    records = spark.read.parquet(f"{out}/frames")
    frame_parts(records).write.parquet(f"{out}/frame_parts")
    parts = spark.read.parquet(f"{out}/frame_parts")
    frames = parts.filter("_before = 0").select("structure_id", "trajectory_id", "model", "frame") \
        .join(requests.select("trajectory_id", "topology_id", "ff_id"), "trajectory_id")
    frames.write.parquet(f"{out}/frame_list")
    frames = spark.read.parquet(f"{out}/frame_list")
    # The frames of a file came together, and each has one request.
    once = F.lit("2000-01-01 00:00:00").cast("timestamp")
    numbered = records.withColumn("_part", chunk_of("line_no")).join(parts.select("structure_id", "_part", "_first", "_before"), ["structure_id", "_part"])
    corpus = Corpus.of_frames(
        spark, atom_lines=numbered.select("structure_id", once.alias("received_at"), "line_no", "line", (F.col("_before") + F.col("rank") - F.col("_first")).alias("atom_idx")),
        pdb_lines=records.select("structure_id", "line_no", "line", once.alias("received_at")), itp_lines=itp_lines, ff_lines=ff_lines,
        manifest=frames.select(F.lit(1).cast("bigint").alias("request_id"), "structure_id", "topology_id", "ff_id", once.alias("submitted_at")))
    convert_inputs(spark, corpus, out, export_files=False)
    export.write_text_files(export.pqr_text(corpus.pqr), f"{out}/pqr_files")
    return corpus.pqr.join(frames, "structure_id").select("trajectory_id", "topology_id", "ff_id", "model", "frame", *PQR_COLUMNS[1:])
