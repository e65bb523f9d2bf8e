"""PQR text: one line per output atom, then TER and END, one file per structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.functions.pqr_format import PQR_DIGITS, round_half_even_exact, rounded_pqr_line

TRAILER = ("TER", "END")


def pqr_text(pqr: DataFrame) -> DataFrame:
    """(structure_id, line_no, line) for every structure of the PQR table."""
    fields = ["atom_id", "atom_name", "residue_name", "chain_id", "residue_number"]
    # The line is made in a step of its own, as it reads each rounded number more than once.
    rounded = pqr.select("structure_id", F.col("out_idx").alias("line_no"), *fields,
                         *[round_half_even_exact(F.col(c), digits).alias(c) for c, digits in PQR_DIGITS.items()])
    atoms = rounded.select("structure_id", "line_no", rounded_pqr_line(*[F.col(c) for c in [*fields, *PQR_DIGITS]]).alias("line"))
    ends = pqr.groupBy("structure_id").agg(F.max("out_idx").alias("_n"))
    trailer = ends.select("structure_id", F.posexplode(F.array(*[F.lit(t) for t in TRAILER]))
                          .alias("_k", "line"), "_n")
    trailer = trailer.select("structure_id", (F.col("_n") + F.col("_k") + 1).alias("line_no"), "line")
    return atoms.unionByName(trailer)


def write_text_files(lines: DataFrame, path: str, key: str = "structure_id") -> str:
    """Write one newline-terminated text file per ``key`` value, lines in order.

    Files land in ``path/<key>=<value>/``.  Each file is written by one task,
    which receives its structure's lines already sorted by line_no.
    """
    (lines.repartition(key).sortWithinPartitions(key, "line_no").select(key, "line")
     .write.mode("errorifexists").partitionBy(key).text(path))
    return path


def written_files(spark: SparkSession, path: str, key: str = "structure_id") -> DataFrame:
    """(``key``, ``path``) of each file that ``write_text_files`` wrote below ``path``."""
    ends = spark.read.text(path).filter(F.col("value") == TRAILER[-1])
    # Paths come with special characters escaped, and folder names escape them once more.
    real = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(real, f"/{key}=([^/]*)/", 1)
    return ends.select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias(key), F.regexp_replace(real, "^file:(//)?", "").alias("path"))


def compare_written(expected: DataFrame, written: DataFrame) -> DataFrame:
    """Per structure: expected lines, lines read back, and lines that differ.

    ``expected`` and ``written`` are (structure_id, line_no, line); a line
    missing on either side counts as differing.
    """
    e = expected.select("structure_id", "line_no", F.col("line").alias("_want"))
    w = written.select("structure_id", "line_no", F.col("line").alias("_got"))
    both = e.join(w, ["structure_id", "line_no"], "full_outer")
    return both.groupBy("structure_id").agg(
        F.count("_want").alias("n_expected"), F.count("_got").alias("n_written"),
        F.count(F.when(~F.col("_want").eqNullSafe(F.col("_got")), 1)).alias("n_mismatched"))


#: What ``pqr_line`` writes: fields of fixed places, then numbers that may be wider.
PQR_LINE = (r"^ATOM  \s*(\S+) (.{4}) (.{3}) (.) (.{5}) " + 3 * r"\s*(-?\d+\.\d{3}|nan)" + 2 * r"\s+(-?\d+\.\d{4}|nan)" + "$")


def parse_pqr(lines: DataFrame) -> DataFrame:
    """Typed atom rows from the lines (structure_id, line_no, line) of PQR files.

    The number ``nan`` and blank fields are NULL; lines without an atom give no row.
    """
    names = ["atom_id", "atom_name", "residue_name", "chain_id", "residue_number", "x", "y", "z", "charge", "radius"]
    # One match cuts a line into all its fields, set apart by the one character that no line holds.
    cut = F.split(F.regexp_replace("line", PQR_LINE, "\n".join(f"${i}" for i in range(1, len(names) + 1))), "\n")
    # Atom lines come first in a file, so a line's number is its atom's.
    atoms = lines.filter(F.col("line").startswith("ATOM")).select("structure_id", F.col("line_no").cast("bigint").alias("out_idx"), cut.alias("_f"))
    field = {n: F.get("_f", F.lit(i)) for i, n in enumerate(names)}
    texts = [F.nullif(F.trim(field[n]), F.lit("")).alias(n) for n in names[1:5]]
    numbers = [F.when(field[n] != "nan", field[n]).try_cast("double").alias(n) for n in names[5:]]
    return atoms.select("structure_id", "out_idx", F.lit("ATOM").alias("records"), field["atom_id"].try_cast("bigint").alias("atom_id"), *texts, *numbers)


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per structure, how its PQR lines differ between two states."""
    b = before.select("structure_id", "line_no", F.col("line").alias("_b"))
    a = after.select("structure_id", "line_no", F.col("line").alias("_a"))
    counts = b.join(a, ["structure_id", "line_no"], "full_outer").groupBy("structure_id").agg(
        F.count("_b").alias("n_before"), F.count("_a").alias("n_after"),
        F.count_if(~F.col("_b").eqNullSafe(F.col("_a"))).alias("n_changed"))
    status = F.when(F.col("n_before") == 0, "new").when(F.col("n_after") == 0, "gone") \
        .when(F.col("n_changed") > 0, "changed").otherwise("same")
    return counts.select("structure_id", status.alias("status"), "n_before", "n_after", "n_changed")
