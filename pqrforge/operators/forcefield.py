"""Radius tables: tab-separated entries read up to the first blank line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.functions.text import to_double, trim_ws


def force_field_table(ff_lines: DataFrame, stop_at_blank: bool = True) -> DataFrame:
    """Typed entries of every radius table.

    Lines are trimmed; ``#`` comments and one-character lines are skipped, and
    with ``stop_at_blank`` the first empty line ends its table.  Fields are
    split on single tabs; the first five are resname, atom_name, charge,
    radius and atom_type, and extra fields are ignored.
    """
    staged = ff_lines.select("ff_id", "line_no", trim_ws(F.col("line")).alias("_t"))
    if stop_at_blank:
        stops = staged.groupBy("ff_id").agg(
            F.min(F.when(F.col("_t") == "", F.col("line_no"))).alias("_stop"))
        staged = staged.join(stops, "ff_id", "left").filter(
            F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop"))).drop("_stop")
    entries = staged.filter(~F.col("_t").startswith("#") & (F.length("_t") > 1))
    f = F.split(F.col("_t"), "\t", -1)
    return entries.select(
        "ff_id", "line_no",
        F.get(f, 0).alias("resname"), F.get(f, 1).alias("atom_name"),
        to_double(F.get(f, 2)).alias("charge"), to_double(F.get(f, 3)).alias("radius"),
        F.get(f, 4).alias("atom_type"))


def duplicate_force_field_keys(force_field: DataFrame) -> DataFrame:
    """Keys listed more than once in one table (NULL keys never match)."""
    keyed = force_field.filter(F.col("resname").isNotNull() & F.col("atom_name").isNotNull())
    out = keyed.groupBy("ff_id", "resname", "atom_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("radius").alias("n_radii"),
        F.min("line_no").alias("first_line_no"))
    return out.filter(F.col("n_entries") >= 2)
