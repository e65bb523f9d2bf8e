"""Rename residues and atoms of coordinate files that follow another naming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_atoms(atoms: DataFrame, rules: DataFrame) -> DataFrame:
    """``atoms`` with the residue and atom names that the rules give.

    A rule fits the residues whose whole name its ``residue_pattern`` matches, and
    always sees the names in the file.  Of the fitting rules with a new name for a
    residue (``$group`` stands for the pattern's first group) or an atom, the one
    with the greatest ``rule_no`` decides.  Names without a new one stay.

    Patterns are tried on the distinct names only, not on every atom.
    """
    names = atoms.select("residue_name").distinct().filter(F.col("residue_name").isNotNull())
    whole = F.concat(F.lit("^(?:"), F.col("residue_pattern"), F.lit(")$"))
    fits = names.join(rules, F.rlike("residue_name", whole))
    grouped = F.col("new_residue_name").contains("$group")
    group = F.when(grouped, F.call_function("regexp_extract", F.col("residue_name"), whole, F.lit(1)))
    new = F.when(grouped, F.replace("new_residue_name", F.lit("$group"), group)).otherwise(F.col("new_residue_name"))
    residues = fits.filter(F.col("new_residue_name").isNotNull()).groupBy("residue_name") \
        .agg(F.max_by(new, "rule_no").alias("_new_residue"))
    renames = fits.select("residue_name", "rule_no", F.posexplode("atom_renames").alias("_at", "_r")) \
        .select("residue_name", F.col("_r.atom_name").alias("atom_name"), F.struct("rule_no", "_at").alias("_order"),
                F.col("_r.new_atom_name").alias("_new")).filter("atom_name is not null and _new is not null")
    renames = renames.groupBy("residue_name", "atom_name").agg(F.max_by("_new", "_order").alias("_new_atom"))
    return atoms.join(residues, "residue_name", "left").join(renames, ["residue_name", "atom_name"], "left") \
        .withColumn("residue_name", F.coalesce("_new_residue", "residue_name")) \
        .withColumn("atom_name", F.coalesce("_new_atom", "atom_name")).select(*atoms.columns)
