"""Jobs on files that name or count their atoms differently: (spark, tables_dir) in, a DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.operators import alignment, ligand_matching
from pqrforge.plans.corpus import Corpus
from pqrforge.session import work_dir


def core_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which core atoms are really missing, extra or renamed against the topology, where both files exist."""
    c = Corpus(spark, tables_dir)
    c.materialize_together(work_dir(spark, "core_differences"), ("atoms",), ("top_atoms",), ("current",))
    files = c.current.join(c.pdb_lines.select("structure_id").distinct(), "structure_id", "left_semi") \
        .join(c.itp_lines.select("topology_id").distinct(), "topology_id", "left_semi")
    suspects = c.alignment_issues.select(F.col("source_id").alias("structure_id")).distinct()
    return alignment.core_differences(c.atoms, c.top_atoms, files, suspects)


def charge_renamed_ligands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge the ligands of every topology by their elements and bonds, without looking at their atoms' names."""
    c = Corpus(spark, tables_dir)
    c.materialize_together(work_dir(spark, "renamed_ligands"), ("top_atoms",), ("bonds",))
    ligands = ligand_matching.ligands_with_bonds(c.top_atoms, c.bonds)
    return ligand_matching.charge_by_structure(ligands, c.templates)
