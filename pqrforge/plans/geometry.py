"""Jobs on the shape of converted structures: (spark, tables_dir) in, a DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pqrforge.operators import bonding, export, solver_inputs, surface
from pqrforge.plans.corpus import Corpus
from pqrforge.plans.jobs import charge_inputs, convert_corpus
from pqrforge.session import work_dir
from pqrforge.sources.writers import write_parquet


def check_bonds_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the bonds that coordinates imply and those of the topology differ: broken or clashing structures."""
    c = Corpus(spark, tables_dir)
    charge_inputs(spark, c, work_dir(spark, "bonds"))
    atoms = c.charged.dropDuplicates(["structure_id", "atom_idx"])  # repeated radii repeat an atom
    return bonding.compare_bonds(atoms, c.top_atoms, c.bonds, c.templates, c.convertible)


def exposed_surface(spark: SparkSession, tables_dir: str, probe: float = surface.PROBE) -> DataFrame:
    """How much of each converted atom's surface a solvent molecule of radius ``probe`` can touch."""
    c, _ = convert_corpus(spark, tables_dir, export_files=False)
    return surface.exposed_surface(c.pqr, probe)


def write_solver_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        rules: solver_inputs.GridRules = solver_inputs.GridRules()) -> DataFrame:
    """Convert, then write one solver input file per structure; returns the grids and their memory.

    The inputs land in ``<out_dir>/solver_inputs/structure_id=<id>/`` and name the PQR file
    that the same run wrote.
    """
    c, out = convert_corpus(spark, tables_dir, out_dir)
    write_parquet(solver_inputs.solver_grids(c.pqr, rules), f"{out}/solver_grids")
    grids = spark.read.parquet(f"{out}/solver_grids")
    export.write_text_files(solver_inputs.input_lines(grids, export.written_files(spark, f"{out}/pqr_files")), f"{out}/solver_inputs")
    return grids
