"""Compare the bonds that coordinates imply with those that a topology lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.operators import enrich
from pqrforge.operators import structure as st
from pqrforge.operators.space import AXES, near_pairs

#: Covalent radii by element, in hundredths of an angstrom.
COVALENT_RADII = {"H": 31, "C": 76, "N": 71, "O": 66, "SI": 111}
#: Bonded atoms are at most this much farther apart than their radii, in hundredths of an angstrom.
TOLERANCE = 45

CORE_STATE = "core"


def covalent_radius(element: Column) -> Column:
    """In hundredths of an angstrom; NULL for elements without one."""
    return F.try_element_at(F.create_map(*[F.lit(v) for pair in COVALENT_RADII.items() for v in pair]), F.upper(element))


def bonds_by_distance(atoms: DataFrame) -> DataFrame:
    """(``structure_id``, ``atom_idx_1``, ``atom_idx_2``, ``distance``): atoms near enough to be bonded.

    Distances count to three decimals, but are returned unrounded.
    """
    known = atoms.withColumn("_r", covalent_radius(F.col("atom_symbol"))).filter("_r IS NOT NULL")
    reach = (2 * max(COVALENT_RADII.values()) + TOLERANCE) / 100 + 0.001  # rounding may bring a pair nearer
    thousandths = F.rint(F.round("distance", 3) * 1000).cast("bigint")
    return near_pairs(known, "structure_id", "atom_idx", reach, ("_r",)) \
        .filter(thousandths <= 10 * (F.col("_r_1") + F.col("_r_2") + TOLERANCE)).select("structure_id", "atom_idx_1", "atom_idx_2", "distance")


def bonds_by_name(top_atoms: DataFrame, bonds: DataFrame, templates: DataFrame) -> DataFrame:
    """(``topology_id``, ``_state``, ``_from``, ``_to``): listed bonds as atoms of structures name them, both ways round.

    Core atoms are named by their serial numbers; those of a ligand by their names in the
    template of its state, where only bonds within the template count.
    """
    pairs = bonds.select("topology_id", "ai", "aj").filter("ai IS NOT NULL AND aj IS NOT NULL")
    core = pairs.select("topology_id", F.lit(CORE_STATE).alias("_state"), F.col("ai").cast("string").alias("_from"), F.col("aj").cast("string").alias("_to"))
    numbers = top_atoms.select("topology_id", "atom_idx", "atomnr")
    members = templates.join(numbers, ["topology_id", "atom_idx"]).select("topology_id", "state", "atomnr", "atomname")
    start = members.withColumnsRenamed({"state": "_state", "atomnr": "ai", "atomname": "_from"})
    end = members.withColumnsRenamed({"state": "_state", "atomnr": "aj", "atomname": "_to"})
    ligand = pairs.join(start, ["topology_id", "ai"]).join(end, ["topology_id", "_state", "aj"]).select("topology_id", "_state", "_from", "_to")
    both = core.unionByName(ligand)
    return both.unionByName(both.select("topology_id", "_state", F.col("_to").alias("_from"), F.col("_from").alias("_to"))).distinct()


def listed_bonds(atoms: DataFrame, named: DataFrame, requests: DataFrame) -> DataFrame:
    """(``structure_id``, ``atom_idx_1``, ``atom_idx_2``, ``apart``): the atoms of each structure that its topology joins, with their distance."""
    core = F.col("residue_name") == st.CORE
    mine = enrich.with_request(atoms, requests).select(
        "structure_id", "topology_id", "_salt", "atom_idx", F.when(core, CORE_STATE).otherwise(F.col("state")).alias("state"),
        F.when(core, F.lit("")).otherwise(F.coalesce("residue_number", F.lit(""))).alias("residue"),
        F.when(core, F.col("atom_id").cast("string")).otherwise(F.col("atom_name")).alias("name"), *AXES)
    partners = enrich.look_up(mine, named, requests, {"state": "_state", "name": "_from"}).filter("_to IS NOT NULL") \
        .select("structure_id", "state", "residue", F.col("_to").alias("name"), F.col("atom_idx").alias("atom_idx_1"), *[F.col(a).alias(f"_{a}") for a in AXES])
    others = mine.select("structure_id", "state", "residue", "name", F.col("atom_idx").alias("atom_idx_2"), *AXES)
    squares = [(F.col(f"_{a}") - F.col(a)) * (F.col(f"_{a}") - F.col(a)) for a in AXES]
    return partners.join(others, ["structure_id", "state", "residue", "name"]).filter("atom_idx_1 < atom_idx_2") \
        .select("structure_id", "atom_idx_1", "atom_idx_2", F.sqrt(sum(squares, F.lit(0.0))).alias("apart")).distinct()


def compare_bonds(atoms: DataFrame, top_atoms: DataFrame, bonds: DataFrame, templates: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs that are near but not listed (``extra``) or listed but not near (``missing``).

    ``atoms`` are converted atoms, each once, with the ``state`` of ligands.
    """
    pair = ["structure_id", "atom_idx_1", "atom_idx_2"]
    near = bonds_by_distance(atoms).withColumn("_near", F.lit(True))
    listed = listed_bonds(atoms, bonds_by_name(top_atoms, bonds, templates), requests).withColumn("_listed", F.lit(True))
    # Both sides bring the distance, so the atoms need not be looked up again for each pair.
    return near.join(listed, pair, "full_outer").filter("_near IS NULL OR _listed IS NULL").select(
        *pair, F.when(F.col("_near"), "extra").otherwise("missing").alias("kind"), F.when(F.col("_near"), F.col("distance")).otherwise(F.col("apart")).alias("distance"))
