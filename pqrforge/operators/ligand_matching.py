"""Match ligands with their charge template by elements and bonds instead of names."""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pqrforge.operators import structure as st

Colours = list[int]


def _refine(graphs: list[list[set[int]]], colours: list[Colours]) -> list[Colours] | None:
    """Split the colours of both graphs until atoms of one colour have equally coloured neighbours.

    None if a colour then has more atoms in one graph than in the other.
    """
    while True:
        names: dict[tuple, int] = {}
        finer = [[names.setdefault((own[i], *sorted(own[j] for j in near)), len(names)) for i, near in enumerate(graph)]
                 for graph, own in zip(graphs, colours, strict=True)]
        if Counter(finer[0]) != Counter(finer[1]):
            return None
        if len(names) == len(set(colours[0])):
            return finer
        colours = finer


def _match(graphs: list[list[set[int]]], colours: list[Colours], i: int, j: int) -> list[int] | None:
    """A match of the first graph's atoms to the second's that takes i to j, if there is one."""
    fixed = [[-1 if at == one else c for at, c in enumerate(own)] for own, one in zip(colours, (i, j), strict=True)]
    refined = _refine(graphs, fixed)
    if refined is None:
        return None
    first, second = refined
    sizes = Counter(first)
    open_atom = next((at for at, c in enumerate(first) if sizes[c] > 1), None)
    if open_atom is None:
        return [second.index(c) for c in first]
    tries = (_match(graphs, refined, open_atom, at) for at, c in enumerate(second) if c == first[open_atom])
    return next((found for found in tries if found), None)


@lru_cache(maxsize=10_000)
def template_atoms(ligand: str, template: str) -> list[list[int]]:
    """For each atom of a ligand, the template's atoms that some match gives it.

    Both are JSON with the atoms' ``elements`` and the ``bonds`` between their positions.
    Most ligands of a particle are alike, so the last answers are kept.
    """
    parts = [json.loads(text) for text in (ligand, template)]
    graphs = [[set() for _ in part["elements"]] for part in parts]
    for graph, part in zip(graphs, parts, strict=True):
        for bond in part["bonds"]:
            graph[bond["a"]].add(bond["b"])
            graph[bond["b"]].add(bond["a"])
    kinds: dict[str | None, int] = {}
    colours = _refine(graphs, [[kinds.setdefault(e, len(kinds)) for e in part["elements"]] for part in parts])
    found = [set() for _ in graphs[0]]
    if colours is not None:
        for i, colour in enumerate(colours[0]):
            for j, other in enumerate(colours[1]):
                if colour == other and j not in found[i]:
                    for at, image in enumerate(_match(graphs, colours, i, j) or []):
                        found[at].add(image)
    return [sorted(images) for images in found]


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def _template_atoms(ligand: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([template_atoms(*pair) for pair in zip(ligand, template, strict=True)])


def _shape(atoms: Column, bonds: Column) -> Column:
    """Elements and bonds as JSON, with positions instead of atom numbers."""
    def place(name: str, bond: Column) -> Column:
        return (F.array_position(F.transform(atoms, lambda a: a["atom_idx"]), bond[name]) - 1).cast("int").alias(name)

    return F.to_json(F.struct(F.transform(atoms, lambda a: a["element"]).alias("elements"), F.array_sort(F.transform(
        F.coalesce(bonds, F.array().cast("array<struct<a:bigint,b:bigint>>")), lambda b: F.struct(place("a", b), place("b", b)))).alias("bonds")))


def ligands_with_bonds(top_atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """(``topology_id``, ``resnr``, ``state``, ``atoms``, ``shape``): each ligand of a known size.

    Direction and repeats of bonds don't matter, nor do bonds of an atom with itself or with
    other residues.  An atom number that occurs twice stands for the first atom.
    """
    residue = ["topology_id", "resnr"]
    ligand_atoms = top_atoms.filter(F.col("resname") == st.LIGAND)
    known = ligand_atoms.groupBy(*residue).agg(st.state_of(F.count(F.lit(1))).alias("state")).filter("state IS NOT NULL")
    ligands = ligand_atoms.join(known, residue).groupBy(*residue, "state").agg(
        F.array_sort(F.collect_list(F.struct("atom_idx", "element", "atomname", "charge"))).alias("atoms"))

    first = top_atoms.filter("atomnr IS NOT NULL").groupBy("topology_id", "atomnr").agg(
        F.min(F.struct("atom_idx", "resnr", "resname")).alias("at")).filter(F.col("at.resname") == st.LIGAND)
    ends = bonds.select("topology_id", "ai", "aj")
    for number, name in (("ai", "_i"), ("aj", "_j")):
        ends = ends.join(first.select("topology_id", F.col("atomnr").alias(number), F.col("at").alias(name)), ["topology_id", number])
    inner = ends.filter((F.col("_i.resnr") == F.col("_j.resnr")) & (F.col("_i.atom_idx") != F.col("_j.atom_idx"))) \
        .select("topology_id", F.col("_i.resnr").alias("resnr"), F.struct(
            F.least("_i.atom_idx", "_j.atom_idx").alias("a"), F.greatest("_i.atom_idx", "_j.atom_idx").alias("b")).alias("bond")) \
        .join(known, residue, "left_semi").groupBy(*residue).agg(F.collect_set("bond").alias("bonds"))
    return ligands.join(inner, residue, "left").withColumn("shape", _shape(F.col("atoms"), F.col("bonds"))).drop("bonds")


def charge_by_structure(ligands: DataFrame, templates: DataFrame) -> DataFrame:
    """Charges for each atom of ``ligands`` (from ``ligands_with_bonds``), whatever its name.

    A match maps a ligand to its topology's template of the same size so that elements and
    bonds agree.  ``n_candidates`` counts the template atoms that some match gives an atom.
    ``atom_name`` is known where that is one, ``charge`` where all of them have the same.
    """
    chosen = templates.select("topology_id", "state", "resnr").distinct()
    template = ligands.join(chosen, ["topology_id", "state", "resnr"], "left_semi").select(
        "topology_id", "state", F.col("atoms").alias("_atoms"), F.col("shape").alias("_shape"))
    matched = ligands.join(template, ["topology_id", "state"]).withColumn("_images", _template_atoms("shape", "_shape"))
    rows = matched.select("topology_id", "resnr", "_atoms", F.explode(F.arrays_zip(
        F.col("atoms.atom_idx").alias("atom_idx"), F.col("_images").alias("images"))).alias("one")) \
        .select("topology_id", "one.atom_idx", "resnr", F.transform("one.images", lambda i: F.get("_atoms", i)).alias("found"))
    return rows.select("topology_id", "atom_idx", "resnr", F.size("found").cast("long").alias("n_candidates"),
                       F.when(F.size("found") == 1, F.get("found.atomname", F.lit(0))).alias("atom_name"),
                       F.when(F.size(F.array_distinct("found.charge")) == 1, F.get("found.charge", F.lit(0))).alias("charge"))
