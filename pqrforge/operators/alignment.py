"""Align the core atoms of structures with those of their topologies by name.

Positions alone blame every atom behind a missing one.  Here the names of both
sides are matched in order, as many as possible, so only real differences remain.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.operators import structure as st
from pqrforge.operators.enrich import expand_per_structure, requests_with

Name = str | None


def _reached(a: list[Name], b: list[Name]) -> list[list[int]]:
    """For d = 0, 1, ...: how far from their ends ``a`` and ``b`` match with d atoms left out.

    Entry (k + d) / 2 of row d is the longest end of ``a`` whose counterpart in ``b`` is k
    atoms shorter.  The last row is the first that covers both lists.
    """
    n, m = len(a), len(b)
    rows: list[list[int]] = []
    while True:
        d, row = len(rows), []
        for k in range(-d, d + 1, 2):
            at = (k + d) // 2
            x = 0 if d == 0 else max(rows[-1][at] if at < d else -1, rows[-1][at - 1] + 1 if at > 0 else -1)
            x = min(x, n, m + k)
            while 0 <= x < n and 0 <= x - k < m and a[n - 1 - x] == b[m - 1 - x + k]:
                x += 1
            row.append(x)
        rows.append(row)
        if abs(n - m) <= d and (n - m + d) % 2 == 0 and row[(n - m + d) // 2] >= n:
            return rows


def matched_names(a: list[Name], b: list[Name]) -> list[tuple[int, int]]:
    """The longest list of pairs (i, j) with a[i] == b[j] in which both i and j rise.

    Of several, the one whose i are smallest, compared item by item, then the one whose j are.
    Names of one side only are left out first.  Time and memory grow with the number of
    differences among the rest, not with the product of both lengths.
    """
    shared = set(a) & set(b)
    of_a, of_b = ([i for i, name in enumerate(names) if name in shared] for names in (a, b))
    a, b = [a[i] for i in of_a], [b[j] for j in of_b]
    rows = _reached(a, b)
    places = defaultdict(list)
    for j, name in enumerate(b):
        places[name].append(j)
    i = j = 0
    left, pairs = len(rows) - 1, []  # how many atoms the best matching still leaves out
    while i < len(a) and j < len(b):
        later = places[a[i]]
        at = bisect_left(later, j)
        skipped = later[at] - j if at < len(later) else left + 1
        x, k = len(a) - i - 1, (len(a) - i) - (len(b) - j - skipped)
        rest = left - skipped
        if rest >= abs(k) and rows[rest][(k + rest) // 2] >= x:
            pairs.append((of_a[i], of_b[j + skipped]))
            left, j = rest, j + skipped + 1
        else:
            left -= 1
        i += 1
    return pairs


def differences(a: list[Name], b: list[Name]) -> list[tuple[str, int | None, int | None]]:
    """(kind, i, j) for what ``matched_names`` leaves: ``renamed`` pairs, ``extra`` in a, ``missing`` from it."""
    found, i, j = [], 0, 0
    for next_i, next_j in [*matched_names(a, b), (len(a), len(b))]:
        both = min(next_i - i, next_j - j)
        found += [("renamed", i + s, j + s) for s in range(both)]
        found += [("extra", s, None) for s in range(i + both, next_i)]
        found += [("missing", None, s) for s in range(j + both, next_j)]
        i, j = next_i + 1, next_j + 1
    return found


COLUMNS = "structure_id string, kind string, atom_idx long, atom_name string, topology_atom_idx long, topology_atom_name string"


def _compare(rows: pa.Table) -> pa.Table:
    """The differences of one structure, from the atoms of both sides."""
    rows = rows.sort_by("atom_idx")
    sides = []
    for expected in (False, True):
        own = rows.filter(pc.equal(rows["expected"], expected))
        sides.append((own["atom_idx"].to_pylist(), own["atom_name"].to_pylist()))
    (mine, names), (theirs, their_names) = sides
    found = differences(names, their_names)
    if mine and theirs and mine[0] != theirs[0]:
        found.append(("shifted", 0, 0))

    def pick(values: list, side: int) -> list:
        return [None if one[side] is None else values[one[side]] for one in found]

    return pa.table({
        "structure_id": pa.array([rows["structure_id"][0].as_py()] * len(found), pa.string()),
        "kind": pa.array([one[0] for one in found], pa.string()),
        "atom_idx": pa.array(pick(mine, 1), pa.int64()), "atom_name": pa.array(pick(names, 1), pa.string()),
        "topology_atom_idx": pa.array(pick(theirs, 2), pa.int64()), "topology_atom_name": pa.array(pick(their_names, 2), pa.string())})


def core_differences(atoms: DataFrame, top_atoms: DataFrame, current: DataFrame, suspects: DataFrame) -> DataFrame:
    """Core atoms that are missing, extra or renamed against the topology, and shifted cores.

    ``suspects`` has the ``structure_id`` of structures to compare, those whose atoms differ
    at some position; the others need no alignment.  One task aligns the core of one structure.
    """
    req = requests_with(current, topology=True).select("structure_id", "topology_id").join(suspects, "structure_id", "left_semi")
    mine = atoms.filter(F.col("residue_name") == st.CORE).join(req, "structure_id", "left_semi")
    theirs = top_atoms.filter(F.col("resname") == st.CORE).select("topology_id", "atom_idx", F.col("atomname").alias("atom_name"))
    both = mine.select("structure_id", "atom_idx", "atom_name", F.lit(False).alias("expected")).unionByName(
        expand_per_structure(req, theirs).select("structure_id", "atom_idx", "atom_name", F.lit(True).alias("expected")))
    return both.groupBy("structure_id").applyInArrow(_compare, COLUMNS)
