"""Cores aligned by name and ligands matched by structure, against plain searches."""

import itertools
import json
import random

import builders as B

from pqrforge.operators.alignment import differences, matched_names
from pqrforge.operators.ligand_matching import template_atoms
from pqrforge.plans import naming


def all_matchings(a, b):
    for size in range(min(len(a), len(b)), -1, -1):
        found = [(i, j) for i in itertools.combinations(range(len(a)), size) for j in itertools.combinations(range(len(b)), size)
                 if all(a[x] == b[y] for x, y in zip(i, j))]
        if found:
            return found


def test_matched_names_equal_a_search_of_all_matchings():
    rng = random.Random(3)
    for _ in range(400):
        a, b = ([rng.choice(["A", "B", "C", None][: rng.randint(1, 4)]) for _ in range(rng.randint(0, 6))] for _ in "ab")
        assert matched_names(a, b) == list(zip(*min(all_matchings(a, b)))), (a, b)


def test_one_missing_atom_is_one_difference():
    names = [f"SI{i % 7}" for i in range(5000)]
    assert differences(names[:40] + names[41:], names) == [("missing", None, 40)]
    assert differences([f"X{i}" for i in range(3000)], names[:3000]) == [("renamed", i, i) for i in range(3000)]


def test_template_atoms_equal_a_search_of_all_permutations():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randint(1, 5)
        pairs = list(itertools.combinations(range(n), 2))
        elements, bonds = [rng.choice(["C", "H", None]) for _ in range(n)], rng.sample(pairs, rng.randint(0, len(pairs)))
        order = rng.sample(range(n), n)
        other, theirs = [elements[i] for i in order], {frozenset((order.index(a), order.index(b))) for a, b in bonds}
        if rng.random() < 0.3 and pairs:
            theirs ^= {frozenset(rng.choice(pairs))}
        want = [set() for _ in range(n)]
        for images in itertools.permutations(range(n)):
            if all(elements[i] == other[images[i]] for i in range(n)) and {frozenset((images[a], images[b])) for a, b in bonds} == theirs:
                for i in range(n):
                    want[i].add(images[i])
        shapes = [json.dumps({"elements": e, "bonds": [{"a": a, "b": b} for a, b in map(tuple, pairs)]})
                  for e, pairs in ((elements, bonds), (other, theirs))]
        assert template_atoms(*shapes) == [sorted(w) for w in want]


def write(spark, folder, structures, topologies, requests):
    tables = {"pdb_lines": B.pdb_frame(spark, structures), "itp_lines": B.itp_frame(spark, topologies),
              "ff_lines": B.ff_frame(spark, {"f": ["COR\tT0\t0\t2.0\tX"]}), "manifest": B.manifest_frame(spark, requests)}
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def atoms_section(atoms):
    """``atoms``: (resnr, resname, atomname, charge, element)."""
    return ["[ atoms ]", "; atomnr atomtype resnr resname atomname chargegrp charge mass element",
            *[f"{k} T {resnr} {res} {name} {k} {charge} 1.0 {element}" for k, (resnr, res, name, charge, element) in enumerate(atoms, start=1)]]


def test_core_differences(spark, tmp_path):
    def core(names, first="APT"):
        return [B.pdb_line(serial=k, name=name, res=res) for k, (name, res) in enumerate(names, start=1)]

    names = ["A", "B", "C", "D"]
    structures = {"equal": core([(n, "COR") for n in names]), "short": core([(n, "COR") for n in "ACD"]),
                  "moved": core([("H", "APT"), *[(n, "COR") for n in "AXCDE"]]), "none": core([("H", "APT")]), "lone": core([("A", "COR")])}
    topology = "\n".join(atoms_section([("1", "COR", n, 0.0, "C") for n in names]))
    folder = write(spark, tmp_path, structures, {"t": topology}, [
        (i, s, "gone" if s == "lone" else "t", "f", B.T0) for i, s in enumerate([*structures, "undelivered"])])
    found = sorted((tuple(r) for r in naming.core_differences(spark, folder).collect()), key=str)
    assert found == sorted([
        ("short", "missing", None, None, 1, "B"),
        ("moved", "shifted", 1, "A", 0, "A"), ("moved", "renamed", 2, "X", 1, "B"), ("moved", "extra", 5, "E", None, None),
        *[("none", "missing", None, None, i, n) for i, n in enumerate(names)]], key=str)


def test_renamed_ligands_get_their_charges(spark, tmp_path):
    # Made-up ligand: a chain of ten carbons with an oxygen at one end and two like hydrogens at the other.
    kinds = ["O", *["C"] * 10, "H", "H"]
    chain = [(i, i + 1) for i in range(11)] + [(10, 12)]
    order = [12, 3, 0, 7, 1, 2, 11, 4, 10, 5, 6, 9, 8]
    atoms = [("1", "APT", f"N{i}", i if i < 11 else 0.5, e) for i, e in enumerate(kinds)]
    atoms += [("2", "APT", f"X{k}", 0.0, kinds[i]) for k, i in enumerate(order)]
    atoms += [("3", "APT", f"Y{k}", 0.0, e) for k, e in enumerate(kinds)]  # without bonds: no match
    bonds = [(a + 1, b + 1) for a, b in chain] + [(order.index(b) + 14, order.index(a) + 14) for a, b in chain] + [(1, 1), (2, 1), (1, 14)]
    lines = [*atoms_section(atoms), "[ bonds ]", "; ai aj typ", *[f"{a} {b} 1" for a, b in bonds]]
    folder = write(spark, tmp_path, {"s": [B.pdb_line()]}, {"t": "\n".join(lines)}, [(1, "s", "t", "f", B.T0)])
    found = {r.atom_idx: tuple(r)[2:] for r in naming.charge_renamed_ligands(spark, folder).collect()}
    one = {i: ("1", 1, f"N{i}", float(i)) if i < 11 else ("1", 2, None, 0.5) for i in range(13)}
    assert found == one | {13 + k: ("2", *one[i][1:]) for k, i in enumerate(order)} | {26 + k: ("3", 0, None, None) for k in range(13)}
