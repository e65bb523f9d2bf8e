"""The conversion of a small made-up structure, with every value worked out by hand."""

import builders
import pytest

from pqrforge.operators import enrich
from pqrforge.plans.corpus import Corpus


def topology() -> str:
    """Two core atoms, then ligands of 13 (residues 9 and 10), 12 (2) and 11 atoms (1).

    Each ligand atom's charge tells its residue: 0.9, 0.1, 0.2 and 0.5.
    """
    atoms = [("T0", 1, "COR", "SI1", 1.5), ("T1", 1, "COR", "O1", -0.5)]
    for resnr, size, charge in [(9, 13, 0.9), (10, 13, 0.1), (2, 12, 0.2), (1, 11, 0.5)]:
        atoms += [("TL", resnr, "APT", f"L{i}", charge) for i in range(size)]
    rows = [f"{n} {kind} {resnr} {res} {name} {n} {charge} 1.0" for n, (kind, resnr, res, name, charge) in enumerate(atoms, 1)]
    return "\n".join(["[ atoms ]", "; atomnr atomtype resnr resname atomname chargegrp charge mass element", *rows])


def structure() -> list[str]:
    """The core, then ligands of 13 (residue 3), 12 (residue 10) and 11 atoms (residue 4)."""
    atoms = [("SI1", "COR", "1"), ("O1", "COR", "1")]
    for number, size in [("3", 13), ("10", 12), ("4", 11)]:
        atoms += [(f"L{i}", "APT", number) for i in range(size)]
    return [builders.pdb_line(serial=n, name=name, res=res, resnum=number) for n, (name, res, number) in enumerate(atoms, 1)]


#: L1 is listed twice and L2 is missing.
RADII = ["COR\tT0\t0\t2.0\tX", "COR\tT1\t0\t1.5\tX", "APT\tL1\t0\t1.1\tX", "APT\tL1\t0\t1.2\tX",
         *[f"APT\tL{i}\t0\t1.0\tX" for i in range(13) if i not in (1, 2)]]


@pytest.fixture(params=[2000, 1], ids=["one part", "salted"])
def rows(spark, monkeypatch, request):
    """Converted atoms by structure; five structures share one topology."""
    monkeypatch.setattr(enrich, "STRUCTURES_PER_SALT", request.param)
    names = [f"s{i}" for i in range(5)]
    c = Corpus.of_frames(
        spark, pdb_lines=builders.pdb_frame(spark, {s: structure() for s in names}),
        itp_lines=builders.itp_frame(spark, {"t": topology()}), ff_lines=builders.ff_frame(spark, {"f": RADII}),
        manifest=builders.manifest_frame(spark, [(i, s, "t", "f", builders.T0) for i, s in enumerate(names)]))
    found = enrich.convert(c.atoms, c.top_atoms, c.force_field, c.current).orderBy("structure_id", "out_idx").collect()
    return {s: [r for r in found if r.structure_id == s] for s in names}


def test_conversion_follows_its_rules(rows):
    # Residue 10 comes before 3 as text; 11 atoms are no ligand; L1 has two radii.
    ligand = [(0, 1.0), (1, 1.1), (1, 1.2), (2, None), *[(i, 1.0) for i in range(3, 13)]]
    want = [("SI1", "1", 1.5, 2.0), ("O1", "1", -0.5, 1.5)]
    want += [(f"L{i}", "10", 0.2, radius) for i, radius in ligand if i < 12]
    want += [(f"L{i}", "3", 0.1, radius) for i, radius in ligand]  # of residues 9 and 10, the first as text
    for found in rows.values():
        assert [(r.atom_name, r.residue_number, r.charge, r.radius) for r in found] == want
        assert [r.out_idx for r in found] == list(range(1, len(want) + 1))
