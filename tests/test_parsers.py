"""Parsing rules of the three file kinds, on small hand-built files."""

import builders as B
from pqrforge.operators import forcefield, structure, topology


def atoms_of(spark, files):
    return {(r.structure_id, r.atom_idx): r for r in
            structure.ingest_atoms(B.pdb_frame(spark, files)).collect()}


def test_standard_atom_line_fields(spark):
    line = B.pdb_line()
    assert len(line) == 78
    got = atoms_of(spark, {"s": [line]})[("s", 0)]
    assert (got.records, got.atom_id, got.atom_name, got.residue_name, got.residue_number) == \
        ("ATOM", 1, "SI1", "COR", "1")
    assert (got.x, got.y, got.z, got.occupancy, got.temperature, got.atom_symbol) == \
        (1.5, -2.25, 3.125, 1.0, 0.0, "Si")


def test_non_numeric_coordinate_is_null_and_reported(spark):
    line = B.pdb_line()
    # Made up for the test: a coordinate field corrupted on purpose.
    bad = line[:30] + "  -x.618" + line[38:]
    files = {"s": [line, bad]}
    got = atoms_of(spark, files)
    assert got[("s", 1)].x is None and got[("s", 1)].y == -2.25
    issues = structure.check_pdb_lines(B.pdb_frame(spark, files)).collect()
    assert [(i.line_no, i.code) for i in issues] == [(2, "bad_number")]


def test_line_lengths(spark):
    ok78 = B.pdb_line()
    ok80 = ok78 + "1+"
    short = ok78[:77]
    crlf = ok78 + "\r"
    files = {"s": [ok78, ok80, short, crlf]}
    issues = structure.check_pdb_lines(B.pdb_frame(spark, files)).collect()
    assert sorted((i.line_no, i.code) for i in issues) == [(3, "line_length"), (4, "line_length")]


def test_hetatm_has_no_occupancy_and_no_length_check(spark):
    het = B.pdb_line(records="HETATM", name="OW", res="SOL", element="O")[:70]
    got = atoms_of(spark, {"s": [het]})[("s", 0)]
    assert got.records == "HETATM" and got.occupancy is None and got.temperature is None
    assert structure.check_pdb_lines(B.pdb_frame(spark, {"s": [het]})).count() == 0


def test_non_atom_records_do_not_advance_atom_idx(spark):
    files = {"s": ["REMARK made up", "MODEL 1", B.pdb_line(serial=1), "TER",
                   B.pdb_line(serial=2, name="O1"), "ENDMDL", "END"]}
    got = atoms_of(spark, files)
    assert sorted(k[1] for k in got) == [0, 1]
    assert got[("s", 1)].atom_name == "O1"


def test_latest_delivery_and_repeated_rows(spark):
    import datetime as dt
    old = B.pdb_frame(spark, {"s": [B.pdb_line(name="OLD")]})
    new = B.pdb_frame(spark, {"s": [B.pdb_line(name="NEW"), B.pdb_line(serial=2, name="N2")]},
                      received_at=dt.datetime(2026, 2, 1))
    lines = old.unionByName(new).unionByName(new)
    got = structure.ingest_atoms(lines).collect()
    assert sorted(r.atom_name for r in got) == ["N2", "NEW"]


def test_residue_numbers_rank_as_integers(spark):
    lines = [B.pdb_line(serial=i + 1, resnum=n, res="APT") for i, n in enumerate(["30", "7", "30", "100"])]
    lines.append(B.pdb_line(serial=5, resnum="12A", res="APT"))
    atoms = structure.ingest_atoms(B.pdb_frame(spark, {"s": lines}))
    got = {r.atom_idx: r.mol for r in structure.renumber_residues(atoms).collect()}
    assert got == {0: 2, 1: 1, 2: 2, 3: 3, 4: None}


def test_insertion_codes_are_separate_residues(spark):
    lines = [B.pdb_line(serial=i + 1, res="APT", resnum="12") for i in range(12)]
    lines += [B.pdb_line(serial=13 + i, res="APT", resnum="12A") for i in range(13)]
    atoms = structure.ingest_atoms(B.pdb_frame(spark, {"s": lines}))
    got = {r.residue_number: (r.n_atoms, r.state) for r in structure.classify_residues(atoms).collect()}
    assert got == {"12": (12, "unprotonated"), "12A": (13, "protonated")}


def test_topology_sample(spark):
    lines = topology.tag_sections(topology.latest_version(B.itp_frame(spark, {"t": B.TOPOLOGY_SAMPLE})))
    atoms = topology.topology_atoms(lines).orderBy("atom_idx").collect()
    assert [a.atomname for a in atoms] == ["SI1", "O1", "SI2", "O2"]
    assert atoms[0].element == "Si" and atoms[0].charge == 1.1 and atoms[0].resnr == "1"
    assert topology.topology_atomtypes(lines).count() == 1
    mol = topology.topology_molecules(lines).collect()
    assert [(m.name, m.nrexcl) for m in mol] == [("DEMO", 3)]
    top = topology.topology_atoms(lines)
    bonds = topology.label_bonds(topology.topology_bonds(lines), top).collect()
    angles = topology.label_angles(topology.topology_angles(lines), top).collect()
    dihedrals = topology.label_dihedrals(topology.topology_dihedrals(lines), top).collect()
    assert [b.name for b in bonds] == ["SI1-O1"]
    assert [a.name for a in angles] == ["SI1-O1-SI2"]
    assert [d.name for d in dihedrals] == ["SI1-O1-SI2-O2"]
    assert topology.check_topology_headers(lines).count() == 0


def test_topology_oddities(spark):
    # Made up for the test: a topology with a misspelt header, a stray comment, an include
    # directive, a bond to a missing atom and an impropers block.
    text = "\n".join([
        "[atoms]",
        "; atomnr atomtype resnr resname atomname chargegrp charge mass element",
        "; hello",
        "#include \"made_up.itp\"",
        "1 T0 1 COR SI1 1 0.00015 28.08 ; Si.",
        "[ bonds ]",
        "1\t9\t1",
        "[ dihedrals ]",
        "; impropers",
        "1 1 1 1 4",
        "[ dihedrals ]",
        "1 1 1 1 9",
    ])
    lines = topology.tag_sections(B.itp_frame(spark, {"t": text}))
    atoms = topology.topology_atoms(lines).collect()
    assert len(atoms) == 1 and atoms[0].charge == 0.00015
    issues = sorted((i.line_no, i.code) for i in topology.check_topology_headers(lines).collect())
    assert issues == [(3, "bad_header"), (4, "directive")]
    bonds = topology.label_bonds(topology.topology_bonds(lines), topology.topology_atoms(lines)).collect()
    assert [(b.ai, b.aj, b.name) for b in bonds] == [(1, 9, None)]
    dihedrals = topology.topology_dihedrals(lines).collect()
    assert [d.typ for d in dihedrals] == [9]


def test_force_field_stops_at_first_blank_line(spark):
    table = ["# resname atom charge radius type", "COR\tT0\t0.0\t2.1\tX",
             "APT\tA0\t0.0\t1.85\tX  \r", "", "APT\tA1\t0.0\t1.2\tX"]
    ff = B.ff_frame(spark, {"f": table})
    got = forcefield.force_field_table(ff).orderBy("line_no").collect()
    assert [(r.resname, r.atom_name, r.radius) for r in got] == [("COR", "T0", 2.1), ("APT", "A0", 1.85)]
    assert forcefield.force_field_table(ff, stop_at_blank=False).count() == 3


def test_force_field_short_and_odd_lines(spark):
    # Made up for the test: truncated, non-numeric and over-long entries.
    table = ["x", "APT\tA0", "APT\tA1\t0.0\tbig\tX\textra", "#"]
    got = forcefield.force_field_table(B.ff_frame(spark, {"f": table})).orderBy("line_no").collect()
    assert [(r.atom_name, r.charge, r.radius, r.atom_type) for r in got] == \
        [("A0", None, None, None), ("A1", 0.0, None, "X")]
