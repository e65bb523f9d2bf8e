"""Pairs of near atoms and the bonds they imply."""

import math
import random

import builders as B
import frames
import numpy as np
import pytest
from pyspark.sql import functions as F

from pqrforge.operators import space
from pqrforge.operators.bonding import bonds_by_distance
from pqrforge.operators.bonding_sql import BOND_DIFFERENCES_SQL
from pqrforge.operators.solver_inputs import solver_grids
from pqrforge.operators.solver_inputs_sql import SOLVER_GRIDS_SQL
from pqrforge.operators.space import AXES, in_blocks, near_pairs
from pqrforge.operators.surface import exposed_surface
from pqrforge.plans import geometry
from pqrforge.session import work_dir
from pqrforge.sources.text_files import read_text_files


def test_near_pairs_equal_all_pairs(spark):
    rng = random.Random(5)
    points = [(f"g{k % 2}", k, *[rng.choice([rng.uniform(-6, 6), float(rng.randint(-6, 6))]) for _ in "xyz"], f"n{k}") for k in range(300)]
    points += [("g0", 300, 1.0, None, 1.0, "x"), ("g0", 301, float("nan"), 1.0, 1.0, "x"), ("g1", 302, *points[1][2:5], "twin")]
    frame = spark.createDataFrame(points, "s string, k long, x double, y double, z double, name string")
    found = {(r.s, r.k_1, r.k_2): (r.name_1, r.name_2, r.distance) for r in near_pairs(frame, "s", "k", 2.0, ("name",)).collect()}
    usable = [p for p in points if None not in p and not any(isinstance(v, float) and math.isnan(v) for v in p)]
    want = {(a[0], a[1], b[1]): (a[5], b[5], d) for a in usable for b in usable
            if a[0] == b[0] and a[1] < b[1] and (d := math.dist(a[2:5], b[2:5])) <= 2.0}
    assert found.keys() == want.keys() and len(want) > 100
    assert all(found[k][:2] == want[k][:2] and abs(found[k][2] - want[k][2]) < 1e-9 for k in want)


@pytest.fixture
def small_corpus(spark, tmp_path):
    """Silicon and two oxygens: SI1-O1 is listed and near, SI1-O2 only listed, O1-O3 only near."""
    atoms = [("SI1", "Si", 0.0), ("O1", "O", 1.6), ("O2", "O", 9.0), ("O3", "O", 3.0)]
    lines = [B.pdb_line(serial=k, name=name, element=element, x=x, y=0.0, z=0.0) for k, (name, element, x) in enumerate(atoms, start=1)]
    topology = ["[ atoms ]", "; atomnr atomtype resnr resname atomname chargegrp charge mass element",
                *[f"{k} T0 1 COR {name} {k} 0.0 1.0" for k, (name, *_) in enumerate(atoms, start=1)], "[ bonds ]", "1 2 1", "3 1 1", "1 3 1", "2 2 1"]
    tables = {"pdb_lines": B.pdb_frame(spark, {"s": lines}), "itp_lines": B.itp_frame(spark, {"t": "\n".join(topology)}),
              "ff_lines": B.ff_frame(spark, {"f": ["COR\tT0\t0\t2.0\tX"] * 2}), "manifest": B.manifest_frame(spark, [(1, "s", "t", "f", B.T0)])}
    for name, frame in tables.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_missing_and_extra_bonds(spark, small_corpus):
    found = geometry.check_bonds_by_distance(spark, small_corpus)
    rows = found.withColumn("distance", F.round("distance", 3)).collect()
    assert {tuple(r) for r in rows} == {("s", 0, 2, "missing", 9.0), ("s", 1, 3, "extra", 1.4)} and len(rows) == 2


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_bond_check_matches_sql(spark, scale):
    tables = frames.scale_dir(scale)
    ok, msg = frames.same(geometry.check_bonds_by_distance(spark, tables), tables, BOND_DIFFERENCES_SQL)
    assert ok, msg


def areas(spark, spheres):
    """(whole, exposed) area by number, for spheres (structure, x, radius) with a probe of 1."""
    rows = [(s, k, float(x) if x is not None else None, 0.0, 0.0, r) for k, (s, x, r) in enumerate(spheres)]
    frame = spark.createDataFrame(rows, "structure_id string, out_idx long, x double, y double, z double, radius double")
    return {r.out_idx: (r.sphere_area, r.exposed_area) for r in exposed_surface(frame, probe=1.0).collect()}


def test_exposed_surface_of_known_shapes(spark):
    def whole(r):
        return 4 * math.pi * (r + 1) ** 2

    found = areas(spark, [("alone", 0, 2.0), ("two", 0, 2.0), ("two", 3, 1.0), ("apart", 0, 1.0), ("apart", 4, 1.0),
                          ("inside", 0, 3.0), ("inside", 1, 0.5), ("same", 5, 1.0), ("same", 5, 1.0), ("odd", None, 1.0), ("odd", 0, None), ("odd", 0, -1.0), ("odd", 0, 0.0)])
    # Of two spheres 3 apart with radii 3 and 2, each hides a cap of the other; the caps' heights follow from the plane where they meet.
    plane = (3**2 - 2**2 + 3**2) / (2 * 3)
    want = {0: whole(2), 1: whole(2) - 2 * math.pi * 3 * (3 - plane), 2: whole(1) - 2 * math.pi * 2 * (2 - (3 - plane)), 3: whole(1), 4: whole(1),
            5: whole(3), 6: 0, 7: whole(1), 8: 0, 12: whole(0)}
    for k, area in want.items():
        assert abs(found[k][1] - area) <= 0.01 * found[k][0], k
    assert all(found[k] == (None, None) for k in (9, 10, 11)) and found[6][1] == 0 and found[0] == (whole(2), whole(2))


def test_turning_a_cluster_changes_little(spark):
    rng = random.Random(4)
    atoms = [([rng.uniform(0, 9) for _ in "xyz"], rng.uniform(1, 2)) for _ in range(60)]
    c, s = math.cos(0.7), math.sin(0.7)
    rows = [("a", k, *p, r) for k, (p, r) in enumerate(atoms)]
    rows += [("b", k, c * p[0] - s * p[1] + 40, s * p[0] + c * p[1] - 7, p[2], r) for k, (p, r) in enumerate(atoms)]
    frame = spark.createDataFrame(rows, "structure_id string, out_idx long, x double, y double, z double, radius double")
    found = {(r.structure_id, r.out_idx): r for r in exposed_surface(frame).collect()}
    assert all(abs(found["a", k].exposed_area - found["b", k].exposed_area) < 0.02 * found["a", k].sphere_area for k in range(60))


def test_solver_grids_by_hand(spark):
    rows = [("a", 1.0, 0.0, 0.0, 2.0), ("a", 11.0, 0.0, 0.0, None), ("b", 0.0, 0.0, 0.0, None), ("c", 0.0, 0.0, 0.0, 8.0), ("c", 4.0, 0.0, 0.0, 8.0)]
    found = {r.structure_id: r for r in solver_grids(spark.createDataFrame(rows, "structure_id string, x double, y double, z double, radius double")).collect()}
    a, b, c = (found[s] for s in "abc")
    assert (a.centre_x, a.coarse_x, a.fine_x, a.n_x) == (5.0, pytest.approx(20.4), pytest.approx(20.4), 65)
    assert (b.coarse_x, b.fine_x, b.n_x, b.memory_mb) == (pytest.approx(0.17), pytest.approx(0.17), 33, pytest.approx(33**3 * 200 / 2**20))
    assert (c.fine_x, c.fine_y, c.n_x) == (pytest.approx(34.0), pytest.approx(27.2), 97)


def test_solver_inputs_name_their_pqr_files(spark):
    tables, out = frames.scale_dir("sf0.001"), work_dir(spark, "test-solver")
    ok, msg = frames.same(geometry.write_solver_inputs(spark, tables, out_dir=out), tables, SOLVER_GRIDS_SQL)
    assert ok, msg
    lines = read_text_files(spark, f"{out}/solver_inputs", key_column="structure_id").collect()
    named = {r.source_id: r.line.split(None, 2)[2] for r in lines if r.line.startswith("    mol pqr")}
    assert len(named) == spark.read.parquet(f"{out}/solver_grids").count() > 0
    for structure, path in named.items():
        with open(path) as pqr:
            assert f"structure_id={structure}/" in path and pqr.readline().startswith("ATOM")
    first = [r.line for r in sorted(lines) if r.source_id == min(named)]
    assert first[0] == "read" and first[-1] == "quit" and first[5].startswith("    dime ")


def test_most_points_are_sent_to_one_block(spark):
    """A point goes only to the blocks that it is within reach of, not to all cells around it."""
    rng = random.Random(8)
    frame = spark.createDataFrame([tuple(rng.uniform(-40, 40) for _ in AXES) for _ in range(2000)], "x double, y double, z double")
    sent = in_blocks(frame, 2.0).groupBy("_own").count().collect()
    assert {r._own: r["count"] for r in sent}[True] == 2000 and sum(r["count"] for r in sent) < 2.2 * 2000


def test_partners_found_some_at_a_time(monkeypatch):
    monkeypatch.setattr(space, "AT_ONCE", 50)
    at, own = np.random.default_rng(3).uniform(0, 9, (200, 3)), np.arange(0, 200, 3)
    parts = list(space.partners(at, own, 1.5))
    found = [(int(a), int(b)) for i, j in parts for a, b in zip(i, j, strict=True) if math.dist(at[a], at[b]) <= 1.5]
    assert len(parts) > 5 and sorted(found) == [(a, b) for a in own for b in range(200) if a != b and math.dist(at[a], at[b]) <= 1.5]


def test_near_atoms_bring_their_unrounded_distance(spark):
    atoms = spark.createDataFrame([("s", k, "O", x, 0.0, 0.0) for k, x in enumerate((0.0, 1.23456, 9.0))],
                                  "structure_id string, atom_idx long, atom_symbol string, x double, y double, z double")
    assert [tuple(r) for r in bonds_by_distance(atoms).collect()] == [("s", 0, 1, 1.23456)]
