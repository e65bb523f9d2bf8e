"""Frames of trajectories are split and converted each on its own."""

import os

import builders as B
import pytest
from pyspark.sql import functions as F

from pqrforge.operators import scans
from pqrforge.plans.trajectories import convert_trajectories, frame_parts, split_frames
from pqrforge.session import work_dir

ATOMS = [B.pdb_line(serial=1, name="SI1"), B.pdb_line(serial=2, name="O1")]
TOPOLOGY = "\n".join(["[ atoms ]", "; atomnr atomtype resnr resname atomname chargegrp charge mass element",
                      "1 T0 1 COR SI1 1 1.5 28.0", "2 T1 1 COR O1 2 -0.5 16.0"])


def lines(spark, files):
    rows = [(name, k, line) for name, text in files.items() for k, line in enumerate(text, start=1)]
    return spark.createDataFrame(rows + rows[:2], "trajectory_id string, line_no long, line string")


def framed(*frames, first=1):
    return [line for k, atoms in enumerate(frames, start=first) for line in (f"MODEL     {k:4}", *atoms, "ENDMDL")]


@pytest.mark.parametrize("chunk", [1 << 18, 3])
def test_frames_across_chunks(spark, monkeypatch, chunk):
    monkeypatch.setattr(scans, "CHUNK_ROWS", chunk)
    stray = B.pdb_line(name="XX")
    files = {"a": ["REMARK", stray, *framed(ATOMS, ATOMS[:1]), stray, *framed(ATOMS), "END"], "b": [*ATOMS, "END"], "c": framed(ATOMS, first=7),
             "d": ["MODEL", *ATOMS], "e": ["REMARK no atoms"]}
    found = sorted((r.trajectory_id, r.model, r.frame, r.line == ATOMS[0]) for r in split_frames(lines(spark, files)).collect())
    assert found == [("a", 1, 1, False), ("a", 1, 1, True), ("a", 2, 2, True), ("a", 3, 1, False), ("a", 3, 1, True), ("b", 1, 1, False),
                     ("b", 1, 1, True), ("c", 1, 7, False), ("c", 1, 7, True), ("d", 1, 1, False), ("d", 1, 1, True)]


def test_records_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(scans, "CHUNK_ROWS", 3)
    records = split_frames(lines(spark, {"a": framed(ATOMS * 4, ATOMS), "b": ATOMS * 3})).withColumn("structure_id", F.concat_ws(":", "trajectory_id", "model"))
    parts = frame_parts(records).drop("trajectory_id", "model", "frame")
    found = records.withColumn("_part", scans.chunk_of("line_no")).join(parts, ["structure_id", "_part"]) \
        .selectExpr("structure_id", "line_no", "_before + rank - _first AS atom_idx")
    assert sorted(tuple(r) for r in found.collect()) == [("a:1", k + 2, k) for k in range(8)] + [("a:2", k + 12, k) for k in range(2)] \
        + [("b:1", k + 1, k) for k in range(6)]


def test_a_broken_frame_costs_only_itself(spark):
    moved = [B.pdb_line(serial=1, name="SI1", x=9.0), ATOMS[1]]
    broken = [ATOMS[0], B.pdb_line(serial=2, name="O1")[:70]]
    out = work_dir(spark, "test-trajectories")
    found = convert_trajectories(
        spark, lines(spark, {"run 1": framed(ATOMS, broken, moved)}), spark.createDataFrame([("run 1", "t", "f")], "trajectory_id string, topology_id string, ff_id string"),
        B.itp_frame(spark, {"t": TOPOLOGY}), B.ff_frame(spark, {"f": ["COR\tT0\t0\t2.0\tX", "COR\tT1\t0\t1.5\tX"]}), out_dir=out)
    rows = sorted((r.trajectory_id, r.frame, r.out_idx, r.atom_name, r.x, r.charge, r.radius) for r in found.collect())
    assert rows == [("run 1", f, k, name, x, charge, radius) for f, first in ((1, 1.5), (3, 9.0))
                    for k, name, x, charge, radius in ((1, "SI1", first, 1.5, 2.0), (2, "O1", 1.5, -0.5, 1.5))]
    folders = [f for f in os.listdir(out.removeprefix("file:") + "/pqr_files") if f.startswith("structure_id=")]
    assert len(folders) == 2
