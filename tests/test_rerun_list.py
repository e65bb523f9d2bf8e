"""Only structures whose inputs changed are converted for the past time.  All content is made up for the tests."""

from datetime import datetime

import builders as B

from pqrforge.plans import jobs

OLD, NEW = datetime(2026, 1, 1), datetime(2026, 6, 1)
TOPOLOGY = "\n".join(["[ atoms ]", "; atomnr atomtype resnr resname atomname chargegrp charge mass element", "1 T0 1 COR SI1 1 1.5 28.0"])


def test_unchanged_structures_are_converted_once(spark, tmp_path, monkeypatch):
    first, moved = [B.pdb_line()], [B.pdb_line(x=9.0)]
    tables = {
        "pdb_lines": B.pdb_frame(spark, {s: first for s in ("kept", "moved", "again", "asked")}, OLD).unionByName(
            B.pdb_frame(spark, {"moved": moved, "again": first, "late": first}, NEW)),
        "itp_lines": B.itp_frame(spark, {"t": TOPOLOGY}, OLD),
        "ff_lines": B.ff_frame(spark, {"f": ["COR\tT0\t0\t2.0\tX"], "g": ["COR\tT0\t0\t3.0\tX"]}),
        "manifest": B.manifest_frame(spark, [(i, s, "t", "f", OLD) for i, s in enumerate(("kept", "moved", "again", "asked", "late"))]
                                     + [(9, "asked", "t", "g", NEW)])}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda spark, name: f"{tmp_path}/{name}")
    found = {r.structure_id: (r.status, r.n_before, r.n_after, r.n_changed) for r in jobs.solver_rerun_list(spark, str(tmp_path)).collect()}
    assert found == {"kept": ("same", 3, 3, 0), "again": ("same", 3, 3, 0), "moved": ("changed", 3, 3, 1), "asked": ("changed", 3, 3, 1), "late": ("new", 0, 3, 3)}
    again = spark.read.parquet(f"{tmp_path}/rerun/then/pqr").select("structure_id").distinct().collect()
    assert {r.structure_id for r in again} == {"moved", "again", "asked"}
