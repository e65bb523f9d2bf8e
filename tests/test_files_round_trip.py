"""PQR files written by the export read back, line for line, as text files."""

import os

import frames
from pqrforge import schemas
from pqrforge.operators import export
from pqrforge.plans import jobs
from pqrforge.session import work_dir
from pqrforge.sources.text_files import read_text_files


def test_exported_files_read_back(spark):
    tables = frames.scale_dir("sf0.001")
    out = work_dir(spark, "test-export")
    lines = jobs.export_pqr_files(spark, tables, out_dir=out)
    want = sorted((r.structure_id, r.line_no, r.line) for r in lines.collect())
    back = read_text_files(spark, f"{out}/pqr_files", key_column="structure_id")
    got = sorted((r.source_id, r.line_no, r.line) for r in back.collect())
    assert got == want
    local = out[len("file:"):] if out.startswith("file:") else out
    folders = [d for d in os.listdir(os.path.join(local, "pqr_files")) if d.startswith("structure_id=")]
    for d in folders:
        files = [f for f in os.listdir(os.path.join(local, "pqr_files", d)) if f.endswith(".txt")]
        assert len(files) == 1, d
    assert len(folders) == len({w[0] for w in want})
    last = {}
    for sid, no, line in want:
        last[sid] = max(last.get(sid, (0, "")), (no, line))
    assert {v[1] for v in last.values()} == {export.TRAILER[-1]}


def test_shifted_layout(spark):
    from pyspark.sql import functions as F
    from pqrforge.operators.structure import atom_fields
    line = "ATOM      1 SI1  COR A   1       1.5001002.250   3.125  1.00  0.00          Si"
    df = spark.createDataFrame([(line,)], "line STRING")
    f = atom_fields(F.col("line"), "shifted")
    r = df.select(f["x"].alias("x"), f["y"].alias("y")).first()
    assert (r.x, r.y) == (1.5001, 2.25)


def test_missing_texts_come_back_as_null(spark):
    row = ("s", 1, "ATOM", 7, None, "COR", "A", None, 1.0, 2.0, 3.0, None, 1.5)
    pqr = spark.createDataFrame([row, ("s", 2, "ATOM", None, "nan", "APT", "B", "12A", -1.0, 0.5, 0.0, 0.25, None)], schemas.PQR)
    lines = export.pqr_text(pqr)
    assert lines.orderBy("line_no").first().line == "ATOM      7      COR A          1.000   2.000   3.000     nan 1.5000"
    assert sorted(export.parse_pqr(lines).collect()) == sorted(pqr.collect())
