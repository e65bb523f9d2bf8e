"""Updatable tables and streams after corrections, replays and stops.  All files are made up for the tests."""

import datetime as dt

import builders as B
import frames
import pytest
from pyspark.sql import functions as F

from pqrforge import schemas
from pqrforge.plans import jobs
from pqrforge.session import work_dir
from pqrforge.sources import writers
from pqrforge.streaming import atoms as stream
from pqrforge.streaming import conversion

LATER = dt.datetime(2026, 7, 1)


def names(df):
    return sorted((r.structure_id, r.atom_name) for r in df.collect())


def test_a_delivery_without_atoms_empties_its_structure(spark):
    path = f"{work_dir(spark, 'test-empty')}/atoms"
    jobs.merge_deliveries(spark, path, B.pdb_frame(spark, {"a": [B.pdb_line(name="A1")], "b": [B.pdb_line(name="B1")]}))
    jobs.merge_deliveries(spark, path, B.pdb_frame(spark, {"a": ["REMARK no atoms"]}, received_at=LATER))
    assert names(jobs.read_atoms_table(spark, path)) == [("b", "B1")]
    jobs.merge_deliveries(spark, path, B.pdb_frame(spark, {"a": [B.pdb_line(name="A1")]}))  # an old one again
    assert names(jobs.read_atoms_table(spark, path)) == [("b", "B1")]


def test_a_stop_within_an_update_changes_nothing(spark, monkeypatch):
    path = f"{work_dir(spark, 'test-stop')}/atoms"
    jobs.merge_deliveries(spark, path, B.pdb_frame(spark, {"a": [B.pdb_line(name="A1")]}))
    with monkeypatch.context() as m:  # the rows are written, their entries are not
        m.setattr(writers.F, "lit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        rows = jobs.read_atoms_table(spark, path).withColumn("atom_name", F.col("structure_id"))
        with pytest.raises(KeyboardInterrupt):
            writers.replace_groups(spark, path, rows, "structure_id")
    assert names(jobs.read_atoms_table(spark, path)) == [("a", "A1")]


def test_a_corrected_file_loses_its_stream_issues(spark, tmp_path):
    inbox, state = str(tmp_path), work_dir(spark, "test-corrected")
    B.pdb_frame(spark, {"a": [B.pdb_line() + "xyz"]}).write.parquet(f"{inbox}/pdb_lines.parquet")
    stream.stream_atoms_ingest(spark, inbox, state)
    assert [r.code for r in stream.stream_issue_rows(spark, state).collect()] == ["line_length"]
    B.pdb_frame(spark, {"a": [B.pdb_line()]}, received_at=LATER).write.mode("append").parquet(f"{inbox}/pdb_lines.parquet")
    assert len(stream.stream_atoms_ingest(spark, inbox, state).collect()) == 1
    assert stream.stream_issue_rows(spark, state).count() == 0


def test_conversion_follows_a_bad_redelivery_and_ignores_replays(spark, tmp_path):
    tables, inbox, state = frames.scale_dir("sf0.001"), str(tmp_path), work_dir(spark, "test-redelivery")
    converted = jobs.structures_to_pqr(spark, tables)
    good = sorted(r.structure_id for r in converted.select("structure_id").distinct().collect())[:2]
    for name in ("pdb_lines", "itp_lines", "ff_lines", "manifest"):
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        (df.filter(df.structure_id.isin(good)) if "structure_id" in df.columns else df).write.parquet(f"{inbox}/{name}.parquet")
    conversion.stream_pqr_conversion(spark, inbox, state)
    itp = spark.read.parquet(f"{inbox}/itp_lines.parquet")
    stream.stage_rows(itp, f"{state}/staged_itp_lines", "topology_id")  # as a batch that is replayed after a stop
    bad = B.pdb_frame(spark, {good[0]: [B.pdb_line() + "xyz"]}, received_at=dt.datetime(2026, 12, 1))
    bad.write.mode("append").parquet(f"{inbox}/pdb_lines.parquet")
    conversion._mark(bad.select(F.lit(good[1]).alias("structure_id")), state, "structure", "structure_id")
    rows = conversion.stream_pqr_conversion(spark, inbox, state)
    columns = schemas.PQR.fieldNames()
    want = converted.filter(converted.structure_id == good[1]).select(*columns)
    assert frames.normalize(rows.select(*columns).collect()) == frames.normalize(want.collect())
    folders = {r.structure_id: r.folder for r in conversion.current_pqr_folders(spark, state).collect()}
    assert set(folders) == {good[1]} and spark.read.text(folders[good[1]]).count() == want.count() + 2
