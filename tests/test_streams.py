"""Streaming jobs: split deliveries, late files and restarts."""

import datetime as dt
import os

import builders as B
import frames
from pqrforge.operators import structure_sql as S
from pqrforge.session import work_dir
from pqrforge.streaming.atoms import stream_atoms_ingest
from pqrforge.streaming.monitor import stream_issue_monitor


def _write(df, folder):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "pdb_lines.parquet"))


def test_atoms_stream_survives_restart_and_late_old_delivery(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    new = dt.datetime(2026, 5, 1)
    lines = [B.pdb_line(serial=i + 1, name=f"N{i}") for i in range(4)]
    whole = B.pdb_frame(spark, {"s": lines}, received_at=new)
    _write(whole.filter("line_no <= 2"), inbox)
    state = work_dir(spark, "test-stream")
    first = stream_atoms_ingest(spark, inbox, state_dir=state)
    assert sorted(r.atom_name for r in first.collect()) == ["N0", "N1"]
    _write(whole.filter("line_no > 2"), inbox)
    old = B.pdb_frame(spark, {"s": [B.pdb_line(name="OLD")]}, received_at=dt.datetime(2026, 1, 1))
    _write(old, inbox)
    again = stream_atoms_ingest(spark, inbox, state_dir=state)
    assert sorted(r.atom_name for r in again.collect()) == ["N0", "N1", "N2", "N3"]
    assert {r.received_at for r in again.collect()} == {new}


def test_issue_monitor_matches_sql_and_restarts(spark):
    tables = frames.scale_dir("sf0.01")
    state = work_dir(spark, "test-monitor")
    first = stream_issue_monitor(spark, tables, state_dir=state)
    ok, msg = frames.same(first, tables, S.HOURLY_DELIVERY_ISSUES_SQL)
    assert ok, msg
    again = stream_issue_monitor(spark, tables, state_dir=state)
    ok, msg = frames.same(again, tables, S.HOURLY_DELIVERY_ISSUES_SQL)
    assert ok, msg


def test_pqr_stream_resumes_after_new_requests(spark, tmp_path):
    from pqrforge.operators import enrich_sql as E
    from pqrforge.streaming.conversion import stream_pqr_conversion

    tables = frames.scale_dir("sf0.001")
    inbox = str(tmp_path / "inbox")
    for name in ("pdb_lines", "itp_lines", "ff_lines"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{inbox}/{name}.parquet")
    requests = spark.read.parquet(f"{tables}/manifest.parquet")
    first_ids = [r.structure_id for r in requests.select("structure_id").distinct().orderBy("structure_id")
                 .collect()][:2]
    requests.filter(requests.structure_id.isin(first_ids)).write.parquet(f"{inbox}/manifest.parquet")
    state = work_dir(spark, "test-pqr-stream")
    partial = stream_pqr_conversion(spark, inbox, state_dir=state)
    assert {r.structure_id for r in partial.select("structure_id").distinct().collect()} <= set(first_ids)
    requests.filter(~requests.structure_id.isin(first_ids)).write.mode("append") \
        .parquet(f"{inbox}/manifest.parquet")
    final = stream_pqr_conversion(spark, inbox, state_dir=state)
    ok, msg = frames.same(final, tables, E.PQR_ROWS_SQL)
    assert ok, msg
