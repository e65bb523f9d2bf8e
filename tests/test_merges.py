"""Merges into updatable tables: order of arrival and repeats do not matter."""

import datetime as dt

import builders as B
from pqrforge.plans import jobs
from pqrforge.session import work_dir
from pqrforge.sources.writers import read_groups


def _deliveries(spark):
    first = B.pdb_frame(spark, {"a": [B.pdb_line(name="A1")], "b": [B.pdb_line(name="B1")]})
    second = B.pdb_frame(spark, {"a": [B.pdb_line(name="A2"), B.pdb_line(serial=2, name="A3")]},
                         received_at=dt.datetime(2026, 3, 1))
    return first, second


def _table(spark, path):
    return sorted((r.structure_id, r.atom_idx, r.atom_name) for r in jobs.read_atoms_table(spark, path).collect())


def test_upsert_keeps_newest_delivery_in_any_order(spark):
    first, second = _deliveries(spark)
    in_order = f"{work_dir(spark, 'test-upsert')}/atoms"
    jobs.merge_deliveries(spark, in_order, first)
    jobs.merge_deliveries(spark, in_order, second)
    reversed_ = f"{work_dir(spark, 'test-upsert')}/atoms"
    jobs.merge_deliveries(spark, reversed_, second)
    jobs.merge_deliveries(spark, reversed_, first)
    jobs.merge_deliveries(spark, reversed_, second)
    want = [("a", 0, "A2"), ("a", 1, "A3"), ("b", 0, "B1")]
    assert _table(spark, in_order) == want
    assert _table(spark, reversed_) == want


def test_request_tables_merge_in_batches(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "s1", "t1", "f1", t), (2, "s1", "t2", "f1", t + dt.timedelta(days=1)),
            (3, "s2", None, "f1", t), (3, "s2", None, "f1", t), (4, "s1", "t3", None, t)]
    whole = B.manifest_frame(spark, rows)
    part1, part2 = B.manifest_frame(spark, rows[:2]), B.manifest_frame(spark, rows[2:])
    cur = f"{work_dir(spark, 'test-req')}/current"
    jobs.merge_requests(spark, cur, part2)
    jobs.merge_requests(spark, cur, part1)
    jobs.merge_requests(spark, cur, part1)
    got = sorted((r.structure_id, r.request_id, r.n_requests) for r in jobs.read_current_requests(spark, cur).collect())
    assert got == [("s1", 2, 3), ("s2", 3, 1)]

    hist_batches = f"{work_dir(spark, 'test-hist')}/history"
    jobs.merge_history(spark, hist_batches, part1)
    jobs.merge_history(spark, hist_batches, part2)
    hist_whole = f"{work_dir(spark, 'test-hist')}/history"
    jobs.merge_history(spark, hist_whole, whole)
    cols = ["request_id", "structure_id", "valid_from", "valid_to", "is_current"]
    a = sorted(tuple(r) for r in read_groups(spark, hist_batches, "structure_id", jobs.REQUEST_HISTORY).select(*cols).collect())
    b = sorted(tuple(r) for r in read_groups(spark, hist_whole, "structure_id", jobs.REQUEST_HISTORY).select(*cols).collect())
    assert a == b
    current = {r[0]: r[4] for r in a}
    assert current == {1: False, 4: False, 2: True, 3: True}
