"""Requests are converted with the files of their time."""

import datetime as dt

import frames

from pqrforge.plans import as_submitted


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_versions_in_force(spark):
    files = spark.createDataFrame([("a", day(2)), ("a", day(5)), ("a", day(5)), ("b", day(3))], "structure_id string, received_at timestamp")
    asked = [(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(4)), (4, "a", day(9)), (5, "b", day(3)), (6, "c", day(3))]
    requests = spark.createDataFrame(asked, "request_id long, structure_id string, submitted_at timestamp")
    found = {r.request_id: r.version for r in as_submitted.versions_in_force(requests, files, "structure_id").collect()}
    assert found == {1: day(2), 2: day(2), 3: day(2), 4: day(5), 5: day(3)}


def test_rows_equal_sql(spark):
    tables = frames.scale_dir("sf0.001")
    found = as_submitted.requests_as_submitted(spark, tables)
    ok, msg = frames.same(found, tables, as_submitted.REQUESTS_AS_SUBMITTED_SQL)
    assert ok, msg
