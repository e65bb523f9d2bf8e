"""A folder of files named after their keys, kept up to date."""

import os

from pqrforge.session import work_dir
from pqrforge.sources.folders import folder_files, sync_folder


def sync(spark, folder, files):
    rows = [(name, k, line) for name, text in files.items() for k, line in enumerate(text, start=1)]
    lines = spark.createDataFrame(rows, "structure_id string, line_no long, line string").repartition(3)
    return {r.file_name: r.action for r in sync_folder(lines, folder).collect()}


def held(folder):
    out = {}
    for name in os.listdir(folder):
        if not name.endswith(".crc"):
            with open(f"{folder}/{name}", encoding="utf-8") as file:
                out[name] = file.read()
    return out


def test_files_are_written_kept_and_replaced(spark):
    folder = work_dir(spark, "test-folder")
    path = folder.removeprefix("file:")
    first = {"a": ["1", "é2"], "b/ü.x": ["x"], "_c": ["1"]}
    assert sync(spark, folder, first) == {"a.pqr": "written", "b%2F%C3%BC%2Ex.pqr": "written", "_c.pqr": "written"}
    untouched = os.stat(f"{path}/_c.pqr").st_mtime_ns
    assert sync(spark, folder, {"a": ["1"], "_c": ["1"]}) == {"a.pqr": "replaced", "_c.pqr": "same", "b%2F%C3%BC%2Ex.pqr": "retired"}
    sync(spark, folder, {"a": ["2"], "_c": ["1"]})
    assert held(path) == {"a.pqr": "2\n", "a.pqr_1": "1\né2\n", "a.pqr_2": "1\n", "b%2F%C3%BC%2Ex.pqr_1": "x\n", "_c.pqr": "1\n"}
    assert os.stat(f"{path}/_c.pqr").st_mtime_ns == untouched
    found = {r.file_name: (r.structure_id, r.is_current, r.n_lines, r.n_bytes) for r in folder_files(spark, folder).collect()}
    assert found["a.pqr_1"] == ("a", False, 2, 6) and found["b%2F%C3%BC%2Ex.pqr_1"] == ("b/ü.x", False, 1, 2) and found["_c.pqr"][1]
    assert len(found) == 5


def test_many_lines_pass_in_order(spark):
    folder = work_dir(spark, "test-folder")
    sync(spark, folder, {"long": [str(k) for k in range(25000)], "short": ["end"]})
    assert held(folder.removeprefix("file:"))["long.pqr"].split() == [str(k) for k in range(25000)]
