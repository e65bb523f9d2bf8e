"""Jobs that read PQR files back, rename atoms or compare states.  All content is made up for the tests."""

import builders as B

from pqrforge.operators import export
from pqrforge.operators.aliases import rename_atoms
from pqrforge.operators.quality import input_issue_report
from pqrforge.sources.text_files import read_text_files


def test_written_lines_parse_back(spark):
    from pqrforge import schemas
    rows = [("007", 1, "ATOM", 7, "SI1", "COR", "A", "1", -90.0, -1081.415, -88.895, -0.01, 1.6),
            ("007", 2, "ATOM", None, "nan", "APT", "B", "12A", 1.0, 2.0, 3.0, None, None),
            ("a b+%:c", 1, "ATOM", 99999, "O", "APT", "B", "2", None, 12345.678, 0.0, 10.5, 2.0)]
    lines = export.pqr_text(spark.createDataFrame(rows, schemas.PQR))
    assert sorted(tuple(r) for r in export.parse_pqr(lines).collect()) == sorted(rows)


def test_files_are_read_by_line_with_their_ids_as_text(spark, tmp_path):
    rows = [(k, i, f"{k} line {i}") for k in ("007", "7", "a b+%:c") for i in range(1, 40)]
    path = export.write_text_files(spark.createDataFrame(rows, "structure_id string, line_no long, line string"), f"file:{tmp_path}/out")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")  # several blocks a file
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        assert sorted(tuple(r) for r in read_text_files(spark, path, "structure_id").collect()) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_the_last_fitting_rule_names_residues_and_atoms(spark):
    atoms = spark.createDataFrame([("APX", "H1"), ("apt", "H2"), ("SOL", "O"), (None, "O"), ("XAPX", "H1")], "residue_name string, atom_name string")
    rules = spark.createDataFrame([
        (1, "A(P[TX])", "B$group", [("H1", "H9"), ("H1", "H8")]), (2, "(?!SOL$).*", None, [("H2", "H3"), (None, "x")]),
        (3, "apt", "APT", None), (4, "AP", "NO", [("H1", "NO")])],
        "rule_no long, residue_pattern string, new_residue_name string, atom_renames array<struct<atom_name:string,new_atom_name:string>>")
    found = [tuple(r) for r in rename_atoms(atoms, rules).collect()]
    assert sorted(found, key=str) == sorted([("BPX", "H8"), ("APT", "H3"), ("SOL", "O"), (None, "O"), ("XAPX", "H1")], key=str)


def test_changed_files(spark):
    schema = "structure_id string, line_no long, line string"
    before = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x"), ("c", 2, "y")], schema)
    after = spark.createDataFrame([("a", 1, "x"), ("c", 1, "z"), ("d", 1, "x")], schema)
    found = {r.structure_id: (r.status, r.n_before, r.n_after, r.n_changed) for r in export.changed_files(before, after).collect()}
    assert found == {"a": ("same", 1, 1, 0), "b": ("gone", 1, 0, 1), "c": ("changed", 2, 1, 2), "d": ("new", 0, 1, 1)}


def test_each_missing_core_atom_is_an_issue(spark):
    none = spark.createDataFrame([], "source_id string, line_no long, code string, detail string")
    missing = spark.createDataFrame([("s", i, None, "core_mismatch", "structure - / topology O1") for i in range(3)],
                                    "source_id string, atom_idx long, line_no long, code string, detail string")
    request = none.selectExpr("'manifest' source_kind", "*")
    assert input_issue_report(none, none, missing.unionByName(missing), request).count() == 3


def test_blank_record_names_keep_their_numbers(spark):
    from pyspark.sql import functions as F

    from pqrforge.operators.structure import atom_fields
    line = "      " + B.pdb_line()[6:]
    row = spark.createDataFrame([(line,)], "line string").select(atom_fields(F.col("line"))["occupancy"].alias("o")).first()
    assert row.o == 1.0
