"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

import pytest

import frames
from pqrforge import schemas
from pqrforge.operators import export, structure
from pqrforge.plans import jobs
from pqrforge.sources.tables import read_table
from pqrforge.sources.text_files import read_text_files

JOBS = ["ingest_structure_files", "topology_atoms", "core_charges", "ligand_charges", "check_pdb_lines",
        "label_dihedrals", "order_atoms", "check_core_alignment", "structure_composition"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, frames.scale_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_scan_prunes_columns(spark):
    df = jobs.remove_literal(spark, frames.scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,run_label:string>" in plan


@pytest.mark.parametrize("name", JOBS + ["tag_sections", "renumber_residues", "delivery_audit"])
def test_no_unpartitioned_window(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, frames.scale_dir("sf0.001")))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    for line in windows:
        assert "], [], [" not in line, f"{name} has a window without partition keys: {line[:200]}"


def test_failing_on_issues_stops_the_run(spark):
    with pytest.raises(ValueError, match="input issues"):
        jobs.structures_to_pqr(spark, frames.scale_dir("odd"), on_error="fail")


def test_the_text_of_atom_lines_passes_one_window(spark):
    plan = plan_of(structure.current_atom_lines(read_table(spark, frames.scale_dir("sf0.001"), "pdb_lines")))
    assert len([line for line in plan.split("\n") if "Window [" in line and "line_no" in line]) == 1


def test_each_field_of_an_atom_line_is_cut_once(spark):
    lines = spark.range(1).selectExpr("'s' AS structure_id", "id AS atom_idx", "id AS line_no", "string(id) AS line")
    assert plan_of(structure.parse_atoms(lines)).count("substring(") == 11


def test_numbers_of_a_pqr_line_are_rounded_before_it_is_made(spark):
    steps = plan_of(export.pqr_text(spark.createDataFrame([], schemas.PQR).repartition(2))).split("\n")
    assert [step for step in steps if "format_string" in step] and not [step for step in steps if "format_string" in step and "rint(" in step.lower()]


def test_a_pqr_line_is_matched_once(spark):
    lines = spark.range(1).selectExpr("'s' AS structure_id", "id AS line_no", "string(id) AS line")
    assert plan_of(export.parse_pqr(lines)).lower().count("regexp_") == 1


def test_lines_of_text_files_are_numbered_without_sorting_them(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\n2\n")
    steps = plan_of(read_text_files(spark, str(tmp_path))).split("\n")
    assert not [step for step in steps if "Sort [" in step and "_row" in step] and not [step for step in steps if "SortMergeJoin" in step]
