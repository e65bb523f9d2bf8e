"""Every job against its SQL restatement, run by DuckDB over the same tables."""

import pytest

import frames
from pqrforge.operators import enrich_sql as E
from pqrforge.operators import forcefield_sql as FF
from pqrforge.operators import manifest_sql as M
from pqrforge.operators import structure_sql as S
from pqrforge.operators import topology_sql as T
from pqrforge.plans import jobs

CASES = {
    "structures_as_of": S.ATOMS_AS_OF_SQL,
    "residue_kind_inventory": S.RESIDUE_KIND_INVENTORY_SQL,
    "atom_serial_check": S.ATOM_SERIAL_CHECK_SQL,
    "force_field_table": FF.FORCE_FIELD_SQL,
    "charge_templates": E.CHARGE_TEMPLATES_SQL,
    "core_charges": E.CORE_CHARGES_SQL,
    "ligand_charges": E.LIGAND_CHARGES_SQL,
    "core_atom_types": E.CORE_ATOM_TYPES_SQL,
    "core_radii": E.CORE_RADII_SQL,
    "ligand_radii": E.LIGAND_RADII_SQL,
    "assign_charges": E.ASSIGNED_CHARGES_SQL,
    "assign_radii": E.ASSIGNED_RADII_SQL,
    "check_core_alignment": E.CORE_ALIGNMENT_SQL,
    "order_atoms": S.OUTPUT_ORDER_SQL,
    "topology_net_charge": T.TOPOLOGY_NET_CHARGE_SQL,
    "template_net_charge": E.TEMPLATE_NET_CHARGE_SQL,
    "force_field_coverage": E.MISSING_RADII_SQL,
    "duplicate_force_field_keys": FF.DUPLICATE_KEYS_SQL,
    "orphan_files": M.ORPHAN_FILES_SQL,
    "scan_lines": E.SCAN_LINES_SQL,
    "pdb_atom_records": S.ATOM_RECORDS_SQL,
    "pdb_hetatm_records": S.HETATM_RECORDS_SQL,
    "check_pdb_lines": S.LINE_ISSUES_SQL,
    "renumber_residues": S.RESIDUE_RANKS_SQL,
    "select_residues": S.KEPT_RESIDUE_ATOMS_SQL,
    "assign_chains": S.CHAINS_SQL,
    "classify_residues": S.LIGAND_RESIDUES_SQL,
    "ligand_state_counts": S.LIGAND_STATE_COUNTS_SQL,
    "structure_composition": S.STRUCTURE_COMPOSITION_SQL,
    "remove_literal": M.REMOVE_LITERAL_SQL,
    "extract_quoted": M.QUOTED_SPANS_SQL,
    "arrival_lag": M.ARRIVAL_LAG_SQL,
    "delivery_line_changes": M.DELIVERY_CHANGES_SQL,
    "unresolved_bonded_terms": T.UNRESOLVED_TERMS_SQL,
    "bond_graph_components": E.BOND_COMPONENTS_SQL,
    "distinct_atom_names_estimate": S.DISTINCT_ATOM_NAMES_SQL,
    "daily_intake": S.DAILY_INTAKE_SQL,
    "manifest_history": M.REQUEST_HISTORY_SQL,
    "tag_sections": T.SECTIONS_SQL,
    "drop_impropers": T.KEPT_DIHEDRAL_LINES_SQL,
    "topology_atoms": T.TOPOLOGY_ATOMS_SQL,
    "topology_bonds": T.BONDS_SQL,
    "topology_angles": T.ANGLES_SQL,
    "topology_dihedrals": T.DIHEDRALS_SQL,
    "topology_molecules": T.MOLECULES_SQL,
    "topology_atomtypes": T.ATOMTYPES_SQL,
    "check_topology_headers": T.HEADER_ISSUES_SQL,
    "label_bonds": T.LABELLED_BONDS_SQL,
    "label_angles": T.LABELLED_ANGLES_SQL,
    "label_dihedrals": T.LABELLED_DIHEDRALS_SQL,
    "ingest_structure_files": S.INGESTED_ATOMS_SQL,
    "ingest_topology_files": T.TOPOLOGY_COUNTS_SQL,
    "current_manifest": M.CURRENT_REQUESTS_SQL,
    "input_issue_report": E.INPUT_ISSUES_SQL,
    "upsert_structure_atoms": S.LATEST_ATOMS_WITH_TIME_SQL,
    "delivery_audit": S.DELIVERY_AUDIT_SQL,
}

CONVERSION_CASES = {
    "structures_to_pqr": E.PQR_ROWS_SQL,
    "export_pqr_files": E.PQR_TEXT_SQL,
    "structure_status": E.STRUCTURE_STATUS_SQL,
    "structure_net_charge": E.STRUCTURE_NET_CHARGE_SQL,
    "structure_extents": E.STRUCTURE_EXTENTS_SQL,
    "residue_charge_summary": E.RESIDUE_CHARGES_SQL,
    "topology_usage": E.TOPOLOGY_USAGE_SQL,
    "verify_pqr_export": E.EXPORT_CHECK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name):
    tables = frames.scale_dir("sf0.001")
    ok, msg = frames.same(getattr(jobs, name)(spark, tables), tables, CASES[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CONVERSION_CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conversion_matches_sql(spark, name, scale):
    tables = frames.scale_dir(scale)
    ok, msg = frames.same(getattr(jobs, name)(spark, tables), tables, CONVERSION_CASES[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["ingest_structure_files", "check_pdb_lines", "tag_sections",
                                  "check_topology_headers", "topology_atoms", "force_field_table",
                                  "input_issue_report", "current_manifest"])
def test_dirty_tables_match_sql(spark, name):
    tables = frames.scale_dir("odd")
    ok, msg = frames.same(getattr(jobs, name)(spark, tables), tables, CASES[name])
    assert ok, msg


def test_size_quantiles_are_ranks_within_tolerance(spark):
    tables = frames.scale_dir("sf0.01")
    got = {r.q: r.n_atoms for r in jobs.structure_size_quantiles(spark, tables).collect()}
    sizes = sorted(r[0] for r in frames.sql_rows(tables, frames_sizes_sql(), ["n"]))
    n = len(sizes)
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks, f"{got[q]} is not a structure size"
        lo, hi = (q - 0.01) * n, (q + 0.01) * n
        assert any(lo - 1 <= r <= hi + 1 for r in ranks)


def frames_sizes_sql() -> str:
    from pqrforge.operators.sql_common import ATOMS, with_
    return with_(ATOMS) + "SELECT count(*) AS n FROM atoms GROUP BY structure_id"
