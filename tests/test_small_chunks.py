"""The main jobs with tiny chunks, so every file spans many chunks.

Real files fit in one chunk of the default size; shrinking it exercises the
carry between chunks (and de-duplication across chunk borders) exactly as a
huge file would at scale.
"""

import pytest

import frames
from pqrforge.operators import enrich_sql as E
from pqrforge.operators import scans
from pqrforge.operators import structure_sql as S
from pqrforge.operators import topology_sql as T
from pqrforge.plans import jobs

CASES = {
    "ingest_structure_files": S.INGESTED_ATOMS_SQL,
    "structures_as_of": S.ATOMS_AS_OF_SQL,
    "renumber_residues": S.RESIDUE_RANKS_SQL,
    "order_atoms": S.OUTPUT_ORDER_SQL,
    "tag_sections": T.SECTIONS_SQL,
    "drop_impropers": T.KEPT_DIHEDRAL_LINES_SQL,
    "topology_atoms": T.TOPOLOGY_ATOMS_SQL,
    "topology_dihedrals": T.DIHEDRALS_SQL,
    "check_topology_headers": T.HEADER_ISSUES_SQL,
    "structures_to_pqr": E.PQR_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_multi_chunk_files_match_sql(spark, monkeypatch, name):
    monkeypatch.setattr(scans, "CHUNK_ROWS", 7)
    tables = frames.scale_dir("odd")
    ok, msg = frames.same(getattr(jobs, name)(spark, tables), tables, CASES[name])
    assert ok, msg
