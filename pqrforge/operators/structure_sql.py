"""SQL statements restating the coordinate-file jobs (see ``sql_common``)."""

from pqrforge.operators.sql_common import (ATOM_COLS, ATOMS, IS_ATOM, PDB_CURRENT, RESIDUES,
                                           atom_select, dbl, lng, text, utc, with_)

INGESTED_ATOMS_SQL = with_(ATOMS) + f"SELECT {ATOM_COLS} FROM atoms"

ATOM_RECORDS_SQL = with_(ATOMS) + f"SELECT {ATOM_COLS} FROM atoms WHERE records = 'ATOM'"

HETATM_RECORDS_SQL = with_(ATOMS) + f"SELECT {ATOM_COLS} FROM atoms WHERE records = 'HETATM'"

_REC = text("substring(line, 1, 6)")
_FIELDS = [("atom_id", lng("substring(line, 7, 5)"), False), ("x", dbl("substring(line, 31, 8)"), False),
           ("y", dbl("substring(line, 39, 8)"), False), ("z", dbl("substring(line, 47, 8)"), False),
           ("occupancy", dbl("substring(line, 55, 6)"), True),
           ("temperature", dbl("substring(line, 61, 6)"), True)]
_BAD_LIST = "concat_ws(',', " + ", ".join(
    f"CASE WHEN {'rec = ' + chr(39) + 'ATOM' + chr(39) + ' AND ' if atom_only else ''}{expr} IS NULL "
    f"THEN '{name}' END" for name, expr, atom_only in _FIELDS) + ")"

LINE_ISSUES_SQL = with_(PDB_CURRENT, f"""checked AS (
  SELECT structure_id, line_no, line, {_REC} AS rec FROM pdb_current WHERE {IS_ATOM}),
flagged AS (
  SELECT structure_id, line_no, rec, length(line) AS len, {_BAD_LIST} AS bad FROM checked)""") + """
SELECT structure_id AS source_id, line_no, 'line_length' AS code, 'length ' || len AS detail
FROM flagged WHERE rec = 'ATOM' AND len NOT IN (78, 80)
UNION ALL
SELECT structure_id, line_no, 'bad_number', 'not a number: ' || bad FROM flagged WHERE bad <> ''"""

ATOMS_AS_OF_SQL = f"""WITH pdb_current AS (
  SELECT DISTINCT p.structure_id, p.line_no, p.line, p.received_at
  FROM pdb_lines p
  JOIN (SELECT structure_id, max(received_at) AS received_at FROM pdb_lines
        WHERE received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY structure_id) l
    USING (structure_id, received_at)),
atom_lines AS (
  SELECT *, row_number() OVER (PARTITION BY structure_id ORDER BY line_no) - 1 AS atom_idx
  FROM pdb_current WHERE {IS_ATOM})
SELECT structure_id, atom_idx, {atom_select()}, {utc('received_at')} AS received_at FROM atom_lines"""

LATEST_ATOMS_WITH_TIME_SQL = with_(ATOMS) + \
    f"SELECT {ATOM_COLS}, {utc('received_at')} AS received_at FROM atoms"

KEPT_RESIDUE_ATOMS_SQL = with_(ATOMS) + \
    f"SELECT {ATOM_COLS} FROM atoms WHERE residue_name IN ('COR', 'APT')"

CHAINS_SQL = with_(ATOMS) + """SELECT structure_id, atom_idx, residue_name,
  CASE residue_name WHEN 'COR' THEN 'A' WHEN 'APT' THEN 'B' END AS chain_id FROM atoms"""

LIGAND_RESIDUES_SQL = with_(ATOMS, RESIDUES) + \
    "SELECT structure_id, residue_number, n_atoms, state FROM residues"

RESIDUE_RANKS_SQL = with_(ATOMS, f"""numbered AS (
  SELECT structure_id, atom_idx, residue_number, {lng('residue_number')} AS num FROM atoms)""") + """
SELECT structure_id, atom_idx, residue_number,
       CASE WHEN num IS NOT NULL THEN dense_rank() OVER (PARTITION BY structure_id, num IS NULL
                                                         ORDER BY num) END AS mol
FROM numbered"""

LIGAND_STATE_COUNTS_SQL = with_(ATOMS, RESIDUES) + """SELECT structure_id,
  count(*) FILTER (WHERE state = 'protonated') AS n_protonated,
  count(*) FILTER (WHERE state = 'unprotonated') AS n_unprotonated,
  count(*) FILTER (WHERE state IS NULL) AS n_dropped,
  count(*) FILTER (WHERE state = 'protonated') AS net_ligand_state
FROM residues GROUP BY structure_id"""

OUTPUT_ORDER_SQL = with_(ATOMS, RESIDUES, """kept AS (
  SELECT structure_id, atom_idx, 0 AS kind, NULL AS res FROM atoms WHERE residue_name = 'COR'
  UNION ALL
  SELECT structure_id, atom_idx, 1, residue_number FROM kept_ligands)""") + """
SELECT structure_id, atom_idx,
       row_number() OVER (PARTITION BY structure_id ORDER BY kind, res ASC NULLS LAST, atom_idx) AS out_idx
FROM kept"""

RESIDUE_KIND_INVENTORY_SQL = with_(ATOMS) + """SELECT residue_name, records, count(*) AS n_atoms,
  count(DISTINCT structure_id) AS n_structures, coalesce(residue_name IN ('COR', 'APT'), false) AS kept
FROM atoms GROUP BY residue_name, records"""

ATOM_SERIAL_CHECK_SQL = with_(ATOMS) + """SELECT structure_id,
  count(*) FILTER (WHERE atom_id IS NULL OR atom_id <> atom_idx + 1) AS n_mismatch,
  min(atom_idx) FILTER (WHERE atom_id IS NULL OR atom_id <> atom_idx + 1) AS first_atom_idx,
  count(*) AS n_atoms
FROM atoms GROUP BY structure_id
HAVING count(*) FILTER (WHERE atom_id IS NULL OR atom_id <> atom_idx + 1) > 0"""

STRUCTURE_COMPOSITION_SQL = with_(PDB_CURRENT, f"""marked AS (
  SELECT structure_id, line, {IS_ATOM} AS is_atom, {_REC} AS rec,
         {text('substring(line, 18, 3)')} AS res, {text('substring(line, 23, 5)')} AS resnum
  FROM pdb_current)""") + """SELECT structure_id, count(*) AS n_lines,
  count(*) FILTER (WHERE is_atom AND rec = 'ATOM') AS n_atom,
  count(*) FILTER (WHERE is_atom AND rec = 'HETATM') AS n_hetatm,
  count(*) FILTER (WHERE is_atom AND res = 'COR') AS n_core,
  count(*) FILTER (WHERE is_atom AND res = 'APT') AS n_ligand,
  count(*) FILTER (WHERE is_atom AND NOT coalesce(res IN ('COR', 'APT'), false)) AS n_other,
  count(DISTINCT CASE WHEN is_atom THEN resnum END) AS n_residues,
  count(*) FILTER (WHERE starts_with(line, 'MODEL')) AS n_models
FROM marked GROUP BY structure_id"""

DISTINCT_ATOM_NAMES_SQL = with_(ATOMS) + """SELECT residue_name, count(DISTINCT atom_name) AS n_names,
  count(*) AS n_atoms FROM atoms GROUP BY residue_name"""

_DELIVERIES = """deliveries AS (
  SELECT structure_id, received_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
         max(line_no) AS max_line_no
  FROM pdb_lines GROUP BY structure_id, received_at)"""

DELIVERY_AUDIT_SQL = with_(_DELIVERIES) + f"""SELECT structure_id, {utc('received_at')} AS received_at,
  n_rows, n_lines, n_rows - n_lines AS n_repeated, max_line_no,
  received_at = max(received_at) OVER (PARTITION BY structure_id) AS is_latest
FROM deliveries"""

DAILY_INTAKE_SQL = with_(_DELIVERIES, """flagged AS (
  SELECT *, received_at > min(received_at) OVER (PARTITION BY structure_id) AS redelivery
  FROM deliveries)""") + """SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day,
  count(*) AS n_deliveries, sum(n_rows) AS n_rows, count(*) FILTER (WHERE redelivery) AS n_redeliveries,
  count(DISTINCT structure_id) AS n_structures
FROM flagged GROUP BY 1"""


HOURLY_DELIVERY_ISSUES_SQL = f"""WITH delivered AS (
  SELECT DISTINCT structure_id, received_at, line_no, line FROM pdb_lines),
checked AS (
  SELECT structure_id, received_at, line_no, line, {_REC} AS rec FROM delivered WHERE {IS_ATOM}),
flagged AS (
  SELECT structure_id, received_at, line_no, rec, length(line) AS len, {_BAD_LIST} AS bad FROM checked),
issues AS (
  SELECT structure_id, received_at, 'line_length' AS code FROM flagged
  WHERE rec = 'ATOM' AND len NOT IN (78, 80)
  UNION ALL
  SELECT structure_id, received_at, 'bad_number' FROM flagged WHERE bad <> '')
SELECT date_trunc('hour', {utc('received_at')}) AS hour_start, code, count(*) AS n_issues,
  count(DISTINCT structure_id) AS n_structures
FROM issues GROUP BY 1, 2"""
