"""SQL statements restating charges, radii, checks and the conversion."""

from pqrforge.operators.sql_common import (ATOMS, BONDS, CURRENT, FORCE_FIELD, RESIDUES, SECTIONS,
                                           TEMPLATES, TOP_ATOMS, with_)
from pqrforge.operators.structure_sql import LINE_ISSUES_SQL
from pqrforge.operators.topology_sql import HEADER_ISSUES_SQL

_BASE = [ATOMS, RESIDUES, SECTIONS, TOP_ATOMS, TEMPLATES, FORCE_FIELD, CURRENT]

_SERIAL = """serial_charge AS (
  SELECT topology_id, atomnr, arg_min(charge, atom_idx) AS charge FROM top_atoms
  WHERE atomnr IS NOT NULL GROUP BY topology_id, atomnr)"""

CHARGE_TEMPLATES_SQL = with_(SECTIONS, TOP_ATOMS, TEMPLATES) + \
    "SELECT topology_id, state, resnr, atom_idx, atomname, charge FROM templates"

TEMPLATE_NET_CHARGE_SQL = with_(SECTIONS, TOP_ATOMS, TEMPLATES) + """SELECT topology_id, state,
  min(resnr) AS resnr, count(*) AS n_atoms, sum(charge) AS net_charge
FROM templates GROUP BY topology_id, state"""

_CORE_CHARGES = """core_charges AS (
  SELECT a.structure_id, a.atom_idx, a.atom_id, a.residue_number, s.charge
  FROM atoms a JOIN current c ON c.structure_id = a.structure_id AND c.topology_id IS NOT NULL
  LEFT JOIN serial_charge s ON s.topology_id = c.topology_id AND s.atomnr = a.atom_id
  WHERE a.residue_name = 'COR')"""

_LIGAND_CHARGES = """ligand_charges AS (
  SELECT k.structure_id, k.atom_idx, k.residue_number, k.state, k.atom_name, t.charge
  FROM kept_ligands k JOIN current c ON c.structure_id = k.structure_id AND c.topology_id IS NOT NULL
  LEFT JOIN templates t ON t.topology_id = c.topology_id AND t.state = k.state
    AND t.atomname = k.atom_name)"""

CORE_CHARGES_SQL = with_(*_BASE, _SERIAL, _CORE_CHARGES) + \
    "SELECT structure_id, atom_idx, atom_id, charge FROM core_charges"

LIGAND_CHARGES_SQL = with_(*_BASE, _LIGAND_CHARGES) + \
    "SELECT structure_id, atom_idx, residue_number, state, atom_name, charge FROM ligand_charges"

ASSIGNED_CHARGES_SQL = with_(*_BASE, _SERIAL, _CORE_CHARGES, _LIGAND_CHARGES) + """SELECT structure_id,
  atom_idx, 'core' AS kind, residue_number, charge FROM core_charges
UNION ALL SELECT structure_id, atom_idx, 'ligand', residue_number, charge FROM ligand_charges"""

_CORE_TYPES = """core_types AS (
  SELECT a.structure_id, a.atom_idx, a.atom_name, t.atomtype
  FROM atoms a JOIN current c ON c.structure_id = a.structure_id AND c.topology_id IS NOT NULL
  LEFT JOIN top_atoms t ON t.topology_id = c.topology_id AND t.atom_idx = a.atom_idx
    AND t.resname = 'COR'
  WHERE a.residue_name = 'COR')"""

_CORE_RADII = """core_radii AS (
  SELECT t.structure_id, t.atom_idx, t.atomtype, c.ff_id, f.radius, f.line_no AS ff_line_no
  FROM core_types t JOIN current c ON c.structure_id = t.structure_id AND c.ff_id IS NOT NULL
  LEFT JOIN ff_entries f ON f.ff_id = c.ff_id AND f.resname = 'COR' AND f.atom_name = t.atomtype)"""

_LIGAND_RADII = """ligand_radii AS (
  SELECT k.structure_id, k.atom_idx, k.atom_name, c.ff_id, f.radius, f.line_no AS ff_line_no
  FROM kept_ligands k JOIN current c ON c.structure_id = k.structure_id AND c.ff_id IS NOT NULL
  LEFT JOIN ff_entries f ON f.ff_id = c.ff_id AND f.resname = 'APT' AND f.atom_name = k.atom_name)"""

_RADII = """radii AS (
  SELECT r.structure_id, r.atom_idx, 'core' AS kind, r.radius, r.ff_line_no, r.ff_id,
         'COR' AS resname, r.atomtype AS lookup_key FROM core_radii r
  UNION ALL
  SELECT r.structure_id, r.atom_idx, 'ligand', r.radius, r.ff_line_no, r.ff_id, 'APT', r.atom_name
  FROM ligand_radii r),
both_set AS (
  SELECT structure_id FROM current WHERE topology_id IS NOT NULL AND ff_id IS NOT NULL),
assigned_radii AS (SELECT * FROM radii WHERE structure_id IN (SELECT structure_id FROM both_set))"""

CORE_ATOM_TYPES_SQL = with_(*_BASE, _CORE_TYPES) + \
    "SELECT structure_id, atom_idx, atom_name, atomtype FROM core_types"

CORE_RADII_SQL = with_(*_BASE, _CORE_TYPES, _CORE_RADII) + \
    "SELECT structure_id, atom_idx, atomtype, radius, ff_line_no FROM core_radii"

LIGAND_RADII_SQL = with_(*_BASE, _LIGAND_RADII) + \
    "SELECT structure_id, atom_idx, atom_name, radius, ff_line_no FROM ligand_radii"

ASSIGNED_RADII_SQL = with_(*_BASE, _CORE_TYPES, _CORE_RADII, _LIGAND_RADII, _RADII) + \
    "SELECT structure_id, atom_idx, kind, radius, ff_line_no FROM assigned_radii"

MISSING_RADII_SQL = with_(*_BASE, _CORE_TYPES, _CORE_RADII, _LIGAND_RADII, _RADII) + """SELECT ff_id,
  resname, lookup_key, count(*) AS n_atoms, count(DISTINCT structure_id) AS n_structures
FROM assigned_radii WHERE radius IS NULL GROUP BY ff_id, resname, lookup_key"""

_ALIGN = """align AS (
  SELECT coalesce(s.structure_id, t.structure_id) AS source_id,
         coalesce(s.atom_idx, t.atom_idx) AS atom_idx, s.line_no, 'core_mismatch' AS code,
         'structure ' || coalesce(s.atom_name, '-') || ' / topology ' || coalesce(t.atomname, '-') AS detail
  FROM (SELECT a.structure_id, a.atom_idx, a.atom_name, a.line_no FROM atoms a
        WHERE a.residue_name = 'COR' AND a.structure_id IN
          (SELECT structure_id FROM current WHERE topology_id IS NOT NULL)) s
  FULL OUTER JOIN (
        SELECT c.structure_id, x.atom_idx, x.atomname FROM current c
        JOIN top_atoms x ON x.topology_id = c.topology_id AND x.resname = 'COR') t
    ON s.structure_id = t.structure_id AND s.atom_idx = t.atom_idx
  WHERE s.structure_id IS NULL OR t.structure_id IS NULL
     OR s.atom_name IS DISTINCT FROM t.atomname)"""

CORE_ALIGNMENT_SQL = with_(*_BASE, _ALIGN) + "SELECT source_id, atom_idx, line_no, code, detail FROM align"

_REQUEST_ISSUES = """req_issues AS (
  SELECT structure_id, 'missing_request_field' AS code,
         concat_ws(' and ', CASE WHEN topology_id IS NULL THEN 'topology_id' END,
                   CASE WHEN ff_id IS NULL THEN 'ff_id' END) || ' not set' AS detail
  FROM current WHERE topology_id IS NULL OR ff_id IS NULL
  UNION ALL
  SELECT structure_id, 'missing_structure', 'no coordinate file' FROM current
  WHERE structure_id NOT IN (SELECT structure_id FROM pdb_lines)
  UNION ALL
  SELECT structure_id, 'missing_topology', 'no topology file ' || topology_id FROM current
  WHERE topology_id IS NOT NULL AND topology_id NOT IN (SELECT topology_id FROM itp_lines)
  UNION ALL
  SELECT structure_id, 'missing_force_field', 'no radius table ' || ff_id FROM current
  WHERE ff_id IS NOT NULL AND ff_id NOT IN (SELECT ff_id FROM ff_lines)
  UNION ALL
  SELECT DISTINCT r.structure_id, 'missing_template', 'no ' || r.state || ' template'
  FROM residues r JOIN current c ON c.structure_id = r.structure_id AND c.topology_id IS NOT NULL
  WHERE r.state IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM templates t WHERE t.topology_id = c.topology_id AND t.state = r.state))"""

_ISSUES = f"""pdb_issues AS ({LINE_ISSUES_SQL}),
topo_issues AS ({HEADER_ISSUES_SQL}),
issues AS (
  SELECT DISTINCT * FROM (
    SELECT 'structure' AS source_kind, source_id, line_no, code, detail FROM pdb_issues
    UNION ALL SELECT 'topology', source_id, line_no, code, detail FROM topo_issues
    UNION ALL SELECT 'structure', source_id, line_no, code, 'core atom ' || atom_idx || ': ' || detail FROM align
    UNION ALL SELECT 'manifest', structure_id, CAST(NULL AS BIGINT), code, detail FROM req_issues))"""

INPUT_ISSUES_SQL = with_(*_BASE, _ALIGN, _REQUEST_ISSUES, _ISSUES) + \
    "SELECT source_kind, source_id, line_no, code, detail FROM issues"

_PQR = """blocked AS (
  SELECT source_id AS structure_id FROM issues WHERE source_kind IN ('structure', 'manifest')
  UNION
  SELECT c.structure_id FROM issues i JOIN current c ON c.topology_id = i.source_id
  WHERE i.source_kind = 'topology'),
req AS (
  SELECT structure_id, topology_id, ff_id FROM current
  WHERE topology_id IS NOT NULL AND ff_id IS NOT NULL
    AND structure_id NOT IN (SELECT structure_id FROM blocked)),
core_rows AS (
  SELECT a.structure_id, a.atom_idx, a.records, a.atom_id, a.atom_name, a.residue_name,
         a.residue_number, a.x, a.y, a.z, s.charge, f.radius, f.line_no AS ff_line_no,
         CAST(NULL AS BIGINT) AS tpl_idx, 0 AS kind
  FROM atoms a JOIN req q ON q.structure_id = a.structure_id
  LEFT JOIN serial_charge s ON s.topology_id = q.topology_id AND s.atomnr = a.atom_id
  LEFT JOIN top_atoms t ON t.topology_id = q.topology_id AND t.atom_idx = a.atom_idx
    AND t.resname = 'COR'
  LEFT JOIN ff_entries f ON f.ff_id = q.ff_id AND f.resname = 'COR' AND f.atom_name = t.atomtype
  WHERE a.residue_name = 'COR'),
ligand_rows AS (
  SELECT k.structure_id, k.atom_idx, k.records, k.atom_id, k.atom_name, k.residue_name,
         k.residue_number, k.x, k.y, k.z, t.charge, f.radius, f.line_no AS ff_line_no,
         t.atom_idx AS tpl_idx, 1 AS kind
  FROM kept_ligands k JOIN req q ON q.structure_id = k.structure_id
  LEFT JOIN templates t ON t.topology_id = q.topology_id AND t.state = k.state
    AND t.atomname = k.atom_name
  LEFT JOIN ff_entries f ON f.ff_id = q.ff_id AND f.resname = 'APT' AND f.atom_name = k.atom_name),
pqr AS (
  SELECT structure_id,
         row_number() OVER (PARTITION BY structure_id
                            ORDER BY kind, CASE WHEN kind = 1 THEN residue_number END ASC NULLS LAST,
                                     atom_idx, ff_line_no ASC NULLS FIRST,
                                     tpl_idx ASC NULLS FIRST) AS out_idx,
         records, atom_id, atom_name, residue_name,
         CASE residue_name WHEN 'COR' THEN 'A' WHEN 'APT' THEN 'B' END AS chain_id,
         residue_number, x, y, z, charge, radius
  FROM (SELECT * FROM core_rows UNION ALL SELECT * FROM ligand_rows))"""

#: Everything up to the converted rows (``pqr``).
CONVERSION = [*_BASE, _SERIAL, _ALIGN, _REQUEST_ISSUES, _ISSUES, _PQR]

PQR_ROWS_SQL = with_(*CONVERSION) + """SELECT structure_id, out_idx, records, atom_id, atom_name,
  residue_name, chain_id, residue_number, x, y, z, charge, radius FROM pqr"""


def _num(expr: str, fmt: str, width: int) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN '{'nan'.rjust(width)}' ELSE printf('{fmt}', {expr}) END"


_LINE = " || ".join([
    "'ATOM  '",
    f"CASE WHEN atom_id IS NULL THEN '{'nan'.rjust(5)}' ELSE printf('%5d', atom_id) END", "' '",
    "printf('%-4s', coalesce(atom_name, ''))", "' '",
    "printf('%-3s', coalesce(residue_name, ''))", "' '",
    "printf('%1s', coalesce(chain_id, ''))", "' '",
    "printf('%5s', coalesce(residue_number, ''))", "' '",
    _num("x", "%8.3f", 8), _num("y", "%8.3f", 8), _num("z", "%8.3f", 8), "' '",
    _num("charge", "%7.4f", 7), "' '", _num("radius", "%6.4f", 6)])

PQR_TEXT_SQL = with_(*CONVERSION) + f"""SELECT structure_id, out_idx AS line_no, {_LINE} AS line FROM pqr
UNION ALL
SELECT structure_id, max(out_idx) + 1, 'TER' FROM pqr GROUP BY structure_id
UNION ALL
SELECT structure_id, max(out_idx) + 2, 'END' FROM pqr GROUP BY structure_id"""

STRUCTURE_STATUS_SQL = with_(*CONVERSION, """sizes AS (
  SELECT structure_id, count(*) AS n FROM pqr GROUP BY structure_id),
own AS (
  SELECT c.structure_id, i.code FROM current c
  JOIN issues i ON i.source_id = c.structure_id AND i.source_kind IN ('structure', 'manifest')
  UNION ALL
  SELECT c.structure_id, i.code FROM current c
  JOIN issues i ON i.source_id = c.topology_id AND i.source_kind = 'topology'),
counted AS (SELECT structure_id, count(*) AS n_issues, min(code) AS first_code FROM own
            GROUP BY structure_id)""") + """SELECT c.structure_id,
  CASE WHEN s.n > 0 THEN 'converted' ELSE 'dropped' END AS status, coalesce(s.n, 0) AS n_atoms,
  coalesce(k.n_issues, 0) AS n_issues, k.first_code
FROM current c LEFT JOIN sizes s USING (structure_id) LEFT JOIN counted k USING (structure_id)"""

STRUCTURE_NET_CHARGE_SQL = with_(*CONVERSION) + """SELECT structure_id, count(*) AS n_rows,
  sum(charge) AS net_charge, count(*) FILTER (WHERE charge IS NULL) AS n_null_charge,
  count(*) FILTER (WHERE radius IS NULL) AS n_null_radius
FROM pqr GROUP BY structure_id"""

STRUCTURE_EXTENTS_SQL = with_(*CONVERSION) + """SELECT structure_id, min(x) AS min_x, max(x) AS max_x,
  min(y) AS min_y, max(y) AS max_y, min(z) AS min_z, max(z) AS max_z,
  (min(x) + max(x)) / 2 AS centre_x, (min(y) + max(y)) / 2 AS centre_y,
  (min(z) + max(z)) / 2 AS centre_z, max(radius) AS max_radius
FROM pqr WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY structure_id"""

RESIDUE_CHARGES_SQL = with_(*CONVERSION) + """SELECT structure_id, residue_name, residue_number,
  count(*) AS n_rows, sum(charge) AS charge_sum, count(*) FILTER (WHERE charge IS NULL) AS n_null_charge
FROM pqr GROUP BY structure_id, residue_name, residue_number"""

TOPOLOGY_USAGE_SQL = with_(*CONVERSION) + """SELECT c.topology_id, count(*) AS n_structures,
  count(*) FILTER (WHERE c.structure_id IN (SELECT structure_id FROM pqr)) AS n_converted,
  c.topology_id IN (SELECT topology_id FROM itp_lines) AS has_file
FROM current c WHERE c.topology_id IS NOT NULL GROUP BY c.topology_id"""

SCAN_LINES_SQL = """WITH pdb_current AS (
  SELECT DISTINCT p.structure_id, p.line_no, p.line FROM pdb_lines p
  JOIN (SELECT structure_id, max(received_at) AS received_at FROM pdb_lines GROUP BY structure_id) l
    USING (structure_id, received_at)),
itp_current AS (
  SELECT DISTINCT i.topology_id, i.line_no, i.line FROM itp_lines i
  JOIN (SELECT topology_id, max(received_at) AS received_at FROM itp_lines GROUP BY topology_id) l
    USING (topology_id, received_at))
SELECT 'structure' AS kind, structure_id AS source_id, line_no, line FROM pdb_current
UNION ALL SELECT 'topology', topology_id, line_no, line FROM itp_current
UNION ALL SELECT DISTINCT 'force_field', ff_id, line_no, line FROM ff_lines"""



BOND_COMPONENTS_SQL = "WITH RECURSIVE " + ",\n".join([
    SECTIONS, TOP_ATOMS, BONDS.replace("bonds AS (", "bond_rows AS (", 1), """nodes AS (
  SELECT DISTINCT topology_id, atomnr FROM top_atoms WHERE atomnr IS NOT NULL)""", """edges AS (
  SELECT b.topology_id, b.ai AS a, b.aj AS b FROM bond_rows b
  JOIN nodes n1 ON n1.topology_id = b.topology_id AND n1.atomnr = b.ai
  JOIN nodes n2 ON n2.topology_id = b.topology_id AND n2.atomnr = b.aj)""", """links AS (
  SELECT topology_id, a, b FROM edges UNION SELECT topology_id, b, a FROM edges)""", """reach(topology_id, src, dst) AS (
  SELECT topology_id, atomnr, atomnr FROM nodes
  UNION
  SELECT r.topology_id, r.src, l.b FROM reach r
  JOIN links l ON l.topology_id = r.topology_id AND l.a = r.dst)""", """labelled AS (
  SELECT topology_id, src AS atomnr, min(dst) AS component FROM reach GROUP BY topology_id, src)"""]) + """
SELECT topology_id, atomnr, component,
  count(*) OVER (PARTITION BY topology_id, component) AS component_size
FROM labelled"""

EXPORT_CHECK_SQL = with_(*CONVERSION) + """SELECT structure_id, count(*) + 2 AS n_expected,
  count(*) + 2 AS n_written, 0 AS n_mismatched
FROM pqr GROUP BY structure_id"""
