"""Shared pieces of the stand-alone SQL statements that restate the jobs.

Each job module has a companion ``*_sql.py`` module holding, per job, one
DuckDB SQL statement that computes the same table straight from the input
tables (registered as views ``pdb_lines``, ``itp_lines``, ``ff_lines`` and
``manifest``).  Tests run both and compare.  The statements are written for
clarity, not speed: plain windows and joins, no chunking.
"""

from __future__ import annotations

#: White space trimmed by the jobs, as a DuckDB expression.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
INTEGER = r"'^[+-]?[0-9]+$'"


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def text(expr: str) -> str:
    return f"nullif({trim(expr)}, '')"


def dbl(expr: str) -> str:
    t = trim(expr)
    return f"(CASE WHEN regexp_matches({t}, {NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END)"


def lng(expr: str) -> str:
    t = trim(expr)
    return f"(CASE WHEN regexp_matches({t}, {INTEGER}) THEN TRY_CAST({t} AS BIGINT) END)"


def tokens(expr: str) -> str:
    return (f"list_filter(string_split_regex({trim(expr)}, '\\s+'), "
            "lambda t: t NOT IN ('', ';', '#', ':', '...'))")


def utc(expr: str) -> str:
    return f"({expr} AT TIME ZONE 'UTC')"


def atom_select(line: str = "line") -> str:
    def s(a: int, b: int) -> str:
        return f"substring({line}, {a}, {b})"
    rec = text(s(1, 6))
    return f"""{rec} AS records,
      {lng(s(7, 5))} AS atom_id,
      {text(s(13, 4))} AS atom_name,
      {text(s(18, 3))} AS residue_name,
      {text(s(23, 5))} AS residue_number,
      {dbl(s(31, 8))} AS x,
      {dbl(s(39, 8))} AS y,
      {dbl(s(47, 8))} AS z,
      CASE WHEN {rec} = 'HETATM' THEN NULL ELSE {dbl(s(55, 6))} END AS occupancy,
      CASE WHEN {rec} = 'HETATM' THEN NULL ELSE {dbl(s(61, 6))} END AS temperature,
      {text(s(77, 2))} AS atom_symbol"""


IS_ATOM = f"(starts_with(ltrim(line, {WS}), 'ATOM') OR starts_with(ltrim(line, {WS}), 'HETATM'))"

#: pdb_current: each structure's latest delivery, each line once.
PDB_CURRENT = """pdb_current AS (
  SELECT DISTINCT p.structure_id, p.line_no, p.line, p.received_at
  FROM pdb_lines p
  JOIN (SELECT structure_id, max(received_at) AS received_at FROM pdb_lines GROUP BY structure_id) l
    USING (structure_id, received_at))"""

#: atoms: typed atom records of pdb_current, with line_no and received_at.
ATOMS = PDB_CURRENT + f""",
atom_lines AS (
  SELECT *, row_number() OVER (PARTITION BY structure_id ORDER BY line_no) - 1 AS atom_idx
  FROM pdb_current WHERE {IS_ATOM}),
atoms AS (
  SELECT structure_id, atom_idx, {atom_select()}, line_no, received_at FROM atom_lines)"""

ATOM_COLS = ("structure_id, atom_idx, records, atom_id, atom_name, residue_name, residue_number, "
             "x, y, z, occupancy, temperature, atom_symbol")

#: residues: ligand residues with their state; kept_ligands: their atoms.
RESIDUES = """residues AS (
  SELECT structure_id, residue_number, count(*) AS n_atoms,
         CASE count(*) WHEN 13 THEN 'protonated' WHEN 12 THEN 'unprotonated' END AS state
  FROM atoms WHERE residue_name = 'APT' GROUP BY structure_id, residue_number),
kept_ligands AS (
  SELECT a.*, r.state FROM atoms a
  JOIN residues r ON a.structure_id = r.structure_id
    AND a.residue_number IS NOT DISTINCT FROM r.residue_number
  WHERE a.residue_name = 'APT' AND r.state IS NOT NULL)"""

#: sections: latest topology lines tagged with section and block.
SECTIONS = f"""itp_current AS (
  SELECT i.topology_id, i.line_no, i.line FROM itp_lines i
  JOIN (SELECT topology_id, max(received_at) AS received_at FROM itp_lines GROUP BY topology_id) l
    USING (topology_id, received_at)),
itp_marked AS (
  SELECT *, starts_with({trim('line')}, '[') AS is_header,
         CASE WHEN starts_with({trim('line')}, '[')
              THEN {trim(f"regexp_extract({trim('line')}, '^\\[([^\\]]*)', 1)")} END AS hname
  FROM itp_current),
sections AS (
  SELECT topology_id, line_no, line,
         last_value(hname IGNORE NULLS) OVER w AS section,
         sum(CASE WHEN is_header THEN 1 ELSE 0 END) OVER w AS block,
         is_header
  FROM itp_marked
  WINDOW w AS (PARTITION BY topology_id ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

DATA_LINE = (f"({trim('line')} <> '' AND NOT starts_with({trim('line')}, ';') "
             f"AND NOT starts_with({trim('line')}, '#'))")

#: kept_dihedrals: dihedral body lines before any impropers marker of their block.
KEPT_DIHEDRALS = f"""dihedral_body AS (
  SELECT topology_id, line_no, block, line,
         max(CASE WHEN list_contains({tokens('line')}, 'impropers') THEN 1 ELSE 0 END)
           OVER (PARTITION BY topology_id, block ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
  FROM sections WHERE section = 'dihedrals' AND NOT is_header),
kept_dihedrals AS (SELECT topology_id, line_no, block, line FROM dihedral_body WHERE seen = 0)"""

#: top_atoms: typed rows of atoms sections.
TOP_ATOMS = f"""top_atom_lines AS (
  SELECT topology_id, line_no, {tokens('line')} AS tok FROM sections
  WHERE section = 'atoms' AND NOT is_header AND {DATA_LINE}),
top_atoms AS (
  SELECT topology_id,
         row_number() OVER (PARTITION BY topology_id ORDER BY line_no) - 1 AS atom_idx,
         {lng('tok[1]')} AS atomnr, tok[2] AS atomtype, tok[3] AS resnr, tok[4] AS resname,
         tok[5] AS atomname, {lng('tok[6]')} AS chargegrp, {dbl('tok[7]')} AS charge,
         {dbl('tok[8]')} AS mass, replace(tok[9], '.', '') AS element, line_no
  FROM top_atom_lines)"""


def bonded(name: str, section_cte: str, cols: list[str]) -> str:
    picks = ", ".join(f"{lng(f'tok[{i + 1}]')} AS {c}" for i, c in enumerate(cols))
    return f"""{name} AS (
  SELECT topology_id, row_number() OVER (PARTITION BY topology_id ORDER BY line_no) AS idx,
         {picks}, line_no
  FROM (SELECT topology_id, line_no, {tokens('line')} AS tok FROM {section_cte}))"""


BONDS = bonded("bonds", f"sections WHERE section = 'bonds' AND NOT is_header AND {DATA_LINE}",
               ["ai", "aj", "typ"])
ANGLES = bonded("angles", f"sections WHERE section = 'angles' AND NOT is_header AND {DATA_LINE}",
                ["ai", "aj", "ak", "typ"])
DIHEDRALS = bonded("dihedrals", f"kept_dihedrals WHERE {DATA_LINE}", ["ai", "aj", "ak", "ah", "typ"])

#: templates: charge templates per topology and state.
TEMPLATES = """tpl_sizes AS (
  SELECT topology_id, resnr,
         CASE count(*) WHEN 13 THEN 'protonated' WHEN 12 THEN 'unprotonated' END AS state
  FROM top_atoms WHERE resname = 'APT' GROUP BY topology_id, resnr),
tpl_chosen AS (
  SELECT topology_id, state, min(resnr) AS resnr FROM tpl_sizes
  WHERE state IS NOT NULL GROUP BY topology_id, state),
templates AS (
  SELECT t.topology_id, c.state, t.resnr, t.atom_idx, t.atomname, t.charge
  FROM top_atoms t JOIN tpl_chosen c ON t.topology_id = c.topology_id AND t.resnr = c.resnr
  WHERE t.resname = 'APT')"""

#: force_field: typed radius-table entries up to the first blank line.
FORCE_FIELD = f"""ff_trimmed AS (
  SELECT ff_id, line_no, {trim('line')} AS t FROM ff_lines),
ff_stops AS (
  SELECT ff_id, min(CASE WHEN t = '' THEN line_no END) AS stop FROM ff_trimmed GROUP BY ff_id),
force_field AS (
  SELECT f.ff_id, f.line_no,
         string_split(t, chr(9)) AS p
  FROM ff_trimmed f JOIN ff_stops s USING (ff_id)
  WHERE (s.stop IS NULL OR f.line_no < s.stop) AND NOT starts_with(t, '#') AND length(t) > 1),
ff_entries AS (
  SELECT ff_id, line_no, p[1] AS resname, p[2] AS atom_name, {dbl('p[3]')} AS charge,
         {dbl('p[4]')} AS radius, p[5] AS atom_type
  FROM force_field)"""

#: current: the current request of every structure.
CURRENT = """request_counts AS (
  SELECT structure_id, count(DISTINCT request_id) AS n_requests FROM manifest GROUP BY structure_id),
current AS (
  SELECT m.structure_id, m.request_id, m.topology_id, m.ff_id, m.submitted_at, c.n_requests
  FROM (SELECT *, row_number() OVER (PARTITION BY structure_id
                                     ORDER BY submitted_at DESC, request_id DESC) AS rn
        FROM manifest) m JOIN request_counts c USING (structure_id)
  WHERE m.rn = 1)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
