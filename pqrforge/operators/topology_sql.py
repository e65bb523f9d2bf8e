"""SQL statements restating the topology jobs (see ``sql_common``)."""

from pqrforge.operators.sql_common import (ANGLES, BONDS, DATA_LINE, DIHEDRALS, KEPT_DIHEDRALS,
                                           SECTIONS, TOP_ATOMS, dbl, lng, tokens, trim, with_)

SECTIONS_SQL = with_(SECTIONS) + "SELECT topology_id, line_no, line, section, block, is_header FROM sections"

KEPT_DIHEDRAL_LINES_SQL = with_(SECTIONS, KEPT_DIHEDRALS) + \
    "SELECT topology_id, line_no, block, line FROM kept_dihedrals"

TOPOLOGY_ATOMS_SQL = with_(SECTIONS, TOP_ATOMS) + """SELECT topology_id, atom_idx, atomnr, atomtype,
  resnr, resname, atomname, chargegrp, charge, mass, element FROM top_atoms"""

BONDS_SQL = with_(SECTIONS, BONDS) + "SELECT topology_id, idx, ai, aj, typ FROM bonds"

ANGLES_SQL = with_(SECTIONS, ANGLES) + "SELECT topology_id, idx, ai, aj, ak, typ FROM angles"

DIHEDRALS_SQL = with_(SECTIONS, KEPT_DIHEDRALS, DIHEDRALS) + \
    "SELECT topology_id, idx, ai, aj, ak, ah, typ FROM dihedrals"

MOLECULES_SQL = with_(SECTIONS) + f"""SELECT topology_id, line_no, {tokens('line')}[1] AS name,
  {lng(tokens('line') + '[2]')} AS nrexcl
FROM sections WHERE section = 'moleculetype' AND NOT is_header AND {DATA_LINE}"""

_T = tokens("line")
ATOMTYPES_SQL = with_(SECTIONS) + f"""SELECT topology_id, line_no, {_T}[1] AS name,
  {lng(_T + '[2]')} AS atom_nr, {dbl(_T + '[3]')} AS mass, {dbl(_T + '[4]')} AS charge,
  {_T}[5] AS ptype, {dbl(_T + '[6]')} AS sigma, {dbl(_T + '[7]')} AS epsilon
FROM sections WHERE section = 'atomtypes' AND NOT is_header AND {DATA_LINE}"""


def _header_ok(section: str, headers: list[list[str]], total: bool) -> str:
    lists = " OR ".join("tok = [" + ", ".join(f"'{h}'" for h in hs) + "]" for hs in headers)
    if total:
        lists += " OR list_contains(tok, 'Total')"
    return f"WHEN '{section}' THEN ({lists})"


_ACCEPTED = "CASE section " + " ".join([
    _header_ok("moleculetype", [["Name", "nrexcl"]], False),
    _header_ok("atoms", [["atomnr", "atomtype", "resnr", "resname", "atomname", "chargegrp",
                          "charge", "mass", "element"]], True),
    _header_ok("bonds", [["ai", "aj", "typ", "cmt", "name"], ["ai", "aj", "funct", "r", "k", "name"]],
               True),
    _header_ok("angles", [["ai", "aj", "ak", "typ", "cmt", "name"],
                          ["ai", "aj", "ak", "funct", "theta", "cth", "name"]], True),
    _header_ok("dihedrals", [["ai", "aj", "ak", "ah", "typ", "cmt", "name"],
                             ["ai", "aj", "ak", "ah", "funct", "C0", "C1", "C2", "C3", "C4", "C5",
                              "name"]], True),
]) + " END"

HEADER_ISSUES_SQL = with_(SECTIONS, KEPT_DIHEDRALS, f"""comments AS (
  SELECT topology_id, line_no, line, section FROM sections
  WHERE starts_with({trim('line')}, ';') AND section IN ('moleculetype', 'atoms', 'bonds', 'angles')
  UNION ALL
  SELECT topology_id, line_no, line, 'dihedrals' FROM kept_dihedrals
  WHERE starts_with({trim('line')}, ';')),
checked AS (SELECT *, {tokens('line')} AS tok FROM comments)""") + f"""
SELECT topology_id AS source_id, line_no, 'directive' AS code, 'directive: ' || {trim('line')} AS detail
FROM sections WHERE starts_with({trim('line')}, '#')
UNION ALL
SELECT topology_id, line_no, 'bad_header',
       'unexpected comment in ' || section || ': ' || {trim('line')}
FROM checked WHERE NOT ({_ACCEPTED})"""

_NAMES = """names AS (
  SELECT topology_id, atomnr, arg_min(atomname, atom_idx) AS atomname
  FROM top_atoms WHERE atomnr IS NOT NULL GROUP BY topology_id, atomnr)"""


def _label(term_cte: str, cols: list[str]) -> str:
    joins = " ".join(f"LEFT JOIN names n{i} ON n{i}.topology_id = t.topology_id AND n{i}.atomnr = t.{c}"
                     for i, c in enumerate(cols))
    name = " || '-' || ".join(f"n{i}.atomname" for i in range(len(cols)))
    return f"SELECT t.topology_id, t.idx, {', '.join('t.' + c for c in cols)}, {name} AS name " \
           f"FROM {term_cte} t {joins}"


LABELLED_BONDS_SQL = with_(SECTIONS, TOP_ATOMS, BONDS, _NAMES) + _label("bonds", ["ai", "aj"])
LABELLED_ANGLES_SQL = with_(SECTIONS, TOP_ATOMS, ANGLES, _NAMES) + _label("angles", ["ai", "aj", "ak"])
LABELLED_DIHEDRALS_SQL = with_(SECTIONS, KEPT_DIHEDRALS, TOP_ATOMS, DIHEDRALS, _NAMES) + \
    _label("dihedrals", ["ai", "aj", "ak", "ah"])

UNRESOLVED_TERMS_SQL = with_(SECTIONS, KEPT_DIHEDRALS, TOP_ATOMS, BONDS, ANGLES, DIHEDRALS, _NAMES,
                             f"lb AS ({_label('bonds', ['ai', 'aj'])})",
                             f"la AS ({_label('angles', ['ai', 'aj', 'ak'])})",
                             f"ld AS ({_label('dihedrals', ['ai', 'aj', 'ak', 'ah'])})",
                             """terms AS (
  SELECT topology_id, 'bond' AS term, name FROM lb UNION ALL
  SELECT topology_id, 'angle', name FROM la UNION ALL
  SELECT topology_id, 'dihedral', name FROM ld)""") + """SELECT topology_id, term,
  count(*) FILTER (WHERE name IS NULL) AS n_unresolved, count(*) AS n_terms
FROM terms GROUP BY topology_id, term HAVING count(*) FILTER (WHERE name IS NULL) > 0"""

_WS_TOK = f"list_filter(string_split_regex({trim('line')}, '\\s+'), lambda t: t <> '')"
TOPOLOGY_NET_CHARGE_SQL = with_(SECTIONS, TOP_ATOMS, f"""declared AS (
  SELECT topology_id, arg_max({_WS_TOK}[-1], line_no) AS last_tok FROM sections
  WHERE section = 'atoms' AND NOT is_header AND starts_with({trim('line')}, ';')
    AND list_contains({_WS_TOK}, 'Total')
  GROUP BY topology_id),
sums AS (
  SELECT topology_id, count(*) AS n_atoms, coalesce(sum(charge), 0.0) AS total_charge
  FROM top_atoms GROUP BY topology_id)""") + f"""SELECT i.topology_id,
  coalesce(s.n_atoms, 0) AS n_atoms, coalesce(s.total_charge, 0.0) AS total_charge,
  {dbl('d.last_tok')} AS declared_total
FROM (SELECT DISTINCT topology_id FROM sections) i
LEFT JOIN sums s USING (topology_id) LEFT JOIN declared d USING (topology_id)"""

_COUNT = "coalesce((SELECT count(*) FROM {t} x WHERE x.topology_id = i.topology_id), 0)"
TOPOLOGY_COUNTS_SQL = with_(
    SECTIONS, KEPT_DIHEDRALS, TOP_ATOMS, BONDS, ANGLES, DIHEDRALS,
    f"""mols AS (SELECT topology_id FROM sections
  WHERE section = 'moleculetype' AND NOT is_header AND {DATA_LINE})""",
    f"""atypes AS (SELECT topology_id FROM sections
  WHERE section = 'atomtypes' AND NOT is_header AND {DATA_LINE})""",
    f"""hdr AS (
  SELECT topology_id FROM sections WHERE starts_with({trim('line')}, '#')
  UNION ALL
  SELECT topology_id FROM (
    SELECT topology_id, line, section, {tokens('line')} AS tok FROM (
      SELECT topology_id, line, section FROM sections
      WHERE starts_with({trim('line')}, ';') AND section IN ('moleculetype', 'atoms', 'bonds', 'angles')
      UNION ALL
      SELECT topology_id, line, 'dihedrals' FROM kept_dihedrals WHERE starts_with({trim('line')}, ';')))
  WHERE NOT ({_ACCEPTED}))""") + "SELECT i.topology_id, " + ", ".join(
    _COUNT.format(t=t) + f" AS {n}" for t, n in [
        ("top_atoms", "n_atoms"), ("bonds", "n_bonds"), ("angles", "n_angles"),
        ("dihedrals", "n_dihedrals"), ("mols", "n_molecules"), ("atypes", "n_atomtypes"),
        ("hdr", "n_issues")]) + " FROM (SELECT DISTINCT topology_id FROM sections) i"
