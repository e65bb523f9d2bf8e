"""SQL statements restating the radius-table jobs (see ``sql_common``)."""

from pqrforge.operators.sql_common import FORCE_FIELD, with_

FORCE_FIELD_SQL = with_(FORCE_FIELD) + \
    "SELECT ff_id, line_no, resname, atom_name, charge, radius, atom_type FROM ff_entries"

DUPLICATE_KEYS_SQL = with_(FORCE_FIELD) + """SELECT ff_id, resname, atom_name, count(*) AS n_entries,
  count(DISTINCT radius) AS n_radii, min(line_no) AS first_line_no
FROM ff_entries WHERE resname IS NOT NULL AND atom_name IS NOT NULL
GROUP BY ff_id, resname, atom_name HAVING count(*) >= 2"""
