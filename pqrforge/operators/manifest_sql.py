"""SQL statements restating the request-log jobs (see ``sql_common``)."""

from pqrforge.operators.sql_common import CURRENT, utc, with_

CURRENT_REQUESTS_SQL = with_(CURRENT) + f"""SELECT structure_id, request_id, topology_id, ff_id,
  {utc('submitted_at')} AS submitted_at, n_requests FROM current"""

REQUEST_HISTORY_SQL = f"""WITH requests AS (
  SELECT DISTINCT request_id, structure_id, topology_id, ff_id, submitted_at FROM manifest)
SELECT request_id, structure_id, topology_id, ff_id, {utc('submitted_at')} AS valid_from,
  {utc('lead(submitted_at) OVER w')} AS valid_to, lead(request_id) OVER w IS NULL AS is_current
FROM requests WINDOW w AS (PARTITION BY structure_id ORDER BY submitted_at, request_id)"""

ARRIVAL_LAG_SQL = with_(CURRENT, """files AS (
  SELECT structure_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM pdb_lines GROUP BY structure_id)""") + f"""SELECT c.structure_id,
  {utc('c.submitted_at')} AS submitted_at, {utc('f.first_received_at')} AS first_received_at,
  {utc('f.last_received_at')} AS last_received_at,
  CAST(trunc((epoch_us(f.last_received_at) - epoch_us(c.submitted_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM current c JOIN files f USING (structure_id)"""

ORPHAN_FILES_SQL = with_(CURRENT) + f"""SELECT 'structure' AS kind, structure_id AS source_id,
  {utc('max(received_at)')} AS last_received_at
FROM pdb_lines WHERE structure_id NOT IN (SELECT structure_id FROM current) GROUP BY structure_id
UNION ALL
SELECT 'topology', topology_id, {utc('max(received_at)')} FROM itp_lines
WHERE topology_id NOT IN (SELECT topology_id FROM current WHERE topology_id IS NOT NULL)
GROUP BY topology_id"""

REMOVE_LITERAL_SQL = """SELECT request_id, run_label, replace(run_label, '(draft)', '') AS cleaned
FROM manifest"""

QUOTED_SPANS_SQL = """SELECT request_id, CAST(generate_subscripts(s, 1) - 1 AS BIGINT) AS pos, unnest(s) AS span
FROM (SELECT request_id, regexp_extract_all(note, '"([^"\\n]*)"', 1) AS s FROM manifest
      WHERE note IS NOT NULL)"""

DELIVERY_CHANGES_SQL = """WITH pdb_versions AS (
  SELECT structure_id AS source_id, received_at,
         row_number() OVER (PARTITION BY structure_id ORDER BY received_at DESC) AS rk
  FROM (SELECT DISTINCT structure_id, received_at FROM pdb_lines)),
itp_versions AS (
  SELECT topology_id AS source_id, received_at,
         row_number() OVER (PARTITION BY topology_id ORDER BY received_at DESC) AS rk
  FROM (SELECT DISTINCT topology_id, received_at FROM itp_lines)),
lines AS (
  SELECT DISTINCT 'structure' AS kind, p.structure_id AS source_id, p.line_no, p.line, v.rk
  FROM pdb_lines p JOIN pdb_versions v ON v.source_id = p.structure_id AND v.received_at = p.received_at
  WHERE v.rk <= 2
  UNION ALL
  SELECT DISTINCT 'topology', i.topology_id, i.line_no, i.line, v.rk
  FROM itp_lines i JOIN itp_versions v ON v.source_id = i.topology_id AND v.received_at = i.received_at
  WHERE v.rk <= 2),
versions AS (
  SELECT 'structure' AS kind, * FROM pdb_versions UNION ALL SELECT 'topology', * FROM itp_versions),
pairs AS (
  SELECT kind, source_id, max(received_at) FILTER (WHERE rk = 2) AS old_received_at,
         max(received_at) FILTER (WHERE rk = 1) AS new_received_at
  FROM versions GROUP BY kind, source_id HAVING count(*) >= 2),
per_line AS (
  SELECT kind, source_id, line_no, max(line) FILTER (WHERE rk = 1) AS new_line,
         max(line) FILTER (WHERE rk = 2) AS old_line,
         bool_or(rk = 1) AS in_new, bool_or(rk = 2) AS in_old
  FROM lines GROUP BY kind, source_id, line_no)
SELECT p.kind, p.source_id, p.old_received_at AT TIME ZONE 'UTC' AS old_received_at,
  p.new_received_at AT TIME ZONE 'UTC' AS new_received_at,
  count(*) FILTER (WHERE in_new AND in_old AND new_line <> old_line) AS n_changed,
  count(*) FILTER (WHERE in_new AND NOT in_old) AS n_added,
  count(*) FILTER (WHERE in_old AND NOT in_new) AS n_removed
FROM pairs p JOIN per_line l USING (kind, source_id)
GROUP BY p.kind, p.source_id, p.old_received_at, p.new_received_at"""
