"""SQL statement restating the comparison of bonds: all pairs of atoms, no grid."""

from pqrforge.operators.enrich_sql import CONVERSION
from pqrforge.operators.sql_common import BONDS, with_

BOND_DIFFERENCES_SQL = with_(*CONVERSION, BONDS, """radii_by_element AS (
  SELECT * FROM (VALUES ('H', 31), ('C', 76), ('N', 71), ('O', 66), ('SI', 111)) v(element, r)),
members AS (
  SELECT a.*, q.topology_id, CASE WHEN a.residue_name = 'COR' THEN 'core' ELSE s.state END AS state, e.r
  FROM atoms a JOIN req q USING (structure_id)
  LEFT JOIN residues s ON s.structure_id = a.structure_id AND s.residue_number IS NOT DISTINCT FROM a.residue_number
    AND a.residue_name = 'APT'
  LEFT JOIN radii_by_element e ON e.element = upper(a.atom_symbol)
  WHERE a.residue_name = 'COR' OR (a.residue_name = 'APT' AND s.state IS NOT NULL)),
template_bonds AS (
  SELECT DISTINCT b.topology_id, t.state, t.atomname AS a, u.atomname AS b
  FROM bonds b
  JOIN top_atoms x ON x.topology_id = b.topology_id AND x.atomnr = b.ai
  JOIN templates t ON t.topology_id = x.topology_id AND t.atom_idx = x.atom_idx
  JOIN top_atoms y ON y.topology_id = b.topology_id AND y.atomnr = b.aj
  JOIN templates u ON u.topology_id = y.topology_id AND u.atom_idx = y.atom_idx AND u.state = t.state),
pairs AS (
  SELECT m.structure_id, m.atom_idx AS atom_idx_1, n.atom_idx AS atom_idx_2,
         sqrt((m.x - n.x) ** 2 + (m.y - n.y) ** 2 + (m.z - n.z) ** 2) AS distance, m.r + n.r + 45 AS reach,
         CASE WHEN m.state = 'core' AND n.state = 'core' THEN EXISTS (
                SELECT 1 FROM bonds b WHERE b.topology_id = m.topology_id
                  AND ((b.ai = m.atom_id AND b.aj = n.atom_id) OR (b.ai = n.atom_id AND b.aj = m.atom_id)))
              WHEN m.residue_name = 'APT' AND n.residue_name = 'APT' AND m.residue_number IS NOT DISTINCT FROM n.residue_number THEN EXISTS (
                SELECT 1 FROM template_bonds b WHERE b.topology_id = m.topology_id AND b.state = m.state
                  AND ((b.a = m.atom_name AND b.b = n.atom_name) OR (b.a = n.atom_name AND b.b = m.atom_name)))
              ELSE false END AS listed
  FROM members m JOIN members n ON n.structure_id = m.structure_id AND n.atom_idx > m.atom_idx),
judged AS (
  SELECT *, coalesce(CAST(round(round(distance, 3) * 1000) AS BIGINT) <= 10 * reach, false) AS near FROM pairs)""") + """
SELECT structure_id, atom_idx_1, atom_idx_2, CASE WHEN near THEN 'extra' ELSE 'missing' END AS kind, distance
FROM judged WHERE near <> listed"""
