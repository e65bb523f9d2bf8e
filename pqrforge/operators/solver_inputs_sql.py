"""SQL statement restating the solver grids."""

from pqrforge.operators.enrich_sql import CONVERSION
from pqrforge.operators.sql_common import with_


def _each(template: str) -> str:
    return ", ".join(template.replace("?", axis) for axis in "xyz")


SOLVER_GRIDS_SQL = with_(*CONVERSION, f"""ends AS (
  SELECT structure_id, {_each("min(? - coalesce(radius, 0)) AS low_?, max(? + coalesce(radius, 0)) AS high_?")} FROM pqr GROUP BY structure_id)""",
                         f"sizes AS (SELECT *, {_each('greatest(high_? - low_?, 0.1) AS size_?')} FROM ends)",
                         f"fine AS (SELECT *, {_each('least(size_? + 20, 1.7 * size_?) AS fine_?')} FROM sizes)", f"""points AS (
  SELECT *, {_each("(SELECT min(n) FROM range(33, 100000, 32) r(n) WHERE fine_? <= 0.5 * (n - 1) + 0.000001) AS n_?")} FROM fine)""") + f"""
SELECT structure_id, {_each("(low_? + high_?) / 2 AS centre_?")}, {_each("1.7 * size_? AS coarse_?")}, {_each("fine_?")}, {_each("n_?")},
  n_x::DOUBLE * n_y * n_z * 200 / 1048576 AS memory_mb FROM points"""
