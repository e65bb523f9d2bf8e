"""Solver input files: a grid that fits each structure, and the memory that it takes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.operators.space import AXES

#: Grids have one point more than a multiple of this.
GRID_STEP = 32


@dataclass(frozen=True)
class GridRules:
    """The coarse grid is ``coarse_factor`` times the structure; the fine one has ``margin`` more
    than the structure and points at most ``spacing`` apart (angstrom)."""

    coarse_factor: float = 1.7
    margin: float = 20.0
    spacing: float = 0.5
    bytes_per_point: int = 200
    smallest: float = 0.1


def solver_grids(pqr: DataFrame, rules: GridRules = GridRules()) -> DataFrame:
    """Per structure: its centre, the lengths of both grids, the points of the fine one and its memory.

    Each atom reaches as far as its radius; one without a radius counts as a point.
    """
    radius = F.coalesce("radius", F.lit(0.0))
    ends = pqr.groupBy("structure_id").agg(*[f for a in AXES for f in (
        F.min(F.col(a) - radius).alias(f"_low_{a}"), F.max(F.col(a) + radius).alias(f"_high_{a}"))])

    def per_axis(name: str, value) -> dict[str, Column]:
        return {f"{name}_{a}": value(a) for a in AXES}

    sized = ends.withColumns(per_axis("_size", lambda a: F.greatest(F.col(f"_high_{a}") - F.col(f"_low_{a}"), F.lit(rules.smallest)))
                             | per_axis("centre", lambda a: (F.col(f"_low_{a}") + F.col(f"_high_{a}")) / 2))
    grids = sized.withColumns(per_axis("coarse", lambda a: F.col(f"_size_{a}") * rules.coarse_factor))
    grids = grids.withColumns(per_axis("fine", lambda a: F.least(F.col(f"_size_{a}") + rules.margin, F.col(f"coarse_{a}"))))
    # An excess of less than a millionth comes from rounding and adds no points.
    steps = per_axis("n", lambda a: GRID_STEP * F.greatest(F.ceil((F.col(f"fine_{a}") - 1e-6) / (rules.spacing * GRID_STEP)), F.lit(1)) + 1)
    points = grids.withColumns(steps)
    memory = F.col("n_x").cast("double") * F.col("n_y") * F.col("n_z") * rules.bytes_per_point / 2**20
    return points.select("structure_id", *[f"{name}_{a}" for name in ("centre", "coarse", "fine") for a in AXES],
                         *[F.col(f"n_{a}").cast("bigint").alias(f"n_{a}") for a in AXES], memory.alias("memory_mb"))


def input_lines(grids: DataFrame, pqr_files: DataFrame) -> DataFrame:
    """(``structure_id``, ``line_no``, ``line``): the input file of each structure.

    ``pqr_files`` has the ``path`` of each ``structure_id``.  The solver focuses from the
    coarse grid on the fine one and solves the linearised equation.
    """

    def lengths(keyword: str, name: str) -> Column:
        return F.format_string(f"    {keyword} %.4f %.4f %.4f", *[f"{name}_{a}" for a in AXES])

    lines = ["read", F.concat(F.lit("    mol pqr "), "path"), "end", "elec", "    mg-auto", F.format_string("    dime %d %d %d", "n_x", "n_y", "n_z"),
             lengths("cglen", "coarse"), lengths("fglen", "fine"), lengths("cgcent", "centre"), lengths("fgcent", "centre"), "    mol 1", "    lpbe",
             "    bcfl sdh", "    pdie 2.0", "    sdie 78.54", "    srfm smol", "    chgm spl2", "    sdens 10.0", "    srad 1.4", "    swin 0.3",
             "    temp 298.15", "    calcenergy total", "    calcforce no", "end", "quit"]
    texts = F.array(*[F.lit(line) if isinstance(line, str) else line for line in lines])
    return grids.join(pqr_files, "structure_id").select("structure_id", F.posexplode(texts).alias("line_no", "line"))
