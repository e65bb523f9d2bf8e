"""How much of each atom's surface the solvent can reach."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.operators.space import AXES, BLOCK, in_blocks, partners

#: Radius of a water molecule, in angstrom.
PROBE = 1.4
#: Test points on each sphere: the area is then right to within about half a percent of the sphere.
POINTS = 1024
#: Pairs of spheres whose test points are compared at once.
MASKS_AT_ONCE = 4096


def sphere_points(n: int) -> np.ndarray:
    """``n`` points spread evenly over the unit sphere, along a spiral of golden angles."""
    k = np.arange(n) + 0.5
    height, turn = 1 - 2 * k / n, math.pi * (1 + math.sqrt(5)) * k
    across = np.sqrt(1 - height**2)
    return np.column_stack([across * np.cos(turn), across * np.sin(turn), height])


def hidden_points(at: np.ndarray, size: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
    """On how many of its test points each own sphere is inside another (0 for the others).

    A sphere that overlaps another gets a mask of the hidden points, one bit each, and its masks are combined.
    """
    points, hidden = sphere_points(POINTS), np.zeros((len(at), POINTS // 8), dtype=np.uint8)
    for i, j in partners(at, own, reach):
        apart = at[i] - at[j]
        overlap = np.flatnonzero(np.sqrt((apart**2).sum(axis=1)) < size[i] + size[j])
        for k in range(0, len(overlap), MASKS_AT_ONCE):
            part = overlap[k:k + MASKS_AT_ONCE]
            mine, other, way = i[part], j[part], apart[part]
            limit = (size[other] ** 2 - size[mine] ** 2 - (way**2).sum(axis=1)) / (2 * size[mine])
            masks = np.packbits(way @ points.T < limit[:, None], axis=1)
            first = np.flatnonzero(np.diff(mine, prepend=-1))  # the pairs of a sphere follow each other
            hidden[mine[first]] |= np.bitwise_or.reduceat(masks, first, axis=0)
    return np.bitwise_count(hidden).sum(axis=1, dtype=np.int64)


def exposed_surface(pqr: DataFrame, probe: float = PROBE) -> DataFrame:
    """(``structure_id``, ``out_idx``, ``sphere_area``, ``exposed_area``) for each row of the PQR table.

    An atom's sphere has its radius plus that of the probe.  What lies inside another sphere
    is hidden.  Rows without coordinates or with no radius of 0 or more have no areas and hide
    nothing; of equal spheres, only the first one counts.  A sphere meets all others that can hide
    it in its block of space, so only the spheres are shuffled, most of them once.
    """
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < double('infinity')" for c in (*AXES, "radius"))
    rows = pqr.select("structure_id", "out_idx", *AXES, F.when(F.expr(f"{usable} AND radius >= 0"), F.col("radius") + probe).alias("size"))
    reach = 2 * (rows.agg(F.max("size")).first()[0] or 1.0)

    def shares(block: pa.Table) -> pa.Table:
        at = np.column_stack([block[a].to_numpy() for a in AXES])
        size, out_idx, own = (block[c].to_numpy() for c in ("size", "out_idx", "_own"))
        order = np.lexsort((out_idx, size, *at.T))
        spheres = np.column_stack([at, size])[order]
        single = order[np.append(True, (spheres[1:] != spheres[:-1]).any(axis=1))]
        share = np.zeros(len(at))
        counts = hidden_points(at[single], size[single], np.flatnonzero(own[single]), reach)
        share[single] = 1 - counts / POINTS
        found = block.select(["structure_id", "out_idx", "size"]).append_column("share", pa.array(share))
        return found.filter(pa.array(own))

    seen = in_blocks(rows.filter("size > 0"), reach).groupBy("structure_id", *BLOCK).applyInArrow(
        shares, "structure_id string, out_idx long, size double, share double")
    alone = rows.filter("size IS NULL OR size <= 0").select("structure_id", "out_idx", "size", F.lit(0.0).alias("share"))
    area = 4 * math.pi * F.col("size") * F.col("size")
    return seen.unionByName(alone).select("structure_id", "out_idx", area.alias("sphere_area"), (area * F.col("share")).alias("exposed_area"))
