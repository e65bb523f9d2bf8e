"""Pairs of nearby points, found through a grid instead of comparing all with all.

Space is cut into blocks, and a point is sent to its own block and to those that it is
within reach of.  A block then holds all partners of its own points, so its pairs are found
in one place: a large group spreads over as many tasks as it has blocks, and most points
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
BLOCK = ("_x", "_y", "_z")
#: How many times the reach a block is wide.
BLOCK_REACHES = 8
#: Candidate pairs that are compared at once.
AT_ONCE = 1 << 18


def in_blocks(points: DataFrame, reach: float) -> DataFrame:
    """``points`` once for each block within reach: ``BLOCK`` names it, ``_own`` is true in the point's own.

    Points without finite coordinates are near nothing and left out.
    """
    edge, far = F.lit(BLOCK_REACHES * reach), F.lit(reach * 1.001)  # rounding must not part a pair
    rows = points.filter(" AND ".join(f"abs({a}) < double('infinity')" for a in AXES))
    for a, b in zip(AXES, BLOCK, strict=True):
        rows = rows.withColumn(b, F.explode(F.sequence(F.floor((F.col(a) - far) / edge), F.floor((F.col(a) + far) / edge))))
    own = [F.col(b) == F.floor(F.col(a) / edge) for a, b in zip(AXES, BLOCK, strict=True)]
    return rows.withColumn("_own", own[0] & own[1] & own[2])


def partners(at: np.ndarray, own: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of own points and the other points at most ``reach`` away.

    The pairs of a point come together, and the points in turn, some at a time.
    """
    if not len(own):
        return
    cell = np.floor((at - at.min(axis=0)) / (reach * 1.001)).astype(np.int64) + 1
    _, wide, deep = cell.max(axis=0) + 2
    number = (cell[:, 0] * wide + cell[:, 1]) * deep + cell[:, 2]
    order = np.argsort(number, kind="stable")
    # Cells that differ by one in the last axis have successive numbers.
    middle = number[own][:, None] + np.array([(dx * wide + dy) * deep for dx, dy in product((-1, 0, 1), repeat=2)])
    first, last = np.searchsorted(number[order], middle - 1), np.searchsorted(number[order], middle + 1, side="right")
    total = np.cumsum((last - first).sum(axis=1))
    starts = np.flatnonzero(np.diff(total // AT_ONCE, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(own)], strict=True):
        size = (last[a:b] - first[a:b]).ravel()
        i = np.repeat(np.repeat(own[a:b], middle.shape[1]), size)
        j = order[np.arange(size.sum()) + np.repeat(first[a:b].ravel() - np.cumsum(size) + size, size)]
        near = (i != j) & (((at[i] - at[j]) ** 2).sum(axis=1) <= (reach * 1.001) ** 2)
        yield i[near], j[near]


def near_pairs(points: DataFrame, group: str, key: str, reach: float, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of points of one group at most ``reach`` apart, each pair once.

    ``points`` has ``group``, ``key`` (unique in its group) and ``x``, ``y``, ``z``; points
    without a coordinate are near nothing.  Returns ``group``, the key and the columns
    ``keep`` of both points with _1 and _2 appended (the smaller key first), and ``distance``.
    """
    columns = list(dict.fromkeys([key, *keep]))
    placed = in_blocks(points.select(group, *dict.fromkeys([*columns, *AXES])), reach)
    schema = placed.select(group, *[F.col(c).alias(f"{c}_{n}") for c in columns for n in (1, 2)], F.lit(0.0).alias("distance")).schema
    names = schema.fieldNames()

    def pairs(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        at, keys = np.column_stack([block[a].to_numpy() for a in AXES]), block[key].to_numpy()
        found = []
        for i, j in partners(at, np.flatnonzero(block["_own"].to_numpy()), reach):
            # Both points' own blocks see the pair; that of the smaller key gives it.
            apart = at[i] - at[j]
            distance = np.sqrt(apart[:, 0] * apart[:, 0] + apart[:, 1] * apart[:, 1] + apart[:, 2] * apart[:, 2])
            kept = (distance <= reach) & (keys[i] < keys[j])
            found.append((i[kept], j[kept], distance[kept]))
        i, j, distance = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2 + (np.zeros(0),)
        return pa.table([block[group].take(i), *[block[c].take(k) for c in columns for k in (i, j)], pa.array(distance)], names)

    return placed.groupBy(group, *BLOCK).applyInArrow(pairs, schema)
