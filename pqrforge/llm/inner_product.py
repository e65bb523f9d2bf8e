"""Exact search for the largest inner products with cover trees.

Queries and vectors each form a cover tree: a node's children lie within half its
radius of their centres.  Both trees are searched together.  Two nodes with
centres a and b and radii r and s have no product above ab + |a|s + |b|r + rs; if
that is below the worst k-th score among the queries of the first node, no pair
below the two needs a look.

The same bound applies before any vector is sent: the tops of both trees are cells
around a few hundred centres.  The queries of a cell first search the vectors that
point their way.  Then they meet only the cells that can still improve an answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored
from pqrforge.llm.vectors import BEST, best_of_each, best_table, matrix, ranked, usable

ROWS_A_BLOCK = 1024
QUERIES_A_BLOCK = 1024

#: At most this many cells of vectors, and of queries: what is known of them stays small.
CELLS = 256

#: Nodes with this many members are not split; their members are compared at once.
LEAF = 64


@dataclass
class Node:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, centre: int = 0) -> Node:
    """The cover tree of some rows of ``points``.

    Where most children would hold a single point the data has no finer structure,
    and the node stays whole.
    """
    members = np.arange(len(points)) if members is None else members
    distance = np.linalg.norm(points[members] - points[centre], axis=1)
    node = Node(members, points[centre], float(distance.max()), [])
    if len(members) <= LEAF or node.radius == 0:
        return node
    owner, centres = np.full(len(members), -1), [centre]
    owner[distance <= node.radius / 2] = 0
    while (owner < 0).any():
        if len(centres) > len(members) // 8:
            return node
        new = members[np.flatnonzero(owner < 0)[0]]  # farther than half the radius from all centres
        near = np.linalg.norm(points[members] - points[new], axis=1) <= node.radius / 2
        owner[near & (owner < 0)] = len(centres)
        centres.append(new)
    node.children = [cover_tree(points, members[owner == i], c) for i, c in enumerate(centres)]
    return node


def product_bound(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """No product of vectors within these distances of a and b is larger."""
    return float(a @ b + np.linalg.norm(a) * b_radius + np.linalg.norm(b) * a_radius + a_radius * b_radius) * (1 + 1e-12) + 1e-6


def largest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the k largest products of each query; missing ones score -inf."""
    score = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(a: Node, b: Node) -> float:
        return product_bound(a.centre, a.radius, b.centre, b.radius)

    roots = cover_tree(queries), cover_tree(vectors)
    heap, count = [(-bound(*roots), 0, *roots)], 1
    while heap:
        limit, _, a, b = heapq.heappop(heap)
        if -limit < score[a.members, -1].min():
            continue
        if a.children or b.children:
            split_a = a.children and (not b.children or a.radius > b.radius)
            for pair in [(c, b) for c in a.children] if split_a else [(a, c) for c in b.children]:
                heapq.heappush(heap, (-bound(*pair), count, *pair))
                count += 1
            continue
        rows = b.members[np.argsort(ids[b.members])]
        product = queries[a.members] @ vectors[rows].T
        product[query_ids[a.members, None] == ids[None, rows]] = -np.inf
        cost, own = best_of_each(-product, ids[rows])
        order = np.argsort(cost, axis=1, kind="stable")[:, :k]
        both = np.concatenate([score[a.members], -np.take_along_axis(cost, order, axis=1)], axis=1)
        names = np.concatenate([best[a.members], own[order]], axis=1)
        # An id with several vectors may be in the list already: its best score counts.
        order = np.lexsort((-both, names), axis=1)
        both, names = np.take_along_axis(both, order, axis=1), np.take_along_axis(names, order, axis=1)
        both[:, 1:][names[:, 1:] == names[:, :-1]] = -np.inf
        keep = np.lexsort((names, -both), axis=1)[:, :k]
        score[a.members] = np.take_along_axis(both, keep, axis=1)
        best[a.members] = np.take_along_axis(names, keep, axis=1)
    return score, best


@dataclass
class Cell:
    """Some vectors of one length around a centre."""

    dim: int
    cell: int
    centre: np.ndarray
    radius: float
    size: int


def _in_cells(df: DataFrame, name: str, scale: float, a_block: int) -> tuple[DataFrame, list[Cell]]:
    """(``name``, ``dim``, ``vector``, ``cell``) with whole numbers, stored, and the cells.

    The centres are vectors picked by a hash of their ids, one for each block of rows up to
    ``CELLS``; lengths without a centre form one cell around zero.
    """
    df = df.filter(usable("embedding") & F.col(name).isNotNull()).select(F.col(name).cast("long").alias(name), "embedding")
    wanted = min(CELLS, -(-df.count() // a_block))
    picked = df.orderBy(F.xxhash64(name), name, "embedding").limit(wanted).collect()
    centres: dict[int, list[np.ndarray]] = {}
    for row in picked:
        centres.setdefault(len(row.embedding), []).append(np.floor(scale * np.array(row.embedding, np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                vectors = np.floor(scale * matrix(own.column(2)))
                distance = np.stack([np.linalg.norm(vectors - c, axis=1) for c in centres.get(int(dim), [np.zeros(dim)])])
                offsets = np.arange(0, vectors.size + 1, dim, dtype=np.int32)
                yield pa.record_batch([own.column(0), own.column(1), pa.ListArray.from_arrays(offsets, vectors.ravel()), pa.array(
                    distance.argmin(axis=0).astype(np.int32)), pa.array(distance.min(axis=0))], [name, "dim", "vector", "cell", "distance"])

    rows = stored(df.select(name, F.size("embedding").alias("dim"), "embedding").mapInArrow(
        run, f"{name} long, dim int, vector array<double>, cell int, distance double"), "product_cells")
    known = rows.groupBy("dim", "cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("size")).collect()
    return rows.drop("distance"), [Cell(c.dim, c.cell, centres.get(c.dim, [np.zeros(c.dim)])[c.cell], c.radius, c.size) for c in known]


Pairs = list[tuple[Cell, Cell]]


def first_pairs(asked: list[Cell], cells: list[Cell], k: int) -> Pairs:
    """Each cell of queries with one of more than k vectors, if there is one, that lies in their direction."""
    return [(a, max(same, key=lambda b: (b.size > k, a.centre @ b.centre))) for a in asked if (same := [b for b in cells if b.dim == a.dim])]


def further_pairs(asked: list[Cell], cells: list[Cell], first: Pairs, worst: dict[tuple[int, int], float]) -> Pairs:
    """The other pairs that can hold a product of at least ``worst``, the lowest k-th score so far in a cell of queries."""
    done = {(a.dim, a.cell, b.cell) for a, b in first}
    return [(a, b) for a in asked for b in cells if a.dim == b.dim and (a.dim, a.cell, b.cell) not in done
            and product_bound(a.centre, a.radius, b.centre, b.radius) >= worst[a.dim, a.cell]]


def _search(rows: DataFrame, queries: DataFrame, pairs: Pairs, k: int) -> DataFrame:
    """The best answers of each pair of cells, which are cut into blocks that all meet."""
    blocks = F.broadcast(rows.sparkSession.createDataFrame(
        [(a.dim, a.cell, b.cell, -(-a.size // QUERIES_A_BLOCK), -(-b.size // ROWS_A_BLOCK)) for a, b in pairs],
        "dim int, asked int, cell int, qs int, rs int"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(name: str, n: str) -> Column:
        return F.pmod(F.xxhash64(name), F.col(n)).cast("int")

    def search(found: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(found) or not len(queries):
            return best_table(np.empty(0, np.int64), np.empty((0, 0)), np.empty((0, 0), np.int64))
        query_ids = queries["query_id"].to_numpy()
        score, best = largest(matrix(found["vector"]), found["vec_id"].to_numpy(), matrix(queries["vector"]), query_ids, k)
        return best_table(query_ids, -score, best)

    group = ["dim", "asked", "cell", "r", "q"]
    found = rows.join(blocks, ["dim", "cell"]).withColumn("r", one("vec_id", "rs")).withColumn("q", every("qs"))
    asked = queries.withColumnRenamed("cell", "asked").join(blocks, ["dim", "asked"]) \
        .withColumn("q", one("query_id", "qs")).withColumn("r", every("rs"))
    return found.select(*group, "vec_id", "vector").groupBy(*group).cogroup(
        asked.select(*group, "query_id", "vector").groupBy(*group)).applyInArrow(search, f"query_id long, best {BEST}")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Components count as ``floor(scale * x)``, so scores are whole numbers without
    rounding errors.  ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` has
    ``query_id`` and ``embedding``; a vector with the query's own id is no answer to it.
    Null and empty vectors and those with null or non-finite components take no part,
    and only vectors of one length are compared.  Repeated rows count once, and of an id
    with several vectors the best one; rows without an id take no part.  Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.
    """
    rows, cells = _in_cells(vectors, "vec_id", scale, ROWS_A_BLOCK)
    asked, asked_cells = _in_cells(queries, "query_id", scale, QUERIES_A_BLOCK)
    first = first_pairs(asked_cells, cells, k)
    best = stored(_search(rows, asked, first, k), "products")
    last = ranked(best, k).filter(F.col("rank") == k).select("query_id", "cost")
    worst = asked.select("query_id", "dim", "cell").distinct().join(last, "query_id", "left") \
        .groupBy("dim", "cell").agg(F.max(F.coalesce("cost", F.lit(float("inf")))).alias("cost")).collect()
    further = further_pairs(asked_cells, cells, first, {(c.dim, c.cell): -c.cost for c in worst})
    return ranked(best.unionByName(_search(rows, asked, further, k)), k) \
        .select("query_id", "rank", "vec_id", (-F.col("cost")).cast("long").alias("score"))
