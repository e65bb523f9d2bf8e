"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns a unit vector; the signed axis nearest to it is its bucket.  Each table has
its own rotation.  A query looks into the buckets of its nearest axes in every
table, and all vectors found there are compared exactly.  Where that gives too few
answers, the query is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored
from pqrforge.llm.vectors import BEST, best_of_each, best_table, in_blocks, matrix, ranked, usable

TABLES = 6

#: The share of a table's buckets that a query looks into.
PROBED = 0.1875

ROWS_A_BLOCK = 512
QUERIES_A_BLOCK = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the width is a power of 2."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors, padded with zeros to a power of 2, after the table's rotation."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that no square over- or underflows
    x[:, :vectors.shape[1]] = vectors / largest
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng(table)
    for _ in range(3):
        x = hadamard(x * signs.choice([-1.0, 1.0], width))
    return x


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes nearest to each vector, nearest first."""
    x = rotated(vectors, table)
    return np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :probes]


def _in_buckets(vectors: DataFrame, name: str, tables: int, probed: float | None) -> DataFrame:
    """A row for each bucket that a vector lies in (or, if ``probed``, looks into)."""
    schema = vectors.select(name, "dim", F.lit(0).alias("part"), F.lit(0).alias("bucket"), "vector").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.take(pa.array(np.flatnonzero(dims == dim)))
                values = matrix(part.column("vector"))
                probes = 1 if probed is None else max(1, round(probed * 2 * (1 << (int(dim) - 1).bit_length())))
                for table in range(tables):
                    found = buckets(values, table, probes)
                    rows = part.take(pa.array(np.repeat(np.arange(len(part)), found.shape[1])))
                    n = len(rows)
                    yield pa.record_batch([rows.column(name), rows.column("dim"), pa.array(np.full(n, table, np.int32)),
                                           pa.array(found.ravel().astype(np.int32)), rows.column("vector")], schema.names)

    return vectors.select(name, "dim", "vector").mapInArrow(run, schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    A query has fewer answers only if there are fewer other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` has ``query_id`` and
    ``embedding``; a vector with the query's own id is no answer to it.  Null, empty and
    zero vectors and those with null or non-finite components take no part, and only
    vectors of one length are compared.  Repeated rows count once, and of an id with
    several vectors the nearest one; rows without an id take no part.  Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the exact distance; ties go to the smaller ``vec_id``.
    """
    def clean(df: DataFrame, name: str) -> DataFrame:
        return df.filter(usable("embedding", allow_zero=False) & F.col(name).isNotNull()).select(
            F.col(name).cast("long").alias(name), F.size("embedding").alias("dim"), F.col("embedding").alias("vector"))

    vectors, queries = clean(vectors, "vec_id"), clean(queries, "query_id")

    def compare(found: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(found) or not len(queries):
            return best_table(np.empty(0, np.int64), np.empty((0, 0)), np.empty((0, 0), np.int64))
        found = found.sort_by("vec_id")
        ids, x = found["vec_id"].to_numpy(), matrix(found["vector"])
        query_ids, q = queries["query_id"].to_numpy(), matrix(queries["vector"])
        costs, best = [], []
        for at in range(0, len(q), 64):
            distance = np.sqrt(((q[at:at + 64, None] - x[None]) ** 2).sum(axis=2))
            distance[query_ids[at:at + 64, None] == ids[None]] = np.inf
            distance, own = best_of_each(distance, ids)
            order = np.argsort(distance, axis=1, kind="stable")[:, :k]
            costs.append(np.take_along_axis(distance, order, axis=1))
            best.append(own[order])
        return best_table(query_ids, np.concatenate(costs), np.concatenate(best))

    def search(rows: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
        rows, asked = in_blocks(rows, asked, keys, ROWS_A_BLOCK, QUERIES_A_BLOCK)
        group = [*keys, "r", "q"]
        parts = rows.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(compare, f"query_id long, best {BEST}")
        return ranked(parts, k).withColumnRenamed("cost", "score")

    found = stored(search(stored(_in_buckets(vectors, "vec_id", tables, None), "vector-buckets"),
                          stored(_in_buckets(queries, "query_id", tables, probed), "query-buckets"),
                          ["dim", "part", "bucket"]), "neighbours")
    full = found.filter(F.col("rank") == k).select("query_id")
    short = stored(queries.join(full, "query_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(search(vectors, short, ["dim"]))
