"""What the searches over vectors share: usable vectors, blocks of work, best answers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEST = "array<struct<cost:double,vec_id:bigint>>"


def usable(vector: str, allow_zero: bool = True) -> Column:
    """Neither null nor empty, all components finite, and not all zero unless allowed."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.lit(True) if allow_zero else F.exists(vector, lambda x: x != 0)
    return F.coalesce(fine & some & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def in_blocks(rows: DataFrame, queries: DataFrame, keys: list[str], rows_a_block: int,
              queries_a_block: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows and queries of each key into blocks that all meet in pairs.

    Adds ``r`` and ``q``: grouped by the keys and these, every row meets every query
    of its key exactly once, and no group is larger than a block of each.
    """
    n_rows = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_a_block).cast("int").alias("rs"))
    n_queries = queries.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / queries_a_block).cast("int").alias("qs"))
    blocks = n_rows.join(n_queries, keys)

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(name: str, n: str) -> Column:
        return F.pmod(F.xxhash64(name), F.col(n)).cast("int")

    return (rows.join(blocks, keys).withColumn("r", one("vec_id", "rs")).withColumn("q", every("qs")).drop("rs", "qs"),
            queries.join(blocks, keys).withColumn("q", one("query_id", "qs")).withColumn("r", every("rs")).drop("rs", "qs"))


def best_of_each(costs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest cost of each id, from a column per vector in the order of its id."""
    ids, first = np.unique(ids, return_index=True)
    return np.minimum.reduceat(costs, first, axis=1), ids


def best_table(query_ids: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> pa.Table:
    """A row per query with its answers as an array; infinite costs are no answers."""
    valid = np.isfinite(costs)
    offsets = np.concatenate([[0], np.cumsum(valid.sum(axis=1))]).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(costs[valid]), pa.array(ids[valid])], ["cost", "vec_id"])
    return pa.table({"query_id": pa.array(query_ids), "best": pa.ListArray.from_arrays(pa.array(offsets), structs)})


def ranked(parts: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``cost``): the k cheapest answers of all parts.

    An id that several parts found, or that has several vectors, is one answer.
    """
    merged = parts.groupBy("query_id").agg(F.flatten(F.collect_list("best")).alias("best"))
    best = F.aggregate(F.array_sort("best"), F.array().cast(BEST), lambda kept, one: F.when(
        (F.size(kept) < k) & ~F.exists(kept, lambda other: other["vec_id"] == one["vec_id"]),
        F.concat(kept, F.array(one))).otherwise(kept))
    return merged.select("query_id", F.posexplode(best).alias("at", "one")) \
        .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.cost")
