"""Order-dependent numbering and running aggregates that survive hot keys.

A plain ``row_number().over(Window.partitionBy(file))`` sends every row of a
file to one task; one solvated structure can hold a large share of all rows.
These helpers work in two levels instead:

1. rows are cut into ordered *chunks* (for line-numbered files, ``line_no``
   divided by a chunk size), and a small table of per-chunk totals is built
   with a partial (map-side) aggregation;
2. a window over that small table carries each chunk's preceding total, which
   is joined back on the chunk key, and a window per chunk finishes the job.

No task ever holds more than one chunk, and the only per-file window runs
over one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per chunk.  Big enough that ordinary files form a single chunk,
#: small enough that a chunk sorts comfortably inside one task.
CHUNK_ROWS = 1 << 18


def chunk_rows() -> int:
    """The current chunk size (read at plan time, so it can be tuned per session)."""
    return CHUNK_ROWS


def chunk_of(order: Column | str, size: int | None = None) -> Column:
    o = F.col(order) if isinstance(order, str) else order
    return F.floor(o / F.lit(size or chunk_rows())).cast("bigint")


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str, never_null: bool):
    """After a join by plain equality, the rows are already dealt for windows over these columns."""
    return [left[c] == right[prefix + c] if never_null else left[c].eqNullSafe(right[prefix + c]) for c in cols]


def sequence_number(df: DataFrame, keys: Sequence[str], chunk_cols: Sequence[str],
                    order_cols: Sequence[Column | str], out: str, start: int = 1,
                    distinct_on: str | None = None, never_null: bool = False) -> DataFrame:
    """Number the rows of each ``keys`` group in the order (chunk_cols, order_cols).

    ``chunk_cols`` must already exist in ``df`` and be ordered consistently
    with the full order, so the numbering equals
    ``row_number() over (partition by keys order by chunk_cols, order_cols)``
    plus ``start - 1``.  ``order_cols`` must break every tie within a chunk.
    With ``never_null``, which promises that no key or chunk is NULL, rows are shuffled once.

    With ``distinct_on`` (a column that ``order_cols`` starts with), rows
    equal in it are copies: each value is numbered once and only its first
    row is kept, so de-duplication costs no extra shuffle or sort.
    """
    keys, chunk_cols = list(keys), list(chunk_cols)
    group = keys + chunk_cols
    n = F.countDistinct(distinct_on) if distinct_on else F.count(F.lit(1))
    counts = df.groupBy(*group).agg(n.alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = counts.select(
        *[F.col(c).alias("_c_" + c) for c in group],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    joined = df.join(carry, _same(df, carry, group, "_c_", never_null), "inner")
    joined = joined.drop(*["_c_" + c for c in group])
    within = Window.partitionBy(*group).orderBy(*order_cols)
    if distinct_on:
        previous = F.lag(distinct_on).over(within)
        numbered = joined.withColumns({
            out: (F.col("_carry") + F.dense_rank().over(within) + F.lit(start - 1)).cast("bigint"),
            "_first": previous.isNull() | (previous != F.col(distinct_on))})
        return numbered.filter(F.col("_first")).drop("_carry", "_first")
    return joined.withColumn(
        out, (F.col("_carry") + F.row_number().over(within) + F.lit(start - 1)).cast("bigint")
    ).drop("_carry")


def line_sequence(df: DataFrame, keys: Sequence[str], order: str, out: str,
                  start: int = 1, size: int | None = None) -> DataFrame:
    """``sequence_number`` for rows ordered by one unique integer column."""
    staged = df.withColumn("_chunk", chunk_of(order, size))
    return sequence_number(staged, keys, ["_chunk"], [F.col(order)], out, start).drop("_chunk")


def running(df: DataFrame, keys: Sequence[str], order: str,
            specs: dict[str, tuple[str, Column]], size: int | None = None, rank: str | None = None,
            never_null: bool = False) -> DataFrame:
    """Inclusive running aggregates over ``order`` within ``keys``.

    ``specs`` maps an output name to ``(kind, column)`` with kind ``sum``
    (NULLs count as nothing), ``max`` or ``last`` (the latest non-NULL value).
    With ``never_null``, which promises that no key or ``order`` is NULL, rows are shuffled once.

    With ``rank``, rows equal in ``order`` are copies: only one is kept, and the column
    ``rank`` numbers the values of ``order`` within their chunk from 1.
    """
    keys = list(keys)
    group = keys + ["_chunk"]
    staged = df.withColumn("_chunk", chunk_of(order, size))
    staged = staged.withColumns({f"_v_{name}": value for name, (_, value) in specs.items()})

    per_chunk = []
    for name, (kind, _) in specs.items():
        v = F.col(f"_v_{name}")
        if kind == "sum":
            per_chunk.append(F.sum(v).alias(f"_k_{name}"))
        elif kind == "max":
            per_chunk.append(F.max(v).alias(f"_k_{name}"))
        elif kind == "last":
            per_chunk.append(F.max(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))
                             .alias(f"_k_{name}"))
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
    chunks = staged.groupBy(*group).agg(*per_chunk)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (kind, _) in specs.items():
        k = F.col(f"_k_{name}")
        if kind == "sum":
            carried.append(F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_p_{name}"))
        elif kind == "max":
            carried.append(F.max(k).over(before).alias(f"_p_{name}"))
        else:
            carried.append(F.max(k).over(before).getField("v").alias(f"_p_{name}"))
    carry = chunks.select(*[F.col(c).alias("_c_" + c) for c in group], *carried)
    joined = staged.join(carry, _same(staged, carry, group, "_c_", never_null), "inner")
    joined = joined.drop(*["_c_" + c for c in group])

    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    outputs = {}
    for name, (kind, _) in specs.items():
        v, p = F.col(f"_v_{name}"), F.col(f"_p_{name}")
        if kind == "sum":
            outputs[name] = p + F.coalesce(F.sum(v).over(upto), F.lit(0))
        elif kind == "max":
            outputs[name] = F.greatest(p, F.max(v).over(upto))
        else:
            outputs[name] = F.coalesce(F.last(v, ignorenulls=True).over(upto), p)
    if rank:
        ordered = Window.partitionBy(*group).orderBy(order)
        outputs |= {rank: F.dense_rank().over(ordered), "_previous": F.lag(order).over(ordered)}
    result = joined.withColumns(outputs)
    if rank:
        result = result.filter(F.col("_previous").isNull() | (F.col("_previous") != F.col(order))).drop("_previous")
    return result.drop("_chunk", *[f"_v_{n}" for n in specs], *[f"_p_{n}" for n in specs])
