"""Mix sources of documents to target weights by pivotal dependent rounding.

Every document of a source should occur equally often, say 0.7 times.  Rounding
each on its own would miss the source's target by luck.  Here one document is
rounded at random and what that adds or takes is moved to or from its partners,
until one of them becomes whole, so the words of a source keep their sum.  Each
group of documents leaves at most one fraction; fractions of many groups meet in
the next level of a tree, and only its root rounds without a partner.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2

#: Documents that are rounded together, and fractions that meet in the tree.
GROUP = 2000

#: Documents among which a rounding is made up for, at least.
PARTNERS = 16

#: Less than this many words is a rounding error.
TINY = 1e-6

WHITE_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """The words that each source should give: ``target`` beside ``source`` and ``source_size``.

    ``sizes`` has one row per source.  Sources get ``weights`` in turn, in the order of
    their names, null last, and share ``share`` times all words.  None gives more than
    ``most_copies`` times its own; what exceeds that is shared among the others.

    With the sources in the order in which they reach their limit, the level up to
    which all are filled is the highest of those that each prefix of full ones gives.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    s = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")) \
        .withColumn("limit", most_copies * F.col("source_size").cast("double"))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    all_sources = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", (share * F.sum("source_size").over(all_sources) - before) / left)
    s = s.withColumn("level", F.max("level").over(all_sources))
    return s.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def pivot(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round the fractions ``part`` so that sum(size * part) stays; one may remain.

    Large documents come first, so that the one that remains is small.  In each step
    the first open document becomes whole, up or down by lot, and its partners, the
    open ones after it, give or take the words in proportion to what they can.
    """
    open_ = np.flatnonzero((part > 0) & (part < 1) & (size > 0))
    s, p, lots = size[open_].astype(float), part[open_].astype(float), rng.random(len(open_))
    for i in range(len(s) - 1):
        partners = PARTNERS
        while True:
            t, q = s[i + 1:i + 1 + partners], p[i + 1:i + 1 + partners]
            held, room = float(t @ q), float(t @ (1 - q))
            if held >= s[i] and room >= s[i] or len(t) < partners:
                break
            partners *= 2
        up, down = min(s[i] * (1 - p[i]), held), min(s[i] * p[i], room)
        if max(up, down) < TINY:
            continue
        if lots[i] * (up + down) < down:
            p[i] += up / s[i]
            q *= 1 - up / max(held, TINY)
        else:
            p[i] -= down / s[i]
            q += (1 - q) * down / max(room, TINY)
    p[s * p < TINY] = 0
    p[s * (1 - p) < TINY] = 1
    out = part.astype(float)
    out[open_] = p
    return out


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
        seed: int = 0) -> DataFrame:
    """How often each document occurs in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``.  Runs agree for one seed.  Documents without words have no copies.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")),
                   "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_copies)
    targets = targets.join(sources.select(F.col("source").alias("name"), "n"), F.col("source").eqNullSafe(F.col("name"))) \
        .select("name", "source_size", "target", F.ceil(F.col("n") / GROUP).alias("groups"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("copies"), (rate - F.floor(rate)).alias("part"),
        F.pmod(F.xxhash64("doc_id"), "groups").alias("group"), "groups")
    done, level = [], 0

    def settle(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng(xxhash.xxh64_intdigest(repr((seed, *map(str, key))).encode()))
        part = pivot(pdf["size"].to_numpy(), pdf["part"].to_numpy(), rng)
        if pdf["groups"].iloc[0] == 1:
            part = np.round(part)
        return pdf.assign(copies=pdf["copies"] + (part == 1), part=np.where(part == 1, 0.0, part))

    while True:
        rows = stored(rows.groupBy("source", "group", "groups", F.lit(level).alias("level"))
                      .applyInPandas(settle, rows.schema), "mix-level")
        done.append(rows.filter("part = 0"))
        rows, level = rows.filter("part > 0"), level + 1
        if rows.isEmpty():
            break
        rows = rows.withColumn("groups", F.ceil(F.col("groups") / GROUP)).withColumn("group", F.pmod("group", "groups"))
    return reduce(DataFrame.unionByName, done).select("doc_id", "size", "source_size", "target", "copies")
