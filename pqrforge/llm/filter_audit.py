"""How text filters interact: what each one removes in every order of applying them.

A document's outcome of five filters is one of 2 x 2 x 2 x 2 x 2 cells.  Spark counts
the documents of each part of the corpus in each cell; whatever an order of the filters
does to that part follows from these counts alone.  Each step is a contraction of the
part's tensor that selects pass, fail or all along each filter's axis.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filters: few words, few different words, many capitals, unusual characters, copies.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
UNUSUAL = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

ORDERS = ["".join(order) for order in permutations(FILTERS)]
ALL, PASS, FAIL = (1, 1), (1, 0), (0, 1)

#: What is counted in each cell: all documents, those of good quality, toxic ones.
MEASURES = ["n", "good", "toxic"]
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text: bytes) -> int:
    """The filters that a text fails, but for copies: bit k stands for the k-th filter."""
    words = text.split()  # bytes are split at ASCII white space only
    code_points = len(text) if text.isascii() else len(text.decode(errors="replace"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * code_points) << 2
            | (len(text.translate(None, UNUSUAL)) < len(text)) << 3)


def checked(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``part``, ``fails``, ``digest``) of each document; the digest stands for its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": batch["part"],
                "fails": pa.array([failures(t) for t in texts], pa.int32()),
                "digest": pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, part string, fails int, digest binary")


def cell_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``part``, ``cell``, ``n``, ``good``, ``toxic``): the documents of each part by the filters they fail.

    All documents are first counted as copies; the first of each text then moves to the
    cell of those that aren't.  So no group of copies comes together in one task.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    row = ["part", "fails", "good", "toxic"]
    copy = 1 << FILTERS.index("E")
    # One text under one id, however often repeated, is no copy of itself.
    rows = checked(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]) \
        .groupBy("digest", "doc_id", *row).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *row, "n"))
    firsts = rows.groupBy("digest").agg(first.alias("first")).select(*[f"first.{c}" for c in (*row, "n")])
    moved = F.explode(F.array(F.struct(F.col("fails").alias("cell"), F.col("n").alias("n")),
                              F.struct((F.col("fails") + copy).alias("cell"), (-F.col("n")).alias("n"))))
    counted = rows.select("part", (F.col("fails") + copy).alias("cell"), "good", "toxic", "n").unionByName(
        firsts.select("part", "good", "toxic", moved.alias("to")).select("part", "to.cell", "good", "toxic", "to.n"))
    return counted.groupBy("part", "cell").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def contract(tensor: np.ndarray, selections: list[list[tuple[int, int]]]) -> np.ndarray:
    """The counts that each selection leaves: a row per selection, a column per measure.

    ``tensor`` has an axis for the measures and one of pass and fail for each filter; a
    selection says for each filter which of the two counts.
    """
    chosen = np.array(selections, dtype=np.int64)
    return np.einsum("mabcde,sa,sb,sc,sd,se->sm", tensor, *chosen.transpose(1, 0, 2))


def selections(order: str, step: int) -> dict[str, list[tuple[int, int]]]:
    """For the filter at ``step`` (from 0) of ``order``, what each result selects along the axes."""
    earlier, now = order[:step], order[step]

    def select(chosen: dict[str, tuple[int, int]]) -> list[tuple[int, int]]:
        return [chosen.get(f, ALL) for f in FILTERS]

    passed = dict.fromkeys(earlier, PASS)
    return {"kept": select(passed | {now: PASS}), "removed": select(passed | {now: FAIL}), "failing": select({now: FAIL}),
            "unique_fails": select(dict.fromkeys(FILTERS, PASS) | {now: FAIL})}


STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
CHOSEN = {name: [selections(*at)[name] for at in STEPS] for name in selections(ORDERS[0], 0)}


def steps_of(tensor: np.ndarray) -> pd.DataFrame:
    """What each step of each order does to a part, given its counts by measure and filter."""
    found = {name: contract(tensor, chosen) for name, chosen in CHOSEN.items()}
    table = pd.DataFrame({"filter_order": [o for o, _ in STEPS], "step": [k + 1 for _, k in STEPS],
                          "kept": found["kept"][:, 0], "removed": found["removed"][:, 0],
                          "redundant": found["failing"][:, 0] - found["removed"][:, 0], "unique_fails": found["unique_fails"][:, 0],
                          "good_lost": found["removed"][:, 1], "toxic_lost": found["removed"][:, 2]})
    table["shapley"] = table.groupby([o[k] for o, k in STEPS])["removed"].transform("sum")
    return table


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``part``, ``filter_order``, ``step``, results): each step of all 120 orders in each part.

    The parts are the languages; a null one counts as an empty string, and a null text as
    an empty text.  ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  Of equal texts, the
    one with the smallest id is no copy, nor are repeated rows of it; rows without an id
    come last.  Documents without labels count as neither good nor toxic.  An empty table
    gives no parts.
    """

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        flat = np.zeros((len(MEASURES), 1 << len(FILTERS)), dtype=np.int64)
        flat[:, cells["cell"]] = cells[MEASURES].to_numpy().T
        # The first filter has the lowest bit, so it is the last axis of the reshaped counts.
        tensor = flat.reshape(-1, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
        return steps_of(tensor).assign(part=cells["part"].iloc[0])

    results = ", ".join(f"{c} long" for c in STEP_COLUMNS)
    return cell_counts(docs, labels).groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {results}")
