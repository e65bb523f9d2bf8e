"""Compress vectors to four bytes: each quarter is named by the nearest entry of a codebook.

The quarters are whole numbers and the codebooks are learned by averaging, so every result
is exact.  The quarters of each position are sorted along a Hilbert curve and cut into
blocks of near ones, which keep the box around them and their sum.  The distances from an
entry to the box's nearest and farthest points tell which entries can be nearest to
anything in the block; only these are compared with its members.  A block with one such
entry adds its stored sum without a look at its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are counted in this fraction of one.  Distances are exact up to components of 8192.
SCALE = 1024
LARGEST = 2**31 - 1
#: Smaller blocks leave fewer entries to compare, but each costs some overhead.
BLOCK_ROWS = 32
BOXES_AT_ONCE = 64


def finite(vector: str) -> Column:
    """Neither null nor with a component that is null or not finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors' components as whole numbers: (vector, part, component); missing ones are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), PARTS * width))
    out[np.arange(PARTS * width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * out), -LARGEST, LARGEST).astype(np.int32).reshape(len(vectors), PARTS, width)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers (``bits`` bits each) along a Hilbert curve."""
    x = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def stretches(part: np.ndarray, size: int) -> list[int]:
    """Where to cut rows into stretches of one part and at most ``size`` rows, the end included."""
    new_part = np.flatnonzero(np.diff(part, prepend=-1))
    return [at for a, b in zip(new_part, [*new_part[1:], len(part)], strict=True) for at in range(a, b, size)] + [len(part)]


def blocks_of(vectors: DataFrame, seeds: np.ndarray) -> DataFrame:
    """The quarters of all vectors in blocks of near ones, each of one position.

    ``seeds`` are some quarters, whose range fixes the cells of the curve.
    """
    width = seeds.shape[2]
    bits, axes = max(63 // width, 1), min(width, 63)
    low, high = seeds.min(axis=0), seeds.max(axis=0)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole(batch["embedding"], width)
            cells = (values - low) * float(1 << bits) / np.maximum(high - low, 1)
            cells = np.clip(cells, 0, (1 << bits) - 1).astype(np.int64)
            for part in range(PARTS):
                yield pa.record_batch({
                    "part": pa.array(np.full(len(values), part, dtype=np.int32)), "key": pa.array(hilbert_key(cells[:, part, :axes], bits)),
                    "row": batch["row"], "vec_id": batch["vec_id"], "label": batch["label"],
                    "values": pa.FixedSizeListArray.from_arrays(pa.array(values[:, part].ravel()), width).cast(pa.list_(pa.int32()))})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            part, values = batch["part"].to_numpy(), batch["values"].flatten().to_numpy().reshape(-1, width)
            cuts = np.array(stretches(part, BLOCK_ROWS), dtype=np.int32)
            starts, ends = cuts[:-1], pa.array(cuts)

            def lists(flat: np.ndarray) -> pa.Array:
                return pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), width).cast(pa.list_(pa.from_numpy_dtype(flat.dtype)))

            yield pa.record_batch({
                "part": pa.array(part[starts]), "low": lists(np.minimum.reduceat(values, starts)), "high": lists(np.maximum.reduceat(values, starts)),
                "sum": lists(np.add.reduceat(values.astype(np.int64), starts)),
                **{name: pa.ListArray.from_arrays(ends, batch[name]) for name in ("row", "vec_id", "label")},
                "values": pa.ListArray.from_arrays(pa.array(ends.to_numpy() * width), batch["values"].flatten())})

    pieces = vectors.mapInArrow(split, "part int, key long, row long, vec_id long, label string, values array<int>")
    # Many equal vectors have one key: by their rows they spread over tasks all the same.
    sorted_ = pieces.repartitionByRange("part", "key", "row").sortWithinPartitions("part", "key", "row")
    return stored(sorted_.mapInArrow(gather, "part int, low array<int>, high array<int>, sum array<long>, row array<long>, "
                                             "vec_id array<long>, label array<string>, values array<int>"), "blocks")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each box: (box, entry)."""
    to_low, to_high = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(to_low, to_high), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(to_low), np.abs(to_high)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row and its squared distance; whole numbers stay exact in doubles."""
    costs = (entries**2).sum(axis=1) - 2 * values @ entries.T
    best = costs.argmin(axis=1)
    return best, costs[np.arange(len(values)), best] + (values**2).sum(axis=1)


def members(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(block, part, members, shortlist) of each block of a batch."""
    width = books.shape[2]
    low, high = (batch[name].flatten().to_numpy().reshape(-1, width).astype(float) for name in ("low", "high"))
    values, ends = batch["values"].flatten().to_numpy().reshape(-1, width), np.cumsum([0, *np.diff(batch["values"].offsets.to_numpy()) // width])
    parts = batch["part"].to_numpy()
    cuts = stretches(parts, BOXES_AT_ONCE)
    for a, b in zip(cuts, cuts[1:], strict=False):
        for k, near in enumerate(shortlists(low[a:b], high[a:b], books[parts[a]]), start=a):
            yield k, parts[k], values[ends[k]:ends[k + 1]].astype(float), np.flatnonzero(near)


def improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean, rounded down, of the quarters nearest to it."""
    entries, width = books.shape[1:]
    as_floats = books.astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, entries, width + 1), dtype=np.int64)
        for batch in batches:
            sums = batch["sum"].flatten().to_numpy().reshape(-1, width)
            for k, part, values, short in members(batch, as_floats):
                if len(short) == 1:
                    totals[part, short[0]] += np.append(sums[k], len(values))
                    continue
                best, _ = nearest_entries(values, as_floats[part, short])
                chosen = (best == np.arange(len(short))[:, None]).astype(float)
                totals[part, short] += (chosen @ np.column_stack([values, np.ones(len(values))])).astype(np.int64)
        part, entry = np.nonzero(totals[:, :, -1])
        yield pa.record_batch({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                               "total": pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))})

    found = blocks.select("part", "low", "high", "sum", "values").mapInArrow(run, "part int, entry int, total array<long>") \
        .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(width + 1)]).alias("total"))
    books = books.copy()
    for r in found.collect():  # a row for each entry of each codebook
        books[r.part, r.entry] = np.array(r.total[:-1]) // r.total[-1]
    return books


def codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(``vec_id``, ``label``, ``code``, ``error``): the entry of each quarter, and the squared distances summed."""
    as_floats = books.astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, error = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for _, part, values, short in members(batch, as_floats):
                best, cost = nearest_entries(values, as_floats[part, short])
                entry.append(short[best])
                error.append(cost)
            sizes = np.diff(batch["row"].offsets.to_numpy())
            yield pa.record_batch({
                "part": pa.array(np.repeat(batch["part"].to_numpy(), sizes)), **{name: batch[name].flatten() for name in ("row", "vec_id", "label")},
                "entry": pa.array(np.concatenate(entry).astype(np.int32)), "error": pa.array(np.concatenate(error).astype(np.int64))})

    quarters = blocks.select("part", "low", "high", "row", "vec_id", "label", "values") \
        .mapInArrow(run, "part int, row long, vec_id long, label string, entry int, error long")
    code = F.array(*[F.max(F.when(F.col("part") == p, F.col("entry"))) for p in range(PARTS)])
    return quarters.groupBy("row", "vec_id", "label").agg(code.alias("code"), F.sum("error").alias("error")).drop("row")


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, as ``codes`` gives them, and the codebooks: (part, entry, component).

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors that are null or hold null or non-finite components are left out.  The others
    are cut into four equal parts, shorter ones and those that don't divide by four as if
    filled up with zeros.  The codebooks start from the 256 smallest ids (nulls last).
    Repeated rows are kept and count as often as they occur.  Without vectors there are
    no codes, and the codebooks are empty.
    """
    kept = vectors.filter(finite("embedding")).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"))
    width = max(-(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS), 1)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    if not first:
        return kept.select("vec_id", "label", F.array(F.lit(0)).alias("code"), F.lit(0).cast("long").alias("error")), \
            np.zeros((PARTS, 0, width), dtype=np.int64)
    seeds = whole(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width).astype(np.int64)
    blocks, books = blocks_of(kept, seeds), seeds.transpose(1, 0, 2)
    for _ in range(rounds):
        books = improved(blocks, books)
    return codes(blocks, books), books


def group_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all vectors of the same label, nulls together.

    Few labels can hold a large share of the rows each; these few meet their rows by broadcast.
    """
    coded = stored(coded, "codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_n"))
    common = F.col("_n") * 1000 >= coded.count()
    sums = stored(sums.withColumn("_common", common).withColumnRenamed("label", "_label").drop("_n"), "label-errors")
    same = F.col("label").eqNullSafe(F.col("_label"))
    few = F.broadcast(sums.filter("_common"))
    return coded.join(few, same).unionByName(coded.join(few, same, "left_anti").join(sums.filter("NOT _common"), same)) \
        .drop("_label", "_common")
