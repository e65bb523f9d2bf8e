"""Cut a corpus into shards of nearly equal size that never split a group of equal texts.

The groups are put in an order, and each shard is a stretch of it.  The smallest feasible
capacity of a shard is found by binary search: a capacity is feasible if filling shard
after shard, each as full as the next group allows, places everything.

The order is that of the texts' digests, but for the few groups that are large against a
shard: they are dealt evenly and stand where a shard begins, so that small groups fill
what they leave.  A group of more than a fair share gets a shard of its own.

The driver sees runs of consecutive groups, a few thousand in all: the groups whose
digests begin alike.  A run at which a shard could end is replaced by its parts until
single groups decide, so the capacity is the smallest one for the groups themselves.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored
from pqrforge.operators.scans import sequence_number

#: A group is large from this part of a shard on: there are at most so many for each shard.
LARGE_PART = 200
#: Digits of the digests by which groups form runs at first, and how many more open a run.
DIGITS, MORE_DIGITS = 3, 2
#: Rows of a shard are numbered in this many parts.
SLOT_PARTS = 4096


@dataclass
class Run:
    """Consecutive groups: their bytes and number, and the digits that their digests begin with.

    A large group stands alone, with its whole digest.
    """

    start: str
    size: int
    groups: int = 1
    large: bool = False


def fill(up_to: list[int], capacity: int, shards: int) -> list[int]:
    """How many runs precede each shard's end, filled in turn; ``up_to`` has the bytes before each run."""
    ends = [0]
    for _ in range(shards):
        ends.append(bisect_right(up_to, up_to[ends[-1]] + capacity) - 1)
    return ends[1:]


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which the sizes, kept in order, fit into the shards."""
    up_to = [0, *accumulate(sizes)]
    low, high = -(-up_to[-1] // shards), up_to[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(up_to, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def undecided(sizes: list[int], runs: list[Run], shards: int) -> list[Run]:
    """The runs that must be opened to know whether a smaller capacity than now would do.

    None are left once each shard, filled to just below the capacity, ends before a single group.
    """
    up_to, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    below = fill(up_to, capacity - 1, shards)
    coarse = max((runs[k].size for k in below if k < len(runs) and runs[k].groups > 1), default=0)
    if not coarse:
        return []
    near = zip(fill(up_to, capacity - coarse, shards), fill(up_to, capacity, shards), strict=True)
    places = {k for low, high in near for k in range(low, min(high + 1, len(runs)))} | set(below)
    return [runs[k] for k in sorted(places) if k < len(runs) and runs[k].groups > 1]


def runs_of(groups: DataFrame, opened: list[Run] | None = None) -> list[Run]:
    """The runs of all groups, or those that the opened ones consist of, in order."""
    if opened is None:
        start = F.substring("digest", 1, DIGITS)
    else:
        start = F.coalesce(*[F.when(F.col("digest").startswith(r.start), F.substring("digest", 1, len(r.start) + MORE_DIGITS))
                             for r in opened])
    found = groups.groupBy(start.alias("start")).agg(F.sum("bytes").alias("size"), F.count(F.lit(1)).alias("n"))
    return sorted((Run(r.start, r.size, r.n) for r in found.filter("start IS NOT NULL").collect()), key=lambda r: r.start)


def with_large(runs: list[Run], large: list[Run], shards: int) -> list[Run]:
    """The runs with the large groups among them: dealt evenly, each deal where its shard should begin."""
    deals: list[list[Run]] = [[] for _ in range(shards)]
    for group in large:  # the largest first, each to the emptiest deal
        min(deals, key=lambda deal: sum(r.size for r in deal)).append(group)
    deals.sort(key=lambda deal: -sum(r.size for r in deal))
    held, up_to = [sum(r.size for r in deal) for deal in deals], [0, *accumulate(r.size for r in runs)]
    # What small groups fill the deals up to: those that hold more get none.
    level = next(level for k in range(len(held)) if (level := (up_to[-1] + sum(held[k:])) / (shards - k)) >= held[k])
    begins = [0, *accumulate(max(level - h, 0) for h in held)]
    out: list[Run] = []
    for deal, begin, end in zip(deals, begins, begins[1:], strict=False):
        out += deal + runs[bisect_left(up_to, begin):bisect_left(up_to, end)]
    return out + runs[bisect_left(up_to, begins[-1]):]


def shards_of(groups: DataFrame, shards: int) -> tuple[dict[str, int], list[str]]:
    """The shard of each large group, and where in the order of digests the shards of small ones end.

    ``groups`` has ``digest`` and ``bytes``; the ends are in order, one for each shard that has small groups after it.
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") * shards * LARGE_PART >= total
    large = sorted((Run(r.digest, r.bytes, large=True) for r in groups.filter(is_large).collect()), key=lambda r: (-r.size, r.start))
    small = groups.filter(~is_large)
    placed, left = {}, shards
    while left > 1 and large and large[0].size * left >= total:
        left -= 1
        total -= large[0].size
        placed[large.pop(0).start] = left
    runs = with_large(runs_of(small), large, left)
    while runs and (opened := undecided([r.size for r in runs], runs, left)):
        parts = runs_of(small, opened)
        held = {r.start: [p for p in parts if p.start.startswith(r.start)] for r in opened}
        runs = [part for r in runs for part in (held.get(r.start, [r]) if not r.large else [r])]
    sizes = [r.size for r in runs]
    ends = fill([0, *accumulate(sizes)], smallest_capacity(sizes, left), left)
    placed |= {r.start: bisect_right(ends, k) for k, r in enumerate(runs) if r.large}
    before = [[r.start for r in runs[:end] if not r.large] for end in ends[:-1]]
    # "g" follows every digit of a digest, so all that begin with the last run's digits come before it.
    return placed, [starts[-1] + "g" if starts else "" for starts in before]


def shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``): the place of each document.

    ``size`` is the length of the text in bytes, plus one; a null text counts as an empty
    one.  Equal texts share a shard.  ``slot`` numbers the rows of a shard from 0.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.  Repeated rows are kept, each
    with a slot of its own, as are rows without an id.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("digest")), "texts")
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "text-groups")
    large, ends = shards_of(groups, shards)
    named = rows.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(large)), "map<string,int>")).alias("digest", "_large"))
    by_order = sum((F.when(F.col("digest") > end, 1).otherwise(0) for end in ends), F.lit(0))
    placed = rows.join(F.broadcast(named), "digest", "left").withColumn("shard", F.coalesce("_large", by_order)) \
        .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)))
    return sequence_number(placed, ["shard"], ["_part"], ["doc_id"], "slot", start=0) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")
