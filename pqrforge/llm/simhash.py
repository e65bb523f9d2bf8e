"""Find near copies among documents by their SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits, and
linked documents form groups.  Candidates come from the pigeonring principle.
Cut the fingerprint into m segments on a ring.  If all of it differs in at most
t bits, then somewhere on the ring starts a chain whose first l segments
differ in at most l * t / m bits, for every l.  Fingerprints that agree in
m - t segments meet in one bucket, and pairs without such a chain are dropped
before their bits are counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import stored

BITS = 64

#: Fingerprints of one bucket that are compared at a time.  Larger buckets are
#: dealt into blocks, and every pair of blocks is a piece of work of its own.
BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    line, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[:len(words) - n + 1].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in
                       zip(starts, (ends[n - 1:] - 1).tolist(), strict=True)], dtype="<u8")
    one = np.zeros(BITS, dtype=np.int64)
    for k in range(8):  # counts of each byte value say how often each bit is set
        seen = np.bincount(hashes.view(np.uint8)[k::8], minlength=256)
        one[8 * k:8 * k + 8] = seen @ ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return int(np.packbits(2 * one > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc_id``, ``fingerprint`` as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype="<u8")
            yield pa.record_batch([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def segment_bounds(segments: int) -> list[int]:
    return [round(i * BITS / segments) for i in range(segments + 1)]


def segments_for(n: int, max_bits: int) -> int:
    """Segments so many that a bucket holds few of ``n`` random fingerprints.

    A bucket's key has ``segments - max_bits`` of the segments.  Any number above
    ``max_bits`` finds all pairs; more segments mean longer keys and more buckets
    for each fingerprint.
    """
    m = max_bits + 2
    while (m - max_bits) * (BITS // m) < np.log2(max(n, 2)) and m < 2 * max_bits + 2:
        m += 1
    return m


def within_ring(a: np.ndarray, b: np.ndarray, max_bits: int, segments: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits, by the pigeonring filter first."""
    bounds, x = segment_bounds(segments), a ^ b
    differ = [np.bitwise_count((x >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)).astype(np.int16)
              for lo, hi in zip(bounds, bounds[1:], strict=False)]
    chain = np.zeros(x.shape, dtype=bool)
    for start in range(segments):
        total, holds = np.zeros(x.shape, dtype=np.int16), np.ones(x.shape, dtype=bool)
        for length in range(1, segments + 1):
            total += differ[(start + length - 1) % segments]
            holds &= segments * total <= length * max_bits
            if not holds.any():
                break
        chain |= holds
    chain[chain] = np.bitwise_count(x[chain]) <= max_bits
    return chain


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, sorted by rank, the first node that it hangs together with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct fingerprints with their ``node``.  Within a piece of
    work, all linked nodes are reported once, by a link to the smallest of them,
    so a group of n near copies gives about n links and not all its pairs.
    """
    bounds = segment_bounds(segments)
    keys = []
    for k, chosen in enumerate(combinations(range(segments), segments - max_bits)):
        mask = sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k")) \
        .select("node", "fingerprint", "k.part", "k.key")
    sizes = keyed.groupBy("part", "key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    work = keyed.join(sizes, ["part", "key"]).withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("part", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "node", "fingerprint")
    dealt = work.repartition("part", "key", "i", "j").sortWithinPartitions("part", "key", "i", "j", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def linked(columns: list[np.ndarray], last: bool) -> tuple[list[np.ndarray], pa.RecordBatch]:
            """Links of all pieces of work but the last, which may go on in the next batch."""
            change = np.any([c[1:] != c[:-1] for c in columns[:4]], axis=0)
            cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(columns[0])]])
            done = cuts if last else cuts[:-1]
            node, bits = columns[4], columns[5].view("<u8")
            found = [(node[:0], node[:0])]
            size = np.diff(done)
            pairs = done[:-1][size == 2]  # most work is a single pair: all of these at once
            near = pairs[within_ring(bits[pairs], bits[pairs + 1], max_bits, segments)]
            found.append((node[near], node[near + 1]))
            for at, n in zip(done[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
                part = bits[at:at + n]
                near_a, near_b = [], []
                for row in range(0, n, 256):
                    x, y = np.nonzero(within_ring(part[row:row + 256, None], part[None, :], max_bits, segments))
                    near_a.append(x + row)
                    near_b.append(y)
                root = _forest(n, np.concatenate(near_a), np.concatenate(near_b))
                far = np.flatnonzero(root != np.arange(n))
                found.append((node[at + root[far]], node[at + far]))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            return [c[done[-1]:] for c in columns], pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                new = [c.to_numpy() for c in batch.columns]
                new = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
                held, out = linked(new, last=False)
                yield out
        if held is not None:
            yield linked(held, last=True)[1]

    return dealt.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) with the smallest node that each linked node reaches.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node among them, and stores the new links.  It ends when all
    links lead to roots.  Nodes without links are not returned.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v")
    edges = stored(edges.distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.u", "e.v").filter("u != v").distinct()
        new = stored(small, "links")
        if not new.join(new.select(F.col("v").alias("u")).distinct(), "u", "left_semi").take(1) \
                and not new.groupBy("u").count().filter("count > 1").take(1):
            return new.select(F.col("u").alias("node"), F.col("v").alias("root")) \
                .unionByName(new.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        edges = new


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without words,
    null ones too, have fingerprint zero, which links like any other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(links(distinct, max_bits, segments_for(distinct.count(), max_bits)))
    groups = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
