"""Pack tokenized documents into training sequences of a fixed length.

Every document becomes token ids and an end mark.  Documents longer than a
sequence are cut, all others stay whole.  The pieces are placed by the
sum-of-squares rule: each piece goes where the sum over all gaps g of
(open sequences with gap g) squared becomes smallest.  That keeps a supply of
gaps of every size, so few sequences stay partly empty.  A new sequence is opened
only for a piece that fits into no open one.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k"

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder ``TOKENIZER_DIR``.

    The path has no ending: the vocabulary lies there as ``.json`` and, with the
    same ids, as ``.tiktoken`` ranks.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextTokenizer:
    """Token ids of whole texts.

    The ranks give the same ids as the vocabulary file several times faster.
    Only texts with the written form of a special token, which stands for its
    special id, need the file's own tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding(
            "texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.full = Tokenizer.from_file(path + ".json")
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.plain(text)


_TOKENIZERS: dict[str, TextTokenizer] = {}


def _tokenizer(path: str) -> TextTokenizer:
    """One tokenizer a worker process, kept from task to task."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = TextTokenizer(path)
    return _TOKENIZERS[path]


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def cut_batches(batches: Iterator[pa.RecordBatch], tokenizer: TextTokenizer, capacity: int, end_id: int,
                with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of (``doc_id``, ``text``) batches; see ``token_pieces``."""
    names, types = ("doc_id", "piece", "start", "length"), (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    last, ids, places, sums = None, None, [], []
    for batch in batches:
        rows, parts, crcs = [], [], []
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = value.as_py()
            # Mixed corpora repeat a document in successive rows; its tokens are found once.
            if ids is None or text != last:
                last, ids = text, np.array([*tokenizer.ids(text or ""), end_id], dtype="<u4")
                places = cut(len(ids), capacity)
                sums = [zlib.crc32(ids[start:start + length]) for start, length in places]
            rows += [(doc_id, piece, *place) for piece, place in enumerate(places)]
            crcs += sums
            parts.append(ids)
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            found = dict(zip(names, columns, strict=True)) | {"ids_crc32": pa.array(crcs, pa.int64())}
            if with_ids:  # a document's pieces follow each other, so all ids in a row are the lists' values
                ends = np.cumsum([0, *(length for *_, length in rows)], dtype=np.int32)
                found["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int32)))
            yield pa.record_batch(found)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut those that exceed one sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text gives the end mark alone, repeated rows give repeated pieces, an
    empty table gives an empty result.  Returns one row per piece, with a CRC-32
    of its ids (little-endian, unsigned 32-bit) and, if ``with_ids``, the ids.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_batches(batches, _tokenizer(path), capacity, end_id, with_ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, PIECE_SCHEMA + (", ids array<int>" if with_ids else ""))


class OpenSequences:
    """The open sequences by their gap, and the rule that picks one for a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, dtype=np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of at most ``capacity`` tokens; returns its sequence and offset."""
        gaps, after = self.count[length:], self.count[:self.capacity + 1 - length]
        # Half of what the sum of squares grows by if a sequence's gap shrinks by
        # ``length``.  Filled sequences are not open and don't count.
        growth = np.where(gaps > 0, after - gaps + 1, np.iinfo(np.int64).max)
        if gaps[0] > 0:
            growth[0] = -gaps[0]
        best = int(growth.argmin())
        if gaps[best] == 0:
            sequence, gap = self.opened, self.capacity
            self.opened += 1
        else:
            gap = best + length
            sequence = self.by_gap[gap].pop()
            self.count[gap] -= 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.count[gap - length] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``length``, ...) into sequences.

    Adds ``sequence_id`` and ``offset``; all other columns pass through.  Pieces
    are dealt evenly over the tasks, longest first within each.  A task streams
    its pieces and holds only the numbers of its open sequences.  An empty table
    gives an empty result.
    """
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first_id = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity)
        for batch in batches:
            if not batch.num_rows:
                continue
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            columns = [*batch.columns, pa.array([first_id + s for s, _ in placed], pa.int64()),
                       pa.array([o for _, o in placed], pa.int64())]
            yield pa.record_batch(columns, [*batch.schema.names, "sequence_id", "offset"])

    return pieces.repartition(F.xxhash64("doc_id", "piece")) \
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, schema)
