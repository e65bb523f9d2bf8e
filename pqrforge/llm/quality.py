"""Score the quality of texts with a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it.  Filters slide over
each chunk's bytes, the strongest answer of every filter counts for the chunk,
and the chunks' answers are combined into one probability.  A filter of W bytes
is a table of what each byte adds at each of its W places, so it is applied by
looking up and adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = 24
WIDTH = 8
STRIDE = 2
CHUNK = 256  # places of the filters in a chunk, half of them shared with the next

#: The labelled texts that are learned from, at most; each is used whole.
TRAINING_TEXTS = 3000
#: Chunks of a text that are worked on at a time, so that long texts take no more memory.
CHUNKS_AT_ONCE = 256


@dataclass
class Network:
    """``table`` (width, 256, filters), their ``bias``, and the weights of mean and maximum."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def answers(self, text: str | None) -> np.ndarray:
        """The strongest answer of each filter (columns) in each chunk (rows)."""
        return np.maximum(np.concatenate([total.max(axis=1) for total in filtered(byte_places(text), self.table)]) + self.bias, 0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(features(self.answers(text)) @ self.weights + self.offset))))


def byte_places(text: str | None) -> np.ndarray:
    """The bytes under the filter at each place of each chunk: (chunks, places, width)."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    data = np.concatenate([data, np.zeros(max(0, WIDTH - len(data)), dtype=np.uint8)])
    places = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[::STRIDE]
    if len(places) <= CHUNK:
        return places[None]
    starts = np.arange(0, len(places) - CHUNK // 2, CHUNK // 2)
    starts[-1] = len(places) - CHUNK  # the last chunk ends with the text
    return np.lib.stride_tricks.sliding_window_view(places, CHUNK, axis=0)[starts].transpose(0, 2, 1)


def filtered(places: np.ndarray, table: np.ndarray) -> Iterator[np.ndarray]:
    """What the filters add up to at each place of some chunks at a time: (chunks, places, filters)."""
    for at in range(0, len(places), CHUNKS_AT_ONCE):
        part = places[at:at + CHUNKS_AT_ONCE]
        total = table[0].take(part[:, :, 0], axis=0)
        for w in range(1, part.shape[2]):
            total += table[w].take(part[:, :, w], axis=0)
        yield total


def features(answers: np.ndarray) -> np.ndarray:
    return np.concatenate([answers.mean(axis=0), answers.max(axis=0)])


def train(texts: list[str | None], labels: list[int], epochs: int = 12, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to labelled texts by stochastic gradient steps (Adam)."""
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=np.float32)
    params = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    if len(set(labels)) < 2:  # nothing to tell apart: every text gets the share of good ones
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return Network(params[0], params[1], np.zeros(2 * FILTERS, np.float32), float(np.log(share / (1 - share))))
    places = [byte_places(t) for t in texts]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            grads = [np.zeros_like(p) for p in params]
            for k in order[at:at + 32]:
                _add_gradient(places[k], y[k], params, grads)
            step += 1
            now = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                g /= 32
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return Network(params[0], params[1], params[2], float(params[3][0]))


def _add_gradient(places: np.ndarray, label: float, params: list, grads: list) -> None:
    """Add the gradient of the log loss of one text; only the strongest places have a share."""
    table, bias, weights, offset = params
    found = [(best := total.argmax(axis=1), np.take_along_axis(total, best[:, None], axis=1)[:, 0]) for total in filtered(places, table)]
    best, strongest = (np.concatenate(f) for f in zip(*found, strict=True))  # (chunks, filters)
    strongest = strongest + bias
    answers = np.maximum(strongest, 0)
    x = features(answers)
    error = 1 / (1 + np.exp(-(x @ weights + offset[0]))) - label
    grads[2] += error * x
    grads[3] += error
    back = np.repeat(error * weights[None, :FILTERS] / len(answers), len(answers), axis=0)
    back[answers.argmax(axis=0), np.arange(FILTERS)] += error * weights[FILTERS:]
    back *= strongest > 0
    grads[1] += back.sum(axis=0)
    under = np.take_along_axis(places, best[:, :, None], axis=1)  # (chunks, filters, width)
    for w in range(WIDTH):
        np.add.at(grads[0][w], (under[:, :, w], np.arange(FILTERS)[None]), back)


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> Network:
    """Learn from at most ``max_texts`` labelled documents, picked by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or
    1; nulls are left out).
    """
    chosen = labels.filter("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    return train(rows["text"].tolist(), rows["quality"].tolist())


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; higher means better.

    Whole texts are scored.  Null and empty texts count as empty and get the
    score of an empty text.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", F.pandas_udf(run, "double")(F.col("text").cast("string")))
