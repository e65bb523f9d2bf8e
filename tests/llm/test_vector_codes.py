"""Vector codes against comparing every quarter with every entry in whole numbers."""

import math

import numpy as np

from pqrforge.llm.vector_codes import compress, group_errors, hilbert_key

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, width, rounds=4):
    kept = [(i, [math.floor(1024 * x) for x in v] + [0] * (4 * width - len(v)), label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    parts = np.array([v for _, v, _ in kept], dtype=np.int64).reshape(-1, 4, width)
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0))[:256]
    books = parts[first].transpose(1, 0, 2).copy()

    def assign():
        costs = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        return costs.argmin(axis=2), costs.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(4):
            for e in set(codes[:, p].tolist()):
                mine = parts[codes[:, p] == e, p]
                books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    codes, errors = assign()
    found = [(i, c, e, label) for (i, _, label), c, e in zip(kept, codes.tolist(), errors.tolist(), strict=True)]
    totals = {}
    for *_, e, label in found:
        totals[label] = totals.get(label, 0) + e
    return sorted((str(i), c, e, totals[label]) for i, c, e, label in found), books


def check(spark, rows, width):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    coded, books = compress(frame)
    want, want_books = brute_force([(i, v and [x and float(np.float32(x)) for x in v], label) for i, v, label in rows], width)
    assert (books == want_books).all()
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in group_errors(coded).collect()) == want


def test_codes_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 20))
    x = centres[rng.integers(0, 9, 900)] + 0.05 * rng.normal(size=(900, 20))
    x[300:600] = x[300]  # a third of the rows are equal
    labels = [None if k % 5 == 0 else 1 if k % 2 else k for k in range(900)]
    rows = [(k * 7 % 900, v, label) for k, (v, label) in enumerate(zip(x.tolist(), labels, strict=True))]
    odd = [(1001, None, 1), (1002, [None] * 20, 1), (1003, [float("nan")] * 20, 2), (1004, [float("inf")] * 20, 2), (1005, [], 3),
           (1006, [0.5, -0.5], 3), (1007, [-8000.0] * 20, None), (None, [0.1] * 20, None)]
    check(spark, rows + odd, 5)


def test_few_vectors_with_ties_and_repeats(spark):
    rows = [(k, [float(k % 3), -0.3, 0.0, 1.0, 2.0], 1) for k in range(10)]
    check(spark, rows + rows[:4], 2)


def test_no_vectors(spark):
    coded, books = compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert group_errors(coded).count() == 0 and books.size == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        keys = hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()
