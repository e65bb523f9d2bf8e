"""Both vector searches against comparing everything."""

import numpy as np
from pyspark.sql import functions as F

from pqrforge.llm import inner_product
from pqrforge.llm.inner_product import cover_tree, largest_products
from pqrforge.llm.neighbours import nearest


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, dim int")


def data(seed, n=700, width=24):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    x = (centres[rng.integers(0, 12, n)] + 0.3 * rng.normal(size=(n, width))).astype(np.float32)
    x[50:90] = x[50]  # ties
    odd = [None, [], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] * width, [0.0] * width, [1.0, 2.0], [2.0, 1.0]]
    return x, [*x.tolist(), *odd]


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_nearest_neighbours(spark):
    x, rows = data(1)
    all_ = vectors(spark, rows)
    found = answers(nearest(all_, all_.filter("vec_id % 7 = 0 or vec_id > 699").withColumnRenamed("vec_id", "query_id"), k=10))
    assert set(found) == {*range(0, 700, 7), 706, 707} and [v for v, _ in found[706]] == [707]
    x, hits = x.astype(float), 0
    for q in range(0, 700, 7):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert all(v != q and abs(distance[v] - s) < 1e-12 for v, s in found[q])
        distance[q] = np.inf
        hits += len({v for v, _ in found[q]} & set(np.lexsort((np.arange(700), distance))[:10].tolist()))
    assert hits / 1000 >= 0.9
    assert [v for v, _ in found[56]] == list(range(50, 56)) + list(range(57, 61))


def test_largest_products(spark):
    x, rows = data(2, n=2300)
    all_ = vectors(spark, rows)
    found = answers(largest_products(all_, all_.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), k=5))
    whole = np.vstack([np.floor(256 * x.astype(float)), np.zeros((1, x.shape[1]))])
    ids = np.array([*range(2300), 2305])
    assert set(found) == set(range(0, 2300, 50))
    for q, own in found.items():
        score = np.where(ids == q, -np.inf, whole @ whole[q])
        assert own == [(int(ids[k]), int(score[k])) for k in np.lexsort((ids, -score))[:5]]


def test_cells_that_cannot_improve_an_answer_are_left_out(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.repeat(4 * np.eye(16), 60, axis=0) + 0.02 * rng.normal(size=(960, 16))
    all_ = vectors(spark, x.tolist())
    queries = all_.filter("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    want = answers(largest_products(all_, queries))
    met, search = [], inner_product._search
    monkeypatch.setattr(inner_product, "ROWS_A_BLOCK", 16)
    monkeypatch.setattr(inner_product, "QUERIES_A_BLOCK", 2)
    monkeypatch.setattr(inner_product, "_search", lambda rows, asked, pairs, k: met.extend(pairs) or search(rows, asked, pairs, k))
    assert answers(largest_products(all_, queries)) == want and len(want) == 96
    assert sum(a.size * b.size for a, b in met) < 0.25 * 96 * 960


def test_every_query_gets_its_neighbours(spark):
    rng = np.random.default_rng(5)
    cluster = 5 * np.eye(24)[0] + 0.01 * rng.normal(size=(60, 24))
    far = rng.normal(size=(30, 24))
    queries = vectors(spark, far.tolist()).select((F.col("vec_id") + 1000).alias("query_id"), "embedding")
    for n in (60, 7):
        found = answers(nearest(vectors(spark, cluster[:n].tolist()), queries, k=10))
        assert len(found) == 30 and all(len(own) == min(n, 10) for own in found.values())


def test_repeated_vectors_take_no_places(spark):
    x, _ = data(4, n=200)
    once = vectors(spark, x.tolist())
    often = once.unionByName(once.filter("vec_id < 40").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(12)))).drop("copy"))
    queries = once.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    for search in (largest_products, nearest):
        assert answers(search(often, queries, k=5)) == answers(search(once, queries, k=5))


def test_cover_tree_covers():
    x, _ = data(3)
    nodes = [cover_tree(x.astype(float))]
    assert nodes[0].children
    for node in nodes:
        assert (np.linalg.norm(x[node.members] - node.centre, axis=1) <= node.radius + 1e-9).all()
        if node.children:
            assert sorted(np.concatenate([c.members for c in node.children])) == sorted(node.members)
        nodes.extend(node.children)


def test_no_vectors(spark):
    none = vectors(spark, [[1.0]]).filter("vec_id < 0")
    queries = none.withColumnRenamed("vec_id", "query_id")
    assert nearest(none, queries).count() == largest_products(none, queries).count() == 0


def test_rows_without_an_id_change_nothing(spark):
    x, _ = data(6, n=150)
    named = vectors(spark, x.tolist())
    nameless = named.withColumn("vec_id", F.when(F.col("vec_id") % 3 > 0, F.col("vec_id")))
    for search in (largest_products, nearest):
        found = answers(search(nameless, nameless.filter("vec_id is null or vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id"), k=4))
        kept = named.filter("vec_id % 3 > 0")
        assert found == answers(search(kept, kept.filter("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id"), k=4)) and len(found) == 10
