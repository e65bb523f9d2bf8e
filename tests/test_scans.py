"""Two-level numbering and running aggregates equal plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pqrforge.operators import scans


def frame(spark, n_keys=4, n_rows=200, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        orders = rnd.sample(range(1, 10 * n_rows), n_rows // (k + 1))
        for o in orders:
            rows.append((f"k{k}", o, rnd.choice([None, 0, 1, 2]), rnd.choice([None, "a", "b", "c"])))
    rows.append(("hot", 1, 1, None))
    return spark.createDataFrame(rows, "key STRING, o BIGINT, v BIGINT, s STRING")


def test_line_sequence_equals_row_number(spark):
    df = frame(spark)
    got = scans.line_sequence(df, ["key"], "o", "n", start=0, size=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("o")) - 1)
    assert sorted(got.select("key", "o", "n").collect()) == sorted(want.select("key", "o", "n").collect())


def test_running_equals_window(spark):
    df = frame(spark)
    got = scans.running(df, ["key"], "o", {"sm": ("sum", F.col("v")), "mx": ("max", F.col("v")),
                                           "ls": ("last", F.col("s"))}, size=5)
    w = Window.partitionBy("key").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("key", "o", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("sm"),
                     F.max("v").over(w).alias("mx"), F.last("s", ignorenulls=True).over(w).alias("ls"))
    assert sorted(got.select("key", "o", "sm", "mx", "ls").collect()) == sorted(want.collect())


def test_rows_with_keys_are_shuffled_once(spark):
    df = frame(spark)
    for got in (scans.sequence_number(df.withColumn("c", F.floor(F.col("o") / 7)), ["key"], ["c"], ["o"], "n", never_null=True),
                scans.running(df, ["key"], "o", {"n": ("sum", F.lit(1))}, size=7, never_null=True)):
        # The join deals the rows by their plain columns, as the window after it needs them.
        assert "hashpartitioning(coalesce(" not in got._jdf.queryExecution().executedPlan().toString()
        want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("o")))
        assert sorted(got.select("key", "o", "n").collect()) == sorted(want.select("key", "o", "n").collect())


def test_salted_expansion_equals_plain_join(spark):
    from pqrforge.operators.enrich import expand_per_structure
    req = spark.createDataFrame([(f"s{i}", "hot" if i % 3 else f"t{i % 5}") for i in range(200)],
                                "structure_id STRING, topology_id STRING")
    rows = spark.createDataFrame([(t, k) for t in ["hot", "t0", "t1", "t2", "unused"] for k in range(4)],
                                 "topology_id STRING, k BIGINT")
    got = expand_per_structure(req, rows, structures_per_salt=7)
    want = req.join(rows, "topology_id")
    cols = ["structure_id", "topology_id", "k"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
