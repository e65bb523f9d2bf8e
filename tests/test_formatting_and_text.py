"""PQR number formatting and label-cleaning expressions against plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pqrforge.functions import pqr_format, text


def c_format(x, width, digits):
    if x is None or x != x:
        return "nan".rjust(width)
    return f"{x:{width}.{digits}f}"


def spark_format(spark, values, width, digits):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i BIGINT, v DOUBLE")
    rows = df.select("i", pqr_format.fixed(F.col("v"), width, digits).alias("s")).collect()
    return [r.s for r in sorted(rows, key=lambda r: r.i)]


def test_known_ties_round_like_c(spark):
    values = [0.00015, 0.0625, -0.0625, 2.5e-5, 1.00005, -0.00005, 0.0, -0.0, 123456.78951, None,
              float("nan"), 1e9]
    assert spark_format(spark, values, 7, 4) == [c_format(v, 7, 4) for v in values]
    assert spark_format(spark, values, 8, 3) == [c_format(v, 8, 3) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False),
                          st.integers(-10**7, 10**7).map(lambda k: k / 20000.0),
                          st.integers(-10**6, 10**6).map(lambda k: k / 2000.0)),
                min_size=1, max_size=50))
def test_fixed_matches_python_format(spark, values):
    for width, digits in ((8, 3), (7, 4), (6, 4)):
        assert spark_format(spark, values, width, digits) == [c_format(v, width, digits) for v in values]


def test_pqr_line_layout(spark):
    row = (7, "SI1", "COR", "A", "1", -90.0, -81.415, -88.895, -0.01, 1.6)
    schema = ("atom_id BIGINT, atom_name STRING, residue_name STRING, chain_id STRING, "
              "residue_number STRING, x DOUBLE, y DOUBLE, z DOUBLE, charge DOUBLE, radius DOUBLE")
    df = spark.createDataFrame([row, (123456, None, "APT", "B", "10", 1.0, 2.0, 3.0, None, None)], schema)
    got = df.select(pqr_format.pqr_line(*[F.col(c) for c in df.columns]).alias("l")).collect()
    want = pqr_format.PQR_LINE_FORMAT % row
    assert got[0].l == want and len(want) == 68
    assert got[1].l == "ATOM  123456      APT B    10    1.000   2.000   3.000     nan    nan"


TIDY = {"--a b__c!!": "a_b_c", "run 7": "run_7", "é1é2é": "1_2", "!?": "", "": "", "Keep-Case": "Keep_Case", None: None,
        "a\n\tb": "a_b", "x": "x"}
QUOTED = {'say "a" and ""': ["a", ""], 'no "end': [], '"x""y"': ["x", "y"], "none": [], '"two\nlines"': []}


def test_labels_become_identifiers(spark):
    df = spark.createDataFrame([(s,) for s in TIDY], "s STRING")
    rows = df.select("s", text.normalize_label("s").alias("n")).select("s", "n", text.normalize_label("n").alias("again")).collect()
    assert {r.s: r.n for r in rows} == TIDY
    assert all(r.n == r.again for r in rows)


def test_quoted_spans(spark):
    df = spark.createDataFrame([(s,) for s in QUOTED], "s STRING")
    assert {r.s: r.q for r in df.select("s", text.quoted_spans("s").alias("q")).collect()} == QUOTED


def test_text_examples(spark):
    df = spark.createDataFrame([("--a b__c!!", 'say "a" and ""')], "l STRING, n STRING")
    r = df.select(text.normalize_label("l").alias("x"), text.quoted_spans("n").alias("q")).first()
    assert r.x == "a_b_c" and r.q == ["a", ""]
