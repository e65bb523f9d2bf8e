"""The audit of filter orders against applying every order to small documents."""

import re
from itertools import permutations

import pytest

from pqrforge.llm.filter_audit import STEP_COLUMNS, audit_filters

LONG = " ".join(f"word{k}" for k in range(120))
#: Made-up texts: (id, text, language).
DOCS = [(1, LONG, "en"), (2, LONG, "de"), (3, "a " * 150, "en"), (4, "LOUD " * 3, "en"), (5, LONG + " 5% off", "en"),
        (6, LONG.upper(), None), (7, None, None), (8, "", "en"), (9, LONG, "en"), (9, LONG, "en"), (10, "x y z é" * 60, "de"),
        (11, "é" * 9 + "A", "en"), (12, "é" * 8 + "AA", "en"), (13, "tab\tand\x0bother\x0cspace\r\n", ""), (0, "\U0001f600 #", "de")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (5, 1, None), (6, None, 1), (9, 1, 1), (99, 1, 1)]


def fails(doc_id, text, everything):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any(i < doc_id and (t or "") == text for i, t, _ in everything)}


def brute_force():
    labels = {i: (quality == 1, toxic == 1) for i, quality, toxic in LABELS}
    failed = [fails(i, text, DOCS) for i, text, _ in DOCS]
    out = {}
    for part in {lang or "" for *_, lang in DOCS}:
        mine = [(f, labels.get(i, (False, False))) for f, (i, _, lang) in zip(failed, DOCS, strict=True) if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, now in enumerate(order, start=1):
                removed, left = [d for d in left if d[0][now]], [d for d in left if not d[0][now]]
                shapley[now] += len(removed)
                failing = [f for f, _ in mine if f[now]]
                out[part, order, step] = [len(left), len(removed), len(failing) - len(removed), sum(sum(f.values()) == 1 for f in failing),
                                          sum(good for _, (good, _) in removed), sum(toxic for _, (_, toxic) in removed), now]
        for (p, *_), row in out.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    return out


def test_every_order_in_every_part(spark):
    docs = spark.createDataFrame([(*row, 0, "x") for row in DOCS], "doc_id long, text string, lang string, n long, part string")
    labels = spark.createDataFrame([(*row, "y") for row in LABELS], "doc_id long, quality int, toxic int, text string")
    found = audit_filters(docs.repartition(3), labels).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in STEP_COLUMNS] for r in found} == brute_force()
    assert len(found) == 600 * 3


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_without_documents_or_labels(spark, rows):
    docs = spark.createDataFrame([(None, None, None)] * rows, "doc_id long, text string, lang string")
    found = audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 600 * rows and all(r.kept == ('A' not in r.filter_order[:r.step]) for r in found)
