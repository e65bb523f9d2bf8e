"""Packing, near copies, licences, mixing and quality, against plain restatements."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pqrforge.llm import licenses, mixing, packing, quality, simhash

SCHEMA = "doc_id long, text string, source string, size string, spans string"


def frame(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


ODD = [None, "", " ", "one", "One  two\tthree\n\nfour", "<|endoftext|> ends", "é" * 3000, "word " * 2500, "same text", "same text"]


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer

    rows = packing.pack(packing.token_pieces(frame(spark, ODD), with_ids=True)).collect()
    full = Tokenizer.from_file(packing.vocabulary_path() + ".json")
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [t for r in own for t in r.ids]
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in own[1:]) and own[0].start == 0
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 1024


def test_a_repeated_document_is_tokenized_once():
    """A mixed corpus has its repeats in successive rows, in one batch or across two."""
    asked = []

    class Letters:
        def ids(self, text):
            asked.append(text)
            return [ord(c) for c in text]

    rows = [(1, "abcde"), (1, "abcde"), (2, None), (3, "abcde"), (3, "abcde")]
    batches = [pa.record_batch([pa.array(c) for c in zip(*part, strict=True)], ["doc_id", "text"]) for part in (rows[:4], rows[4:])]
    found = pa.Table.from_batches(packing.cut_batches(iter(batches), Letters(), 4, 2, True)).to_pylist()
    assert asked == ["abcde", "", "abcde"]
    assert [(r["doc_id"], r["piece"], r["start"], r["ids"]) for r in found] == [
        row for k, text in rows for row in ([(k, 0, 0, [97, 98]), (k, 1, 2, [99, 100, 101, 2])] if text else [(k, 0, 0, [2])])]
    assert all(r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4")) for r in found)


def test_sum_of_squares_packs_nearly_as_tight_as_possible():
    lengths = sorted(np.random.default_rng(1).integers(50, 700, 3000).tolist(), reverse=True)
    sequences = packing.OpenSequences(1024)
    for n in lengths:
        sequences.place(n)
    assert sequences.opened <= 1.01 * sum(lengths) / 1024 + 1


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)  # so that buckets are split into blocks
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    texts = ODD + base + [t.replace(" w1", " v", 1) + f" {k}" for t in base for k in range(6)]
    rows = {r.doc_id: r for r in simhash.near_copies(frame(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [rows[i].component_id for i in range(len(texts))] == root


@pytest.mark.parametrize("segments", [6, 7, 8])
def test_the_ring_filter_loses_no_pair(segments):
    rng = np.random.default_rng(segments)
    a = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    b = a.copy()
    for _ in range(6):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b), dtype=np.uint64)
    assert (simhash.within_ring(a, b, 4, segments) == (np.bitwise_count(a ^ b) <= 4)).all()


def test_long_chains_become_one_component(spark):
    n = 40
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101)], "a long, b long")
    found = {r.node: r.root for r in simhash.components(edges).collect()}
    assert found == {**dict.fromkeys(range(n + 1), 0), 100: 100, 101: 100}


def test_licences_are_found_despite_small_changes(spark):
    texts = [None, "", "Some text.\nReleased under the MIT license", "Licensed under the Apache License, Version 2.0!",
             licenses.MIT_TEXT.replace("COPYRIGHT HOLDERS", "COPYRIGHT OWNERS"), "the license of my car", "MIT"]
    found = {(r.doc_id, r.license): r.score for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert set(found) == {(2, "MIT"), (3, "Apache-2.0"), (4, "MIT")}
    assert found[2, "MIT"] == 1 and 0.8 <= found[4, "MIT"] < 1


def test_licences_are_found_within_larger_texts(spark):
    words = "import os\nvalue = compute(value, other)\n" * 60  # made up
    cut = licenses.MIT_TEXT.replace(" The above\n", "\n\nThe above\n").replace("THE SOFTWARE IS PROVIDED", "\nTHE SOFTWARE IS PROVIDED")
    texts = [f"{cut}\n\n{words}", f"{words}{cut}{words}", "We like cats. Licensed under CC BY 4.0. They like us.", words]
    found = {(r.doc_id, r.license): (r.score, r.passage) for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert set(found) == {(0, "MIT"), (1, "MIT"), (2, "CC-BY-4.0")}
    assert found[2, "CC-BY-4.0"] == (1.0, "licensed under cc by 4 0") and found[0, "MIT"][0] == found[1, "MIT"][0] == 1.0


def test_full_licence_texts_are_found(spark):
    bsd = licenses.BSD_CONDITIONS + licenses.BSD_NAMES.replace("copyright holder", "University") + licenses.BSD_DISCLAIMER
    full = {name: text for name, text in licenses.TEMPLATES if name in licenses.FULL_TEXTS}  # the full texts come last
    texts = ["x = 1\n" * 99 + text + "y = 2\n" * 99 for text in [bsd, *full.values()]]
    best = {}
    for r in licenses.scan_licenses(frame(spark, texts)).collect():
        best[r.doc_id] = max(best.get(r.doc_id, (0, "")), (r.score, r.license))
    assert [best[i][1] for i in range(len(texts))] == ["BSD-3-Clause", *full]
    assert all(len(text.split()) > 1000 for text in full.values())


def test_each_notice_gives_its_own_licence_only(spark):
    texts = [f"Some words before. {text} Some words after." for _, text in licenses.TEMPLATES]
    both = "We took parts.\nLicensed under CC BY 4.0.\nOthers are licensed under CC BY-NC 4.0. They are marked."
    found = {}
    for r in licenses.scan_licenses(frame(spark, [*texts, both])).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {i: found.get(i) for i in range(len(texts))} == {i: [name] for i, (name, _) in enumerate(licenses.TEMPLATES)}
    assert sorted(found[len(texts)]) == ["CC-BY-4.0", "CC-BY-NC-4.0"]


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(5)
    sources = [[None, "", "a", "b"][k] for k in rng.integers(0, 4, 900)]
    texts = ["w " * int(n) for n in rng.integers(0, 60, 900)]
    rows = mixing.mix(frame(spark, texts, sources)).collect()
    again = mixing.mix(frame(spark, texts, sources)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    assert len(rows) == 900 and all(r["size"] == len(texts[r.doc_id].split()) and 0 <= r.copies <= 2 for r in rows)
    total = {s: sum(r["size"] for r in rows if sources[r.doc_id] == s) for s in (None, "", "a", "b")}
    target = {sources[r.doc_id]: r.target for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    assert all(t <= 2 * total[s] + 1e-6 for s, t in target.items())
    free = {s: t / w for (s, w) in zip(["", "a", "b", None], [5, 2, 1, 5], strict=True) if (t := target[s]) < 2 * total[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    for s, t in target.items():
        assert abs(sum(r.copies * r["size"] for r in rows if sources[r.doc_id] == s) - t) <= 60


def test_rounding_keeps_the_sum_and_is_fair():
    size = np.array([9, 7, 5, 3, 2, 2, 1, 1])
    runs = [mixing.pivot(size, np.full(8, 0.3), np.random.default_rng(k)) for k in range(3000)]
    assert all(((r > 0) & (r < 1)).sum() <= 1 for r in runs)
    assert np.allclose([(r * size).sum() for r in runs], 0.3 * size.sum())
    assert np.abs(np.mean(runs, axis=0) - 0.3).max() < 0.05


def test_quality_is_learned_and_whole_texts_count(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet")
    network = quality.fit(docs, labels.filter("doc_id % 4 != 2"))
    rows = quality.score_quality(docs, network).join(labels, "doc_id").filter("doc_id % 4 = 2").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    text = "calm words " * 3000
    covered = quality.byte_places(text)
    assert covered[-1, -1, -1] == ord(text[-1]) and covered[0, 0, 0] == ord("c")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(frame(spark, ODD), network).collect())


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["x"]).filter("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    network = quality.fit(empty, labels)
    for result in (packing.pack(packing.token_pieces(empty)), simhash.near_copies(empty), licenses.scan_licenses(empty),
                   mixing.mix(empty), quality.score_quality(empty, network)):
        assert result.count() == 0
