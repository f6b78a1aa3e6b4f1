"""Quality filters, licence scan and deduplication against brute force, on rows made up here."""

import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapaudit.llm import license_scan, passage_dedup, quality_classifier, quality_rules, text_dedup, vector_dedup


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def test_longest_repeats():
    rng = np.random.default_rng(1)
    for _ in range(100):
        docs = [rng.integers(0, rng.integers(1, 5), rng.integers(0, 25)) for _ in range(4)]
        want = []
        for d in docs:
            for i in range(len(d)):
                longest = 0
                for j in range(len(d)):
                    k = 0
                    while i != j and max(i, j) + k < len(d) and d[i + k] == d[j + k]:
                        k += 1
                    longest = max(longest, k)
                want.append(longest)
        assert quality_rules.repeat_lengths(np.concatenate(docs), np.repeat(np.arange(4), [len(d) for d in docs])).tolist() == want


def test_quality_rules(spark, odd_docs, empty_docs):
    rng = np.random.default_rng(2)
    clean, line = words(rng, 80), words(rng, 12)
    docs = spark.createDataFrame([(0, clean), (1, f"{clean}\n{line}\n{line}"), (2, f"{line}\n" * 9), (3, "# a\n# a\n")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    assert [got[i]["__kept"] for i in range(4)] == [True, True, False, False]
    assert (got[3]["__n_words"], got[3]["__n_symbols"], got[3]["__n_dup_lines"], got[2]["__n_repeat_words"]) == (4, 2, 1, 108)
    assert quality_rules.measure(odd_docs).where("__n_words = 0").count() == 3 and quality_rules.measure(empty_docs).count() == 0


def test_long_repeats_reject_alone(spark):
    """Passages pasted in twice, and a run of one phrase, are rejected though the base rules pass."""
    rng = np.random.default_rng(10)
    clean, pasted, phrase = words(rng, 128), [words(rng, 12) for _ in range(3)], words(rng, 5)
    texts = [" ".join([clean, *pasted, *pasted[::-1]]), " ".join([clean, words(rng, 32), *[phrase] * 8]), " ".join([clean, *pasted, words(rng, 24), pasted[0]])]
    got = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["__n_words"], r["__n_covered"], r["__longest_repeat"]) for r in got] == [(200, 72, 12), (200, 40, 35), (200, 24, 12)]
    assert [(r["__base_failed"], r["__kept"]) for r in got] == [(False, False), (False, False), (False, True)]


def test_classifier_tells_held_out_texts(spark, odd_docs, empty_docs):
    rng = np.random.default_rng(3)
    texts = [words(rng, 60) for _ in range(400)]
    rows = [(i, t if i % 2 else t.replace(" ", "$$ "), i % 2) for i, t in enumerate(texts)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, quality int").drop("quality"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality_classifier.fit_on_labels(docs, labels)
    tested = quality_classifier.score(docs, model).where(quality_classifier.held_out()).join(labels, "doc_id")
    assert tested.count() > 40 and tested.where((F.col("score") >= 0.3).cast("int") != F.col("quality")).count() == 0
    assert quality_classifier.score(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality_classifier.score(empty_docs, quality_classifier.fit_on_labels(empty_docs, labels)).count() == 0


def test_licences(spark, odd_docs, empty_docs):
    known = license_scan.known_licenses(spark)
    mit = (license_scan.Path(license_scan.__file__).with_name("license_texts") / "MIT.txt").read_text()
    docs = spark.createDataFrame([
        (0, mit.replace("<year> <copyright holders>", "2020 Someone").upper()), (1, mit + "more"),
        (2, "text\n** released under the  MIT Licence **\n"), (3, "Copyright 2021 A\nReleased under the MIT License."), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.whole_text, r.notices) for r in license_scan.scan(docs, known).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: ("MIT", ["MIT"]), 4: (None, [])}
    assert license_scan.scan(odd_docs, known).where("n_notice_lines = 0").count() == odd_docs.count() and license_scan.scan(empty_docs, known).count() == 0


def license_texts():
    """Licence and text of every file that ships with the scan."""
    return [(p.stem.split("_")[0], p.read_text("utf-8")) for p in sorted(license_scan.Path(license_scan.__file__).with_name("license_texts").glob("*.txt"))]


def test_whole_licences(spark):
    """Every common licence is found as a whole text, also without the advice that follows its terms."""
    texts = license_texts()
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {name for name, _ in texts}
    rows = [(f"{i} {name}", part) for i, (name, text) in enumerate(texts) for part in {text, text.split("     APPENDIX:")[0], text.split("How to Apply These Terms")[0].rstrip()}]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id string, text string"), license_scan.known_licenses(spark)).collect()
    assert [r for r in got if r.whole_text != r.doc_id.split()[1]] == []


def test_licences_wrapped_at_any_width(spark):
    """A line of a wrapped sentence that begins with "copyright" is text; a notice is none, with or without a year."""
    rows = []
    for i, (name, text) in enumerate(license_texts()):
        parts = [""]
        for line in text.split(license_scan.END)[0].splitlines():
            if not line.strip() or re.match(r"\W*(copyright( \(c\)| \[)|all rights reserved)", line, re.I):
                parts += [line, ""]
            else:
                parts[-1] += f"{line.strip()} "
        end = "\n" + license_scan.END if license_scan.END in text else ""
        for width in (30, 50, 60, 65, 70, 72, 75, 79, 80, 100, 10 ** 6):
            rows.append((f"{i} {name} {width}", "\n".join(
                textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) if k % 2 == 0 else p for k, p in enumerate(parts)) + end))
    isc = dict(license_texts())["ISC"]
    rows += [(f"{n} ISC", isc.replace("Copyright (c) <year> <owner>", notice)) for n, notice in enumerate((
        "Copyright The Authors\nAll rights reserved.", "(c) 2020 Someone\nAll rights reserved.", "Copyright 2019, 2020 A\nCopyright B", "© A"))]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id string, text string"), license_scan.known_licenses(spark)).collect()
    assert " ".join(r.doc_id for r in got if r.whole_text != r.doc_id.split()[1]) == ""


def test_near_duplicate_groups(spark, odd_docs, empty_docs):
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        base = words(rng, 120).split()
        for n in (0, 1, 2, 9):
            copy = base.copy()
            for i in rng.choice(len(copy), n, False):
                copy[i] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = text_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.class_id for r in got.orderBy("doc_id").collect()] == label
    odd = {r.doc_id: r.class_id for r in text_dedup.near_duplicates(odd_docs).collect()}
    assert odd[1] == odd[2] == 0 and odd[4] == 3 and len(odd) == odd_docs.select("doc_id").distinct().count()
    assert text_dedup.near_duplicates(empty_docs).count() == 0


def test_few_other_rows_are_marked(spark):
    docs = spark.range(100_000).selectExpr("id", "CAST(id AS string) AS text")
    for wanted, most in (("id % 10 = 3", 17_000), ("id < 0", 0)):
        found = text_dedup.marked(docs, docs.where(wanted), ["id", "text"]).where("__maybe")
        assert found.where(wanted).count() == docs.where(wanted).count() and found.count() <= most


@pytest.mark.parametrize("many", [1000, 1])
def test_repeated_passages(spark, odd_docs, empty_docs, monkeypatch, many):
    """Both ways to settle an anchor give what counting all passages gives."""
    monkeypatch.setattr(passage_dedup, "MANY_STRINGS", many)
    rng = np.random.default_rng(5)
    shared, size = words(rng, 70), passage_dedup.LENGTH
    texts = [words(rng, 30) + shared[rng.integers(0, 150):rng.integers(200, 420)] + "é" * int(rng.integers(0, 120)) + words(rng, 20) for _ in range(25)]
    rows = [*enumerate(texts), (25, texts[0]), (26, "short"), (27, None), (28, "x" * 500)]
    counts = Counter(t.encode()[i:i + size] for _, t in rows if t for i in range(len(t.encode()) - size + 1))
    want = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if counts[data[i:i + size]] > 1:
                gone[i:i + size] = True
        want[doc] = np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum())
    found = passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == want
    assert passage_dedup.remove_repeats(odd_docs.drop("kept")).count() == odd_docs.count() and passage_dedup.remove_repeats(empty_docs).count() == 0


@pytest.mark.parametrize("block", [1024, 7])
def test_vector_links(spark, monkeypatch, block):
    """Tight and wide groups, copies, and vectors that link with nothing."""
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(6)
    rows = [(c + rng.normal(0, s, 16)).tolist() for c, s in zip(rng.normal(0, 1, (8, 16)), (0, .05, .1, .2, .25, .3, .3, 3)) for _ in range(30)]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = vector_dedup.local_components(len(rows), *np.nonzero(near))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [], [1.0, 2.0]]
    got = vector_dedup.link_vectors(spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(int(n) - 1, int(c)) for n, c in zip(near.sum(1), label)] + [(0, len(rows) + i) for i in range(len(odd))]


def test_vector_copies_take_no_places(spark):
    """Pairs are found though each vector has more copies than a window has places."""
    rng = np.random.default_rng(7)
    base = rng.normal(0, 1, (200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base + rng.normal(0, 0.38, base.shape)]))]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = vector_dedup.local_components(len(rows), *np.nonzero(near))
    copies = spark.createDataFrame(rows, "n long, embedding array<double>").crossJoin(spark.range(70)).selectExpr("n + 400 * id AS vec_id", "embedding")
    got = vector_dedup.link_vectors(copies, passes=8, window=64).collect()
    assert len(got) == 28_000 and near.sum() > 500
    assert all((r.n_links, r.component_id) == (70 * near[r.vec_id % 400].sum() - 1, label[r.vec_id % 400]) for r in got)


def test_vector_passes_follow_the_table(spark):
    """Pairs just above the least cosine are still found where a window is a small part of the table."""
    rng = np.random.default_rng(9)
    unit = rng.normal(0, 1, (4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.normal(0, 1, (1000, 64))
    aside -= (aside * unit[:1000]).sum(1, keepdims=True) * unit[:1000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate([unit, 0.905 * unit[:1000] + (1 - 0.905 ** 2) ** 0.5 * aside]).tolist()
    got = vector_dedup.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), window=2)
    assert got.where("n_links = 1").count() >= 2 * 975
    assert [vector_dedup.passes_for(n) for n in (0, 20_000, 200_000, 1_000_000)] == [12, 12, 22, 32]


def test_vectors_meet_across_partitions(spark):
    """With one pass and a window of one place, a single missed pair of neighbours would split the group."""
    rng = np.random.default_rng(8)
    rows = [(i, (1 + rng.normal(0, 0.05, 16)).tolist()) for i in range(300)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), passes=1, window=1).collect()
    finally:
        spark.conf.set(name, before)
    assert {(r.n_links, r.component_id) for r in got} == {(299, 0)}


def test_pipeline_stages_take_odd_rows(spark, odd_docs, empty_docs, tmp_path):
    spark.createDataFrame([(0, 1), (None, 0), (4, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd_docs, empty_docs):
        for _, apply in corpus_pipeline.STAGES:
            out = apply(spark, docs, str(tmp_path))
            assert apply is corpus_pipeline.pack_windows or out.columns == docs.columns
            out.count()


def test_crowded_and_extreme_vectors_are_linked(spark):
    """Vectors that lean one way, far apart but for planted pairs, and pairs of tiny and huge ones."""
    rng = np.random.default_rng(8)
    lean, own = np.eye(48)[0], rng.normal(size=(3000, 48)) / 48 ** 0.5
    crowd = 0.7 ** 0.5 * lean + 0.3 ** 0.5 * own
    near = crowd[:300] + 0.055 * rng.normal(size=(300, 48))
    rows = [*crowd.tolist(), *near.tolist(), (crowd[0] * 1e-200).tolist(), (crowd[1] * 1e200).tolist()]
    unit = np.array([np.array(r) / np.abs(r).max() for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(1) - 1
    found = vector_dedup.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), window=32)
    n_links = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    assert (n_links <= expected).all() and n_links.sum() >= 0.95 * expected.sum() > 400


def test_rows_that_share_an_id_keep_their_texts(spark):
    rng = np.random.default_rng(11)
    first, second, third = (words(rng, 40) for _ in range(3))
    rows = [(1, first), (1, second), (1, second), (2, first), (2, third), (None, third), (3, None), (4, "")]
    kept = text_dedup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert Counter(map(tuple, kept.collect())) == Counter([(1, first), (1, second), (2, third), (None, third), (3, None)])
