"""Benchmark passages found in texts, against a plain search word by word."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from snapaudit.llm.decontamination import benchmark_hits, decontaminate, mark_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up benchmark items: long, short, repeated, empty, without an id, and one that shares its start with another.
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog while nine cats look on."), (2, "Short one, here!"), (3, ""), (4, None),
    (None, "an item without any id at all"), (10, "The quick brown fox jumps over the lazy dog while ten cats look on."), (2, "Short one, here!"),
    (5, "x"), (6, "日本語 テキスト é"),
]
LONG = "filler words go on " * 20_000
TEXTS = [
    None, "", " \n ", "the QUICK brown-fox jumps over the lazy dog while nine", "the quick brown fox jumps over the lazy dog",
    "so: short ONE here. short one here short one", "short one", "an item without any id at all", "x", "xx X,x", "日本語\nテキスト É é", "日本語 テキスト é",
    LONG + "The quick brown fox jumps over the lazy dog while ten cats look on. " + LONG, "short one here", "short one here",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(texts, items, window=10):
    out = []
    for text in texts:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        joined = " " + " ".join(words) + " "
        for name, item in items:
            parts = WORD.findall(lower(item))
            for k in range(max(len(parts) - window, 0) + 1 if parts else 0):
                run = parts[k:k + window]
                if f" {' '.join(run)} " not in joined:
                    continue
                for i in range(len(words) - len(run) + 1):
                    if words[i:i + len(run)] == run:
                        hit.update(range(i, i + len(run)))
                        found.add(name)
        out.append((len(words), len(hit), sorted({str(f) for f in found if f is not None})))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, items string").repartition(3)
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def found(marked):
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return [tuple(r) for r in marked.select("n_words", n_hit, "items").orderBy(marked.doc_id).collect()]


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_marks_equal_a_plain_search(tables, part_bytes):
    docs, items = tables
    assert found(mark_benchmark(docs, items, part_bytes=part_bytes)) == plain(TEXTS, ITEMS)


def test_empty_tables(tables):
    docs, items = tables
    assert mark_benchmark(docs.limit(0), items).count() == 0
    assert all(hits == 0 and names == [] for _, hits, names in found(mark_benchmark(docs, items.limit(0))))


def test_passages_or_texts_are_removed(tables):
    docs, items = tables
    long_items = items.where("item_id in (1, 2)")
    cut = dict(decontaminate(docs, long_items).select("doc_id", "text").collect())
    assert cut[5] == "so:  short one" and cut[3] == "" and cut[4] == TEXTS[4] and cut[0] is None
    kept = decontaminate(docs, long_items, whole_texts=True)
    assert {r.doc_id for r in kept.collect()} == set(range(len(TEXTS))) - {3, 5, 12, 13, 14}


def test_report_on_stored_documents(spark, small_root):
    texts = spark.read.parquet(f"{small_root}/documents.parquet").orderBy("doc_id").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{small_root}/benchmark.parquet").select("item_id", "text").collect()]
    expected = [(t.doc_id, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
                for t, (n, hit, names) in zip(texts, plain([t.text for t in texts], items))]
    assert [tuple(r) for r in benchmark_hits(spark, small_root).orderBy("doc_id").collect()] == expected
    assert any(row[-1] for row in expected) and not all(row[-1] for row in expected)
