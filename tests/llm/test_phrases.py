"""Frequent phrases and collocations, against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from snapaudit.llm.phrases import collocations, frequent_phrases, top_collocations

# Made-up texts: repeated phrases, pieces that no phrase crosses, odd spaces and characters, no language, and one long text.
ROWS = [
    ("en", "New York city is big. New York city is old, new york\tis far"), ("en", "new york city is big"), ("en", None), ("en", ""), (None, "new york new york"),
    ("de", "zum Beispiel: ja\rzum Beispiel nein"), ("de", "zum Beispiel ja"), ("en", "new york city is big"), ("fr", "à côté de É à côté de É à\x00b\x0bc"),
    ("en", "one two three four five " * 3000), ("en", "a a a a a a"), ("", "x y x y"),
]


def plain_counts(rows, least, longest=4):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        here = counts["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            here[()] += len(words)
            for k in range(1, longest + 1):
                here.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return {(lang, phrase): n for lang, c in counts.items() for phrase, n in c.items() if n >= least or not phrase}


def plain_collocations(counts, top, covered=80):
    inside = defaultdict(int)
    for (lang, p), n in counts.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                inside[lang, p[i:i + k]] = max(inside[lang, p[i:i + k]], n)
    by_lang = defaultdict(list)
    for (lang, p), a in counts.items():
        if len(p) > 1 and 100 * inside[lang, p] < covered * a:
            score, _, left, right = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                        for k in range(1, len(p)))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, counts[lang, ()], -score)
            for lang, found in by_lang.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(lang, text, 1) for lang, text in ROWS], "lang string, text string, n int").repartition(4)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_counts_are_exact_whatever_the_sample_proposes(docs, sample):
    counts = {(r.lang, tuple(r.phrase.split(" ")) if r.words else ()): r.n for r in frequent_phrases(docs, least=2, sample=sample).collect()}
    expected = plain_counts(ROWS, 2)
    assert {k: n for k, n in counts.items() if n} == {k: n for k, n in expected.items() if n}


def test_collocations_equal_plain_ones(docs):
    expected = plain_collocations(plain_counts(ROWS, 2), 5)
    assert {tuple(r) for r in collocations(frequent_phrases(docs, least=2), top=5).collect()} == expected


def test_no_texts(docs):
    assert collocations(frequent_phrases(docs.limit(0))).count() == 0


def test_stored_documents(spark, mid_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_root}/documents.parquet").select("lang", "text").collect()]
    found = [tuple(r) for r in top_collocations(spark, mid_root).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(plain_counts(rows, 30), 2000)
