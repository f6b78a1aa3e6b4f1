"""Hard negatives against a comparison of all vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapaudit.llm.hard_negatives import mine_hard_negatives


def plain(rows, anchors, positives=5, negatives=10):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v, label) in enumerate(sound):
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for m, (j, w, other) in enumerate(sound) if m != n and len(v) == len(w))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, k) for s, k, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(near, 1)]
    return sorted(out)


# Made-up vectors: crowded groups, copies, zeros, huge components, gaps, other lengths.
@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 6))
    rows = [(i, (centres[i % 8] + rng.standard_normal(6) * 0.3).tolist(), int(i % 3)) for i in range(900)]
    rows += [(1000 + i, [0.5] * 6, i % 2) for i in range(300)]
    rows += [(2000, None, 1), (2001, [1.0] * 5 + [None], 1), (2002, [float("nan")] * 6, 1), (2003, [1.0] * 6, None), (2004, [0.0] * 6, 2),
             (2005, [1.0, 2.0], 1), (2006, [1.0, 1.9], 1), (2007, [1.0, 1.0], 0), (2008, [float("inf")] * 6, 1), (2009, [1e6] * 6, 0)]
    return rows


def mined(spark, rows, anchors, **options):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string").repartition(4)
    return sorted(tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id").isin(anchors), **options).collect())


@pytest.mark.parametrize("tree_rows", [8192, 300])
def test_equals_a_comparison_of_all_vectors(spark, rows, tree_rows):
    anchors = [*range(0, 900, 50), 1000, 1001, 2000, 2003, 2004, 2005, 2009]
    expected = plain(rows, anchors)
    assert len(expected) > 500 and mined(spark, rows, anchors, tree_rows=tree_rows) == expected


def test_products_beyond_exact_floats(spark):
    rows = [(i, [1e6 + i / 256, 3e5, -1e6], i % 2) for i in range(40)] + [(50 + i, [6e5 + i / 256, 1e5, -4e5], i % 2) for i in range(40)]
    assert mined(spark, rows, [0, 7]) == plain(rows, [0, 7]) != []


def test_no_vectors_or_anchors(spark, rows):
    assert mined(spark, [], [1]) == mined(spark, rows[:50], [-1]) == []


def test_stored_embeddings(spark, small_root):
    table = spark.read.parquet(f"{small_root}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, range(0, len(rows), 20))
