"""The Spark diff against a direct enumeration of the rules, on stored archives.

Every consecutive pair of archived dates is compared, so pairs with
removals, moves, edits and repeated rows are all covered.
"""

import os

import pytest
from pyspark.sql import functions as F

from snapaudit.operators import pairs as P
from snapaudit.operators.changes import PairDiff
from tests import brute
from tests.conftest import data_root


def archives():
    root = data_root()
    return [os.path.join(root, name) for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, name))]


@pytest.fixture(scope="module", params=archives())
def archive(spark, request):
    return spark.read.parquet(os.path.join(request.param, "snapshot_lines.parquet"))


def test_every_pair_matches(spark, archive):
    days = sorted(r[0] for r in archive.select("snapshot_date").distinct().collect())
    cols = [c for c in archive.columns if c not in ("snapshot_date", "raw_filename")]
    by_day = {}
    for r in archive.collect():
        by_day.setdefault(r["snapshot_date"], []).append(r.asDict())
    for old_day, new_day in zip(days, days[1:]):
        label = new_day.isoformat()
        want_records, want_cells, want_fields = brute.diff(by_day[old_day], by_day[new_day], cols, label)
        d = PairDiff(P.tag_pair(archive, old_day, new_day))
        assert {tuple(r) for r in d.change_log(F.lit(label)).collect()} == want_records, label
        assert {tuple(r) for r in d.field_diff().collect()} == want_cells, label
        assert {r[0]: list(r[1]) for r in d.changed_fields().collect()} == want_fields, label


def test_self_diff_is_empty(spark, archive):
    day = archive.select(F.max("snapshot_date")).first()[0]
    d = PairDiff(P.tag_pair(archive, day, day))
    assert d.change_log(F.lit("x")).count() == 0
    assert d.disclosure_presence().where("side != 'both'").count() == 0
