"""Jobs that diff every pair in one pass agree with diffing each pair on its own."""

import os

import pytest
from snapaudit.operators import diff
from snapaudit.operators.timeline import consecutive_pairs
from snapaudit.plans import archive_jobs, diff_jobs
from snapaudit.plans.tables import gate_view
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not in the test data")
    return path


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_is_the_union_of_pair_logs(spark, root):
    want = []
    for old, new in gate_view(spark, root).pairs:
        want += bag(diff_jobs.change_log(spark, root, old, new, new.isoformat()))
    assert bag(archive_jobs.change_log_backfill(spark, root)) == sorted(want, key=repr)


def test_pair_summary_counts_each_pair(spark, root):
    got = {r["new_date"]: r.asDict() for r in archive_jobs.pair_summary(spark, root).collect()}
    assert sorted(got) == [n for _, n in gate_view(spark, root).pairs]
    for old, new in gate_view(spark, root).pairs:
        d, label = diff_jobs.pair_diff(spark, root, old, new, staged=False)
        sides = {r[0]: r[1] for r in d.disclosure_presence().groupBy("side").count().collect()}
        row = got[new]
        assert row["n_added"] == sides.get("new_only", 0)
        assert row["n_removed"] == sides.get("old_only", 0)
        assert row["n_shared"] == sides.get("both", 0)
        assert row["n_differing"] == d.disclosure_differs().where("differs").count()
        assert row["n_affected_wells"] == d.affected_wells().count()
        assert row["n_change_records"] == d.change_log(label).count()


def test_edit_dates_match_each_published_pair(spark, root):
    got = {(r[0], r[1], r[2]): (list(r[3]), r[4], r[5])
           for r in archive_jobs.disclosure_edit_dates(spark, root).collect()}
    want = {}
    for old, new, _ in consecutive_pairs(gate_view(spark, root).kept):
        d, _ = diff_jobs.pair_diff(spark, root, old, new, staged=False)
        considered = diff.considered_disclosures(d.stats, None, d.spec)
        fields = diff.changed_field_names(diff.line_groups(d.tuples, considered, d.spec), d.spec.disclosure, d.spec)
        sizes = d.stats.select(*d.spec.disclosure, "old_rows", "new_rows")
        for r in fields.join(sizes, d.spec.disclosure).collect():
            want[(r[0], r[1], new)] = (list(r[2]), r[3], r[4])
    assert got == want
