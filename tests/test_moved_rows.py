"""Jobs over whole snapshots move and store no more of the rows than their results need."""

import re

import pytest

from snapaudit.operators import keys, validity
from snapaudit.operators import pairs as P
from snapaudit.plans import archive_jobs, diff_jobs
from snapaudit.session import new_work_dir
from tests.frames import NEW_DAY, OLD_DAY, archive


def moved(frame):
    """The columns that go into each shuffle of a frame's plan."""
    plan = frame.sparkSession._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.fixture(scope="module")
def root(spark):
    folder = new_work_dir(spark, "moved-rows")
    archive(spark).write.parquet(f"{folder}/snapshot_lines.parquet")
    return folder


@pytest.fixture
def stored(monkeypatch):
    """What diffs store on their way; here it stays part of the plan."""
    found = {}

    def keep(_spark, frame, name):
        found[name] = frame
        return frame

    monkeypatch.setattr(diff_jobs, "stage", keep)
    return found


def test_many_pairs_are_tagged_where_the_archive_is_read(spark):
    assert moved(P.tag_pairs(spark, archive(spark), [(OLD_DAY, NEW_DAY, "label")])) == []


def test_row_history_moves_rows_once(spark):
    assert len(moved(validity.row_history(archive(spark), [OLD_DAY, NEW_DAY]))) == 1


def test_affected_wells_are_stored_before_their_rows_are_read(spark, root, stored):
    diff_jobs.affected_well_rows(spark, root, OLD_DAY, NEW_DAY)
    assert stored["affected-wells"].columns == ["APINumber"]
    assert not any("CASNumber" in columns for columns in moved(stored["affected-wells"]))


def test_pair_summary_moves_full_rows_of_changes_only(spark, root, stored):
    archive_jobs.pair_summary(spark, root)
    assert {"digests", "changed-tuples"} <= set(stored)


def test_duplicate_lines_moves_no_content(spark):
    found = moved(keys.duplicate_lines(archive(spark)))
    assert found and not any("CASNumber" in columns for columns in found)


def test_snapshot_profile_moves_no_content(spark):
    found = moved(keys.snapshot_profile(archive(spark)))
    assert found and not any("CASNumber" in columns for columns in found)


def test_affected_wells_moves_no_content(spark, root, stored):
    found = moved(diff_jobs.affected_wells(spark, root, OLD_DAY, NEW_DAY))
    assert found and not any("CASNumber" in columns for columns in found)


def test_align_lines_counts_rows_after_they_met(spark, root, stored):
    diff_jobs.align_lines(spark, root, OLD_DAY, NEW_DAY)
    assert [P.IS_OLD in columns for columns in moved(stored["pair-tuples"])] == [True]


def test_cell_mismatch_counts_rows_after_they_met(spark, root, stored):
    diff_jobs.cell_mismatch(spark, root, OLD_DAY, NEW_DAY)
    assert [P.IS_OLD in columns for columns in moved(stored["pair-tuples"])] == [True]


def test_disclosure_differs_moves_no_content(spark, root, stored):
    found = moved(diff_jobs.disclosure_differs(spark, root, OLD_DAY, NEW_DAY))
    assert found and not any("CASNumber" in columns for columns in found)


def test_row_diff_counts_rows_after_they_met(spark, root, stored):
    diff_jobs.row_diff(spark, root, OLD_DAY, NEW_DAY)
    assert [P.IS_OLD in columns for columns in moved(stored["pair-tuples"])] == [True]


def test_well_row_tally_moves_no_content(spark, root, stored):
    found = moved(diff_jobs.well_row_tally(spark, root, OLD_DAY, NEW_DAY))
    assert found and not any("CASNumber" in columns for columns in found)


def test_operator_edit_rate_moves_no_content(spark, root, stored):
    found = moved(diff_jobs.operator_edit_rate(spark, root, OLD_DAY, NEW_DAY))
    assert found and not any("CASNumber" in columns for columns in found)


def test_file_reshuffle_moves_no_content(spark):
    found = moved(keys.file_reshuffle(P.tag_pair(archive(spark), OLD_DAY, NEW_DAY, keep=[c for c in archive(spark).columns if c != "snapshot_date"])))
    assert found and not any("CASNumber" in columns for columns in found)
