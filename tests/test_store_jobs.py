"""Jobs that write stores return what they stored, and a rerun over a store adds nothing."""

from pyspark.sql import functions as F

from snapaudit.operators import keys
from snapaudit.plans import diff_jobs, store_jobs
from snapaudit.plans.tables import  SNAPSHOTS, table
from snapaudit.session import new_work_dir
from tests.frames import  archive


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stored_change_run_equals_the_diff(spark, mid_root):
    assert rows(store_jobs.change_log(spark, mid_root)) == rows(diff_jobs.change_log(spark, mid_root))


def test_stored_change_run_keeps_blank_field_lists(spark, mid_root):
    removals = store_jobs.change_log(spark, mid_root).where(F.col("type_of_diff") == "disclosure removed")
    assert removals.count() > 0
    assert removals.where(F.col("fields_changed").isNull() | (F.col("fields_changed") != "")).count() == 0


def test_quarantine_side_table_holds_the_held_rows(spark, mid_root):
    archive = table(spark, mid_root, SNAPSHOTS)
    held, clean = keys.key_quarantine(archive, store_jobs.S)
    assert rows(store_jobs.key_quarantine(spark, mid_root)) == rows(held)
    assert held.count() + clean.count() == archive.count()
    assert rows(clean.unionByName(archive.exceptAll(clean))) == rows(archive)


def test_report_parts_read_in_order_give_the_sorted_report(spark, mid_root):
    import glob

    from snapaudit.plans.report import audit_report, write_report

    report = audit_report(spark, mid_root)
    path = f"{new_work_dir(spark, 'report')}/text"
    write_report(report, path)
    lines = []
    for part in sorted(glob.glob(f"{path.removeprefix('file:')}/part-*")):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    want = [r[0] for r in report.orderBy("section", "key", "seq", "line").select("line").collect()]
    assert lines == want and len(lines) > 0
