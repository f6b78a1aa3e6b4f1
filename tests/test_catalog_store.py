"""The stored catalog gives the same gate as fingerprinting, and follows changes to the archive's files."""

from pyspark.sql import functions as F

from snapaudit.operators import catalog
from snapaudit.plans.tables import SNAPSHOTS, stored_catalog, table
from snapaudit.session import new_work_dir
from snapaudit.spec import DISCLOSURE_SPEC as S


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_catalog_equals_fingerprints(spark, small_root):
    want = rows(catalog.snapshot_fingerprint(table(spark, small_root, SNAPSHOTS), S))
    assert rows(stored_catalog(spark, small_root)) == want
    assert rows(stored_catalog(spark, small_root)) == want


def test_partitioned_archive_refingerprints_only_changed_dates(spark, small_root):
    root = new_work_dir(spark, "catalog-archive")
    archive = table(spark, small_root, SNAPSHOTS)
    archive.write.partitionBy(S.date).parquet(f"{root}/{SNAPSHOTS}.parquet")
    first = {r[0]: tuple(r) for r in stored_catalog(spark, root).collect()}
    days = sorted(first)
    # Rewrite the last date's partition with one row fewer: only that date's catalog row changes.
    last = days[-1]
    fewer = archive.where(F.col(S.date) == F.lit(last)).orderBy(S.line, S.upload).offset(1)
    (fewer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(S.date)
     .parquet(f"{root}/{SNAPSHOTS}.parquet"))
    second = {r[0]: tuple(r) for r in stored_catalog(spark, root).collect()}
    assert sorted(second) == days
    assert all(second[d] == first[d] for d in days[:-1])
    assert second[last][1] == first[last][1] - 1
    want = rows(catalog.arrival_gate(catalog.snapshot_fingerprint(table(spark, root, SNAPSHOTS), S)))
    assert rows(catalog.arrival_gate(stored_catalog(spark, root))) == want
