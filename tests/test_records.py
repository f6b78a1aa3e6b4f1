"""Row-level operators and gate views on small made-up frames."""

import datetime as dt

from pyspark.sql import functions as F

from snapaudit.operators import catalog, records
from tests.frames import OLD_DAY, archive


def test_drop_and_slice(spark):
    rows = archive(spark)
    assert "raw_filename" not in records.drop_lineage(rows).columns
    one = records.slice_by_key(rows, {"APINumber": "004", "UploadKey": "U5"})
    assert one.count() == 4
    keys = spark.createDataFrame([("003",), ("006",), ("006",)], "APINumber string")
    assert {r[0] for r in records.slice_by_key(rows, keys).select("APINumber").collect()} == {"003", "006"}
    assert records.slice_by_key(rows, keys).count() == 7


def test_filter_by_side(spark):
    labelled = spark.createDataFrame([("a", "both"), ("b", "old_only"), ("c", "new_only")], "k string, side string")
    assert {r[0] for r in records.filter_by_side(labelled, ["both"]).collect()} == {"a"}
    assert {r[0] for r in records.filter_by_side(labelled, ["both"], keep=False).collect()} == {"b", "c"}


def test_stamp_and_append(spark):
    gone = spark.createDataFrame([("001", "U1", "Acme", "1/2/2020")], "APINumber string, UploadKey string, "
                                 "OperatorName string, JobEndDate string")
    stamped = records.stamp_records(gone, "2024-01-20", "disclosure removed")
    assert stamped.columns == records.CHANGE_COLUMNS
    assert stamped.first() == ("001", "U1", "2024-01-20", "disclosure removed", "", "Acme", "1/2/2020")
    a = spark.createDataFrame([("x", 1)], "b string, a int")
    b = spark.createDataFrame([("y", "z")], "b string, c string")
    both = records.append_by_name(a, b, a)
    assert both.columns == ["a", "b", "c"]
    assert sorted(both.collect(), key=repr) == sorted([(1, "x", None), (None, "y", "z"), (1, "x", None)], key=repr)


def test_align_file_counts(spark):
    old = spark.createDataFrame([("f1", 3), ("f2", 1)], "raw_filename string, n_rows long")
    new = spark.createDataFrame([("f2", 2), ("f3", 5)], "raw_filename string, n_rows long")
    assert set(records.align_file_counts(old, new).collect()) == {("f2", 1, 2), ("f3", None, 5)}
    assert ("f1", 3, None) in set(records.align_file_counts(old, new, include_vanished=True).collect())


def test_gate_views(spark):
    days = [OLD_DAY + dt.timedelta(days=i) for i in range(5)]
    # Made-up catalog: accepted, unchanged copy, shrunken download, real change, regrown copy of it.
    cat = spark.createDataFrame(list(zip(days, [10, 10, 4, 12, 12], [1, 1, 2, 3, 3])),
                                "snapshot_date date, size long, digest long")
    gate = catalog.arrival_gate(cat.withColumn("digest", F.col("digest").cast("decimal(38,0)")))
    assert [r[0] for r in catalog.shrink_gate(gate).collect()] == [days[2]]
    assert sorted(r[0] for r in catalog.unchanged_gate(gate).collect()) == [days[1], days[4]]
    assert [tuple(r) for r in catalog.snapshot_pairs(gate).collect()] == [(days[0], days[3])]
