"""Hand-worked cases: a small pair of snapshots, a ledger update and an arrival sequence."""

import datetime as dt

from pyspark.sql import functions as F

from snapaudit.operators import catalog
from snapaudit.operators import pairs as P
from snapaudit.operators.changes import PairDiff
from snapaudit.operators.keys import file_count_drift
from tests.frames import NEW_DAY, OLD_DAY, archive


def change_log(spark, label="2024-01-20"):
    d = PairDiff(P.tag_pair(archive(spark), OLD_DAY, NEW_DAY))
    return {tuple(r) for r in d.change_log(F.lit(label)).collect()}


def test_change_log(spark):
    assert change_log(spark) == {
        ("002", "U2", "2024-01-20", "disclosure removed", "", "Bolt", "2020-02-01"),
        ("007", "U8", "2024-01-20", "disclosure removed", "", "Gale", "2020-08-01"),
        ("003", "U3", "2024-01-20", "changes within disclosure", "CASNumber; ", "Core", "2020-03-01"),
        ("004", "U5", "2024-01-20", "changes within disclosure", "OperatorName; ", "Dyna", "2020-05-01"),
        ("005", "U6", "2024-01-20", "changes within disclosure",
         "APINumber; CASNumber; JobEndDate; OperatorName; UploadKey; ", "Echo", "2020-06-01"),
    }


def test_well_tallies(spark):
    d = PairDiff(P.tag_pair(archive(spark), OLD_DAY, NEW_DAY))
    got = {r[0]: tuple(r[1:]) for r in d.well_row_tally().collect()}
    assert got == {"003": (1, 1, 1), "004": (0, 2, 2), "005": (1, 0, 1)}
    differs = {(r[0], r[1]): r[2] for r in d.disclosure_differs().collect()}
    assert differs[("006", "U7")] is True and differs[("001", "U1")] is False


def test_file_drift(spark):
    tagged = P.tag_pair(archive(spark), OLD_DAY, NEW_DAY, keep=["raw_filename"], complete_keys=False)
    got = {tuple(r) for r in file_count_drift(tagged).collect()}
    assert got == {("f3.csv", 2, 3), ("f5.csv", None, 2)}


def test_arrival_sequence(spark):
    seq = [("2024-01-01", 100, "a"), ("2024-01-02", 100, "a"), ("2024-01-03", 90, "b"), ("2024-01-04", 95, "c"),
           ("2024-01-05", 100, "d"), ("2024-01-06", 100, "d"), ("2024-01-13", 99, "e"), ("2024-01-20", 120, "f")]
    cat = spark.createDataFrame([(dt.date.fromisoformat(d), s, g) for d, s, g in seq],
                                "snapshot_date date, size bigint, digest string")
    got = [tuple(r) for r in catalog.arrival_gate(cat).orderBy("snapshot_date").collect()]
    day = dt.date.fromisoformat
    assert got == [
        (day("2024-01-01"), "accepted", None, False),
        (day("2024-01-02"), "unchanged", None, False),
        (day("2024-01-03"), "rejected", None, False),
        (day("2024-01-04"), "rejected", None, False),
        (day("2024-01-05"), "accepted", day("2024-01-01"), False),
        (day("2024-01-06"), "unchanged", None, True),
        (day("2024-01-13"), "rejected", None, False),
        (day("2024-01-20"), "accepted", day("2024-01-05"), True),
    ]
