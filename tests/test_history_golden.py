"""Archive history jobs on a tiny made-up archive of three dates."""

import datetime as dt

from pyspark.sql import functions as F

from snapaudit.operators import keys, timeline
from tests.frames import SNAP_COLS

DAYS = [dt.date(2024, 1, 6), dt.date(2024, 1, 13), dt.date(2024, 1, 20)]

# Made-up rows: U1 moves 001 -> 002 -> 003; U2 moves once; U3 is renamed twice (the first
# line's operator decides); U4 keeps its operator; CAS entries mix real numbers and withheld words.
ROWS = {
    DAYS[0]: ["001,U1,I1,Acme,d,7732-18-5,f", "005,U2,I2,Bolt,d, CBI ,f", "006,U3,I3,Core,d,,f",
              "006,U3,I4,Core,d,Proprietary,f", "007,U4,I5,Dyna,d,67-56-1,f"],
    DAYS[1]: ["002,U1,I1,Acme,d,7732-18-5,f", "005,U2,I2,Bolt,d,NA,f", "006,U3,I3,Core Inc,d,,f",
              "006,U3,I4,Core,d,64-17-5,f", "007,U4,I5,Dyna,d,67-56-1,f"],
    DAYS[2]: ["003,U1,I1,Acme,d,7732-18-5,f", "009,U2,I2,Bolt,d,n/a,f", "006,U3,I3,CORE,d,x,f",
              "007,U4,I5,Dyna,d,67-56-1,f"],
}


def archive(spark):
    rows = [(day, *line.split(",")) for day, lines in ROWS.items() for line in lines]
    return spark.createDataFrame(rows, ["snapshot_date", *SNAP_COLS])


def test_move_chains(spark):
    got = timeline.well_move_chains(spark, archive(spark), DAYS).collect()
    assert [(r[0], r[1], [(m[0], list(m[1]), list(m[2])) for m in r[2]]) for r in got] == [
        ("U1", 2, [(DAYS[1], ["001"], ["002"]), (DAYS[2], ["002"], ["003"])])]


def test_operator_renames(spark):
    got = {tuple(r) for r in timeline.operator_renames(spark, archive(spark), DAYS).collect()}
    assert got == {(DAYS[1], "Core", "Core Inc", 1, 1), (DAYS[2], "Core Inc", "CORE", 1, 1)}


def test_withheld_share(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in keys.withheld_cas_share(archive(spark)).collect()}
    assert got[(DAYS[0], "Core")] == (2, 2)
    assert got[(DAYS[0], "Bolt")] == (1, 1)
    assert got[(DAYS[1], "Core")] == (1, 0)
    assert got[(DAYS[1], "Core Inc")] == (1, 1)
    assert got[(DAYS[2], "Bolt")] == (1, 1)
    assert got[(DAYS[2], "CORE")] == (1, 0)
    assert got[(DAYS[2], "Dyna")] == (1, 0)
    assert keys.withheld_cas_share(archive(spark)).where(F.col("share") > 1).count() == 0
