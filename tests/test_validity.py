"""The history of rows against the snapshots that it was made from."""

import datetime as dt
from collections import Counter

from snapaudit.operators.validity import row_history, snapshot_on

DAYS = [dt.date(2024, 1, d) for d in (1, 4, 8, 11)]
SCHEMA = "snapshot_date date, raw_filename string, APINumber string, UploadKey string"


def test_periods_follow_presence_and_copies(spark):
    held = {("a", "1"): (1, 1, 1, 1), ("b", None): (2, 2, 1, 0), (None, ""): (1, 0, 0, 1), ("c", "2"): (0, 3, 3, 0)}
    rows = [(day, f"f{k}", *row) for row, copies in held.items() for day, n in zip(DAYS, copies) for k in range(n)]
    skipped = [(dt.date(2024, 1, 6), "f", "a", "1")]
    history = row_history(spark.createDataFrame(rows + skipped, SCHEMA), DAYS)
    a, b, c, d = DAYS
    assert {tuple(r) for r in history.collect()} == {
        ("a", "1", 1, a, None), ("b", None, 2, a, c), ("b", None, 1, c, d), (None, "", 1, a, b), (None, "", 1, d, None), ("c", "2", 3, b, d)}
    for day in DAYS:
        assert Counter(map(tuple, snapshot_on(history, day).collect())) == Counter(r[2:] for r in rows if r[0] == day)
