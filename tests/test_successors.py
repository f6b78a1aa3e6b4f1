"""Successors of removed disclosures, against a comparison of all pairs."""

import os
import random
from collections import defaultdict

import pytest

from snapaudit.operators.pairs import IS_OLD
from snapaudit.operators.successors import CONTENT, removal_successors
from snapaudit.plans import archive_jobs
from snapaudit.plans.tables import SNAPSHOTS, gate_view, table
from tests.conftest import data_root


def plain(old, new):
    """``old`` and ``new`` map disclosures to their sets of lines."""
    out = set()
    for key in old.keys() - new.keys():
        shared = min(((-len(old[key] & lines), other) for other, lines in new.items() if other not in old and old[key] & lines), default=(0, (None, None)))
        out.add((*key, len(old[key]), *shared[1], -shared[0]))
    return out


@pytest.mark.parametrize("common", [100, 3, 0])
def test_common_lines_do_not_change_the_result(spark, common):
    pick = random.Random(3)
    # Made-up lines; the first few are very common, and null and blank differ.
    lines = [None, "", *"abcdefghijklmnopqrst"]
    sides = [{(f"w{i % 9}", f"{name}{i}"): {pick.choice(lines[:pick.choice([3, 5, 22])]) for _ in range(pick.randint(1, 6))} for i in range(60)}
             for name in ("old", "new")]
    for k in range(5):
        sides[0]["w", f"both{k}"], sides[1]["w", f"both{k}"] = {"a"}, {"b"}
    rows = [(*key, line, side == 0) for side in (0, 1) for key, held in sides[side].items() for line in held for _ in range(2)]
    tagged = spark.createDataFrame(rows, f"APINumber string, UploadKey string, Purpose string, {IS_OLD} boolean")
    got = removal_successors(tagged, content=["Purpose"], common=common)
    assert {tuple(r) for r in got.collect()} == plain(*sides)


def test_stored_archive(spark):
    root = os.path.join(data_root(), "sf0.01")
    by_day = defaultdict(lambda: defaultdict(set))
    for row in table(spark, root, SNAPSHOTS).where("APINumber IS NOT NULL AND UploadKey IS NOT NULL").collect():
        by_day[row.snapshot_date][row.APINumber, row.UploadKey].add(tuple(row[c] for c in CONTENT))
    days = gate_view(spark, root).kept
    expected = {(*r[:2], day, *r[2:]) for before, day in zip(days, days[1:]) for r in plain(by_day[before], by_day[day])}
    assert {tuple(r) for r in archive_jobs.removal_successors(spark, root).collect()} == expected and expected
