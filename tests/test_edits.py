"""Edits of substance, chemical identities and recovered lines, against plain Python over stored archives and odd rows."""

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapaudit.functions.normal import normal_number, normal_text, registry_number
from snapaudit.operators.validity import snapshot_on
from snapaudit.plans import archive_jobs
from snapaudit.plans.tables import SNAPSHOTS, gate_view, table
from snapaudit.spec import NUMBER_COLUMNS
from tests.conftest import data_root

KEYS = ("APINumber", "UploadKey", "IngredientKey")
SPACE = "[\t-\r \x85\xa0  -     　]+"


def plain_normal(column, text):
    text = re.sub(SPACE, " ", (text or "").lower()).strip(" ")
    if column in NUMBER_COLUMNS and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal(text) + 0
    return text


def plain_number(text):
    text = re.sub(f"^{SPACE}|{SPACE}$", "", text or "")
    digits = text.replace("-", "")[::-1]
    return text if re.fullmatch("[0-9]{2,7}-[0-9]{2}-[0-9]", text) and sum(i * int(d) for i, d in enumerate(digits)) % 10 == int(digits[0]) else None


def one_column(spark, values, function):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_normal_forms(spark):
    numbers = ["1", "1.0", "01.50", "-0.0", "0", "-00", "100", "0.10", ".5", "1.", "1e3", "- 1", "٣", "", "123456789012345678901234567890.10"]
    assert one_column(spark, numbers, normal_number) == [
        "1", "1", "1.5", "0", "0", "0", "100", "0.1", ".5", "1.", "1e3", "- 1", "٣", "", "123456789012345678901234567890.1"]
    texts = [None, "", " A \n b　", "É  x", "a​b"]
    assert one_column(spark, texts, normal_text) == [plain_normal("", t) for t in texts] == ["", "", "a b", "é x", "a​b"]
    cas = ["7732-18-5", " 7732-18-5 ", "7732-18-4", "67-56-1", "proprietary", None, "", "007732-18-5", "12345678-18-5", "7732-18-5\n", "٦7-56-1"]
    assert one_column(spark, cas, registry_number) == [plain_number(t) for t in cas]
    assert one_column(spark, cas, registry_number)[:4] == ["7732-18-5", "7732-18-5", None, "67-56-1"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, spark):
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip("no such archive")
    by_day = defaultdict(list)
    for row in table(spark, root, SNAPSHOTS).drop("raw_filename").collect():
        by_day[row.snapshot_date].append(row.asDict())
    return root, by_day, gate_view(spark, root).kept


def grouped(rows, keys):
    out = defaultdict(list)
    for row in rows:
        if row["APINumber"] is not None and row["UploadKey"] is not None:
            out[tuple(row[k] for k in keys)].append(row)
    return out


def content(row, normal=False):
    return tuple(row[c] if c in KEYS or not normal else plain_normal(c, row[c]) for c in row if c != "snapshot_date")


def test_substantive_edits(spark, archive):
    root, by_day, days = archive
    expected = set()
    for before, day in zip(days, days[1:]):
        old, new = grouped(by_day[before], KEYS[:2]), grouped(by_day[day], KEYS[:2])
        for key in old.keys() & new.keys():
            if Counter(map(content, old[key])) != Counter(map(content, new[key])):
                a, b = (Counter(content(r, True) for r in rows[key]) for rows in (old, new))
                expected.add((*key, day, a != b, (a - b).total(), (b - a).total()))
    assert {tuple(r) for r in archive_jobs.substantive_edits(spark, root).collect()} == expected and expected


def test_chemical_identity_changes(spark, archive):
    root, by_day, days = archive
    expected = set()
    for before, day in zip(days, days[1:]):
        old, new = grouped(by_day[before], KEYS), grouped(by_day[day], KEYS)
        for key in old.keys() & new.keys():
            a, b = (tuple(sorted({plain_number(r["CASNumber"]) for r in rows[key]} - {None})) for rows in (old, new))
            if a != b:
                expected.add((day, *key, "withheld" if not b else "disclosed" if not a else "replaced", a, b))
    assert {(*r[:5], tuple(r[5]), tuple(r[6])) for r in archive_jobs.chemical_identity_changes(spark, root).collect()} == expected


def test_recovered_lines(spark, archive):
    root, by_day, days = archive
    held = {day: grouped(by_day[day], KEYS[:2]) for day in days}
    uploads = {r["UploadKey"] for r in by_day[days[-1]]}
    expected = Counter()
    for key in set().union(*held.values()) - held[days[-1]].keys():
        last = max(d for d in days if key in held[d])
        expected.update((*content(r), last, key[1] in uploads) for r in held[last][key])
    assert Counter(map(tuple, archive_jobs.recover_removed_lines(spark, root).collect())) == expected


def test_history_rebuilds_every_snapshot(spark, archive):
    root, by_day, days = archive
    history = archive_jobs.row_history(spark, root).cache()
    for day in days:
        assert Counter(map(tuple, snapshot_on(history, day).collect())) == Counter(map(content, by_day[day]))
