"""Jobs over the current data, against plain Python over stored archives and odd rows."""

import datetime as dt
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from snapaudit.operators.pairs import snapshot
from snapaudit.operators.successors import CONTENT
from snapaudit.operators.twins import double_disclosures
from snapaudit.operators.typed import typed_rows, unreadable_values
from snapaudit.plans import archive_jobs, current_jobs, diff_jobs
from snapaudit.plans.tables import CURATED, HISTORY, LEDGER, SNAPSHOTS, gate_view, table
from snapaudit.spec import FLAG_COLUMNS, NUMBER_COLUMNS, TIME_COLUMNS
from tests.conftest import data_root
from tests.test_edits import SPACE, grouped, plain_number

DISCLOSURE = ("APINumber", "UploadKey")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, spark):
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip("no such archive")
    by_day = defaultdict(list)
    for row in table(spark, root, SNAPSHOTS).drop("raw_filename").collect():
        by_day[row.snapshot_date].append(row.asDict())
    return root, by_day, gate_view(spark, root)


def plain_value(column, text):
    """The typed value of ``text`` and whether it is unreadable."""
    text = re.sub(f"^{SPACE}|{SPACE}\\Z", "", text or "")
    value = None
    if column in NUMBER_COLUMNS and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        value = float(text)
    if column in FLAG_COLUMNS:
        value = {"true": True, "false": False}.get(text.lower())
    if column in TIME_COLUMNS and re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M", text):
        try:
            value = dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p").date()
        except ValueError:
            pass
    return value, value is None and text != ""


def plain_typed(row):
    typed = {c: plain_value(c, row[c]) for c in row if c in (*NUMBER_COLUMNS, *FLAG_COLUMNS, *TIME_COLUMNS)}
    return (*(typed[c][0] if c in typed else row[c] for c in row if c != "snapshot_date"), tuple(sorted(c for c in typed if typed[c][1])))


def first_values(rows, columns):
    """Per column, the value of the row with the lowest line key among those that have one."""
    for column in columns:
        found = [((r["IngredientKey"] is not None, r["IngredientKey"] or ""), r[column]) for r in rows if r[column] is not None]
        yield min(found)[1] if found else None


def close(got, expected):
    """Equal rows, but for rounding of sums."""
    key = lambda r: tuple((v is not None, str(v)) for v in r if not isinstance(v, float))
    got, expected = sorted(map(tuple, got), key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


def test_odd_values_are_read_or_set_aside(spark):
    # Made-up values: right ones, near misses and blanks.
    times = ["1/2/2024 12:00:00 AM", " 02/29/2024 1:59:59 PM　", "2/30/2024 1:00:00 AM", "2/3/2024 13:00:00 PM", "2/3/2024 0:00:00 AM", "2/3/2024",
             "1/1/2024 1:00:00 am", "2024-01-02", "", " \t", None, "1/2/2024 12:00:00 AM\n", "٢/3/2024 1:00:00 AM"]
    numbers = ["1", "-1.50", "+1", ".5", "5.", "1e3", "NaN", "1,000", "", None, " 007\n", "-0", "٣"]
    flags = ["True", "FALSE", " true ", "yes", "1", "t", "", None, "false\n", "tru e", "T", "f", "TRUE"]
    rows = [(f"{i}", " u ", "", *r) for i, r in enumerate(zip(times, numbers, flags))]
    columns = ["APINumber", "UploadKey", "IngredientKey", "JobEndDate", "TVD", "FederalWell"]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    plain = [dict(zip(columns, r)) for r in rows]
    got = {(*r[:-1], tuple(r[-1])) for r in typed_rows(frame).collect()}
    assert got == {plain_typed(r) for r in plain}
    aside = {(*(r[c] for c in columns[:3]), c, r[c]) for r in plain for c in plain_typed(r)[-1]}
    assert {tuple(r) for r in unreadable_values(frame).collect()} == aside and len(aside) > 15


def test_typed_snapshot(spark, archive):
    root, by_day, gate = archive
    got = Counter((*r[:-1], tuple(r[-1])) for r in current_jobs.typed_snapshot(spark, root).collect())
    assert got == Counter(map(plain_typed, by_day[gate.accepted[-1]]))


def test_chemical_use(spark, archive):
    root, by_day, _ = archive
    uploads = grouped([{**r, "APINumber": ""} for r in by_day[max(by_day)]], ["UploadKey"])
    jobs = {key[0]: tuple(first_values(rows, ["StateName", "CountyName", "JobEndDate"])) for key, rows in uploads.items()}
    groups = defaultdict(list)
    for r in table(spark, root, CURATED).collect():
        state, county, end = jobs.get(r.UploadKey, (None, None, None))
        day = plain_value("JobEndDate", end)[0]
        groups[r.bgCAS, state, county, day and day.year].append(r)
    expected = []
    for key, rows in groups.items():
        masses = [r.calcMass for r in rows if r.calcMass is not None and not math.isnan(r.calcMass)]
        expected.append((*key, len(rows), len({r.UploadKey for r in rows} - {None}), len(rows) - len(masses), sum(masses) if masses else None))
    close(current_jobs.chemical_use(spark, root).collect(), expected)


def test_chemical_translation(spark, archive):
    root, by_day, _ = archive
    names, codes, found = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in by_day[max(by_day)]:
        if r["UploadKey"] and r["IngredientKey"]:
            names[r["UploadKey"], r["IngredientKey"]].add((r["CASNumber"], r["IngredientName"]))
    for r in table(spark, root, CURATED).where("bgCAS IS NOT NULL").collect():
        codes[r.UploadKey, r.IngredientKey].add(r.bgCAS)
    for line, held in names.items():
        if len(held) == 1:
            found[min(held, key=str)].append(codes.get(line, set()))
    expected = {(*name, len(lines), tuple(sorted(set().union(*lines))), sum(not c for c in lines)) for name, lines in found.items()}
    assert {(*r[:3], tuple(r[3]), r[4]) for r in current_jobs.chemical_translation(spark, root).collect()} == expected


def test_chemical_mass_balance(spark, archive):
    root, by_day, gate = archive
    expected = []
    for before, day in gate.pairs:
        masses = [defaultdict(Counter), defaultdict(Counter)]
        for side, rows in zip(masses, (by_day[before], by_day[day])):
            for key, lines in grouped(rows, DISCLOSURE).items():
                for r in lines:
                    side[key, plain_number(r["CASNumber"])][plain_value("MassIngredient", r["MassIngredient"])[0]] += 1
        held = [{key for key, _ in side} for side in masses]
        total = lambda side, keys, cas: sum((m * n for (k, c), found in masses[side].items() if k in keys and c == cas for m, n in found.items() if m is not None), 0.0)
        for cas in {c for side in masses for _, c in side}:
            both, restated = held[0] & held[1], 0
            for key in both:
                a, b = ({m: n for m, n in side.get((key, cas), {}).items() if m is not None} for side in masses)
                restated += a != b
            expected.append((day, cas, total(0, held[0] - held[1], cas), total(1, held[1] - held[0], cas), total(0, both, cas), total(1, both, cas), restated))
    close(current_jobs.chemical_mass_balance(spark, root).collect(), expected)


def test_disclosure_change_log(spark, archive):
    root, by_day, gate = archive
    before, day = gate.pairs[-1]
    removed = {tuple(r) for r in diff_jobs.removed_disclosures(spark, root, before, day).collect()}
    old, new = (grouped(by_day[d], DISCLOSURE) for d in (before, day))
    edited = set()
    columns = [c for c in by_day[day][0] if c not in ("snapshot_date", "IngredientKey")]
    for key in old.keys() & new.keys():
        if Counter(tuple(r[c] for c in r if c != "snapshot_date") for r in old[key]) != Counter(tuple(r[c] for c in r if c != "snapshot_date") for r in new[key]):
            a, b = (grouped(side[key], ["IngredientKey"]) for side in (old, new))
            changed = set(columns) if a.keys() ^ b.keys() else set()
            changed |= {c for line in a.keys() & b.keys() for c in columns if len({r[c] for r in a[line] + b[line]}) > 1}
            fields = "".join(f"{c}; " for c in sorted(changed))
            edited.add((*key, day.isoformat(), "changes within disclosure", fields, *first_values(old[key], ["OperatorName", "JobEndDate"])))
    assert {tuple(r) for r in diff_jobs.disclosure_change_log(spark, root, before, day).collect()} == removed | edited
    assert edited and diff_jobs.disclosure_change_log(spark, root, day, day).isEmpty()


def test_audited_disclosures(spark, archive):
    root, by_day, gate = archive
    latest = snapshot(table(spark, root, SNAPSHOTS), gate.accepted[-1]).collect()
    life = {tuple(r[:2]): (r.first_seen, r.has_gap) for r in archive_jobs.disclosure_lifecycle(spark, root).collect()}
    added = {r.UploadKey: r.date_added for r in table(spark, root, LEDGER).collect()}
    wells = Counter(r[0] for r in set(map(tuple, table(spark, root, HISTORY).collect())) if r[3] == "changes within disclosure")
    edits = defaultdict(list)
    for r in archive_jobs.disclosure_edit_dates(spark, root).collect():
        edits[tuple(r[:2])].append((r.snapshot_date, r.fields))
    expected = set()
    for key in {(r.APINumber, r.UploadKey) for r in latest if r.APINumber is not None and r.UploadKey is not None}:
        found = edits[key]
        expected.add((*key, *life[key], added.get(key[1]), len(found), max((d for d, _ in found), default=None),
                      tuple(sorted({f for _, fields in found for f in fields})), wells[key[0]]))
    assert {(*r[:7], tuple(r[7]), r[8]) for r in current_jobs.audited_disclosures(spark, root).collect()} == expected


def plain_twins(held):
    """``held`` maps disclosures to their sets of contents."""
    near = {a: {b for b in held if a != b and 2 * len(held[a] & held[b]) > len(held[a] | held[b])} for a in held}
    for key in held:
        group, open_ends = {key}, [key]
        while open_ends:
            fresh = near[open_ends.pop()] - group
            group |= fresh
            open_ends += fresh
        yield (*key, len(held[key]), len(near[key]), *min(group))


def test_twins_of_made_up_disclosures(spark):
    pick = random.Random(5)
    names = [None, "", *"abcdefghijklmnopqrstuvwxyz"]
    rows = [(f"w{i % 7}", f"u{i}", pick.choice(names[:pick.choice([3, 5, 9, 28])])) for i in range(120) for _ in range(pick.randint(1, 9))]
    held = defaultdict(set)
    for api, upload, name in rows:
        held[api, upload] |= {name} - {None, ""}
    frame = spark.createDataFrame([*rows, (None, "u", "a"), ("w", None, "a")], "APINumber string, UploadKey string, Purpose string")
    got = double_disclosures(frame, content=["Purpose"]).collect()
    assert len(got) == len(held) and {tuple(r) for r in got} == set(plain_twins(held))
    assert double_disclosures(frame.where("false"), content=["Purpose"]).isEmpty()


def test_double_disclosures(spark, archive):
    root, by_day, gate = archive
    held = {key: {c for c in (tuple(r[c] for c in CONTENT) for r in rows) if any(c)} for key, rows in grouped(by_day[gate.accepted[-1]], DISCLOSURE).items()}
    assert {tuple(r) for r in current_jobs.double_disclosures(spark, root).collect()} == set(plain_twins(held))
