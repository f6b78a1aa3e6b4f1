"""Jobs against SQL statements of their results, run by DuckDB over the same stored tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from snapaudit.plans import archive_jobs, diff_jobs, ledger_jobs, oracles, store_jobs
from snapaudit.plans.tables import gate_view
from tests.conftest import data_root

TABLES = ["snapshot_lines", "chem_records", "upload_dates", "change_history", "downloads"]
JOBS = {name: getattr(mod, name) for mod in (diff_jobs, archive_jobs, ledger_jobs, store_jobs)
        for name in oracles.names() if hasattr(mod, name)}


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not in the test data")
    return path


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_its_sql(spark, root, name):
    old, new = gate_view(spark, root).latest_pair()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    label = new.isoformat()
    want = con.execute(oracles.statement(name, old.isoformat(), new.isoformat(), label)).fetchall()
    got = JOBS[name](spark, root).collect()
    assert bag(got) == bag(want)
