"""Stores work from nothing, after a stopped write, and with any text in their keys."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from snapaudit.operators.links import well_link_components
from snapaudit.plans.tables import SNAPSHOTS, gate_view, table
from snapaudit.session import new_work_dir, read_or_empty
from snapaudit.spec import DISCLOSURE_SPEC as S

CURATED = "UploadKey string, IngredientKey string, bgCAS string"


def test_long_chain_of_wells_is_one_component(spark):
    links = [(f"{i + j:06d}", f"u{i}") for i in range(3000) for j in (0, 1)] + [("x", "alone"), (None, "u1"), ("y", None)]
    found = well_link_components(spark.createDataFrame(links, "APINumber string, UploadKey string"))
    assert [tuple(r) for r in found.select("component", "n_wells").distinct().collect()] == [("000000", 3001)]


def test_store_that_was_never_filled_is_empty(spark, tmp_path):
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    for name in ("absent", "stopped"):
        assert read_or_empty(spark, str(tmp_path / name), "a int").collect() == []


def test_gate_follows_the_archive_within_a_session(spark, small_root):
    root = new_work_dir(spark, "growing")
    archive = table(spark, small_root, SNAPSHOTS)
    days = sorted(r[0] for r in archive.select(S.date).distinct().collect())
    path = f"{root}/{SNAPSHOTS}.parquet"
    archive.where(F.col(S.date) < F.lit(days[-1])).write.partitionBy(S.date).parquet(path)
    assert [r[0] for r in gate_view(spark, root).rows] == days[:-1]
    archive.where(F.col(S.date) == F.lit(days[-1])).write.mode("append").partitionBy(S.date).parquet(path)
    assert [r[0] for r in gate_view(spark, root).rows] == days
