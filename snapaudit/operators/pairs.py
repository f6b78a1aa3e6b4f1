"""Selecting and tagging the rows of the snapshots being compared.

Every diff starts from rows tagged with the side they come from. A single
pair is two filtered scans of the archive (the filter reaches the Parquet
reader); many pairs at once are one scan joined to a tiny table of roles,
so a backfill over the whole archive reads each snapshot once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

IS_OLD = "_is_old"
PAIR = "_pair"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def keyed(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows whose disclosure key is complete; rows missing a key part are ignored."""
    return rows.where(F.col(spec.well).isNotNull() & F.col(spec.upload).isNotNull())


def snapshot(archive: DataFrame, day, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """All rows of one archived snapshot."""
    return archive.where(F.col(spec.date) == F.lit(as_date(day)))


def tag_pair(archive: DataFrame, old_day, new_day, spec: SnapshotSpec = DISCLOSURE_SPEC,
             keep: Sequence[str] | None = None, complete_keys: bool = True) -> DataFrame:
    """Rows of the old and new snapshot with a boolean side tag.

    ``keep`` names the columns carried along; by default the compared
    columns (everything but the snapshot date and the source file). Rows
    missing a disclosure key part are dropped unless ``complete_keys`` is
    false.
    """
    cols = list(keep) if keep is not None else spec.compared(archive.columns)

    def side(day, flag):
        rows = snapshot(archive, day, spec)
        rows = keyed(rows, spec) if complete_keys else rows
        return rows.select(*cols, F.lit(flag).alias(IS_OLD))

    return side(old_day, True).unionByName(side(new_day, False))


def tag_frames(old: DataFrame, new: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Keyed rows of two snapshots held in tables of their own, tagged with their side; columns match by name.

    Different column names are an error that names them.
    """
    cols = spec.compared(old.columns)
    gone, added = sorted(set(cols) - set(new.columns)), sorted(set(spec.compared(new.columns)) - set(cols))
    if gone or added:
        raise ValueError(f"the snapshots have different columns; only in the old one: {gone}, only in the new one: {added}")
    sides = [keyed(rows, spec).select(*cols, F.lit(flag).alias(IS_OLD)) for rows, flag in ((old, True), (new, False))]
    return sides[0].unionByName(sides[1])


def tag_pairs(spark: SparkSession, archive: DataFrame, pairs: Sequence[tuple], spec: SnapshotSpec = DISCLOSURE_SPEC,
              keep: Sequence[str] | None = None) -> DataFrame:
    """Keyed rows of many (old day, new day, label) pairs, tagged with side and label.

    A snapshot that is the new side of one pair and the old side of the
    next is read once and emitted once per role.
    """
    cols = list(keep) if keep is not None else spec.compared(archive.columns)
    roles = [(as_date(o), str(label), True) for o, _, label in pairs]
    roles += [(as_date(n), str(label), False) for _, n, label in pairs]
    role_df = spark.createDataFrame(roles, f"{spec.date} date, {PAIR} string, {IS_OLD} boolean")
    days = sorted({r[0] for r in roles})
    rows = keyed(archive.where(F.col(spec.date).isin(days)), spec)
    # Spark does not know how small a table made from Python rows is; without the hint it would deal the archive out by date.
    return rows.join(F.broadcast(role_df), spec.date).select(PAIR, *cols, IS_OLD)
