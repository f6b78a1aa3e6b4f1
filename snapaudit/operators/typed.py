"""Snapshots in typed columns, with the values that cannot be read set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.normal import read_day, read_flag, read_number, stripped
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def _readers(columns: list[str], spec: SnapshotSpec) -> dict[str, Column]:
    """Per column that is more than text, its typed value."""
    kinds = ((spec.times, read_day), (spec.numbers, read_number), (spec.flags, read_flag))
    return {c: read(F.col(c)) for names, read in kinds for c in names if c in columns}


def _failed(column: str, value: Column) -> Column:
    return value.isNull() & (stripped(F.col(column)) != "")


def typed_rows(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Every row with days, numbers and flags as such, other text as it is, and the sorted names of its ``unreadable`` columns.

    Null and blank values are missing, not unreadable.
    """
    columns = spec.compared(rows.columns)
    values = _readers(columns, spec)
    bad = F.array_compact(F.array(*[F.when(_failed(c, values[c]), F.lit(c)) for c in sorted(values)]))
    return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in columns], bad.alias("unreadable"))


def unreadable_values(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """One row per value that ``typed_rows`` cannot read: disclosure, line, column and the text as published."""
    values = _readers(rows.columns, spec)
    bad = F.array_compact(F.array(*[
        F.when(_failed(c, value), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c, value in values.items()]))
    return rows.select(*spec.disclosure, spec.line, F.inline(bad))
