"""Small row-level operators: dropping lineage, slicing by key, filtering by side, stamping
change records, appending by name and lining up per-file counts.

The composite jobs express these inline inside larger plans; they are
exposed here for callers who build their own steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

# The fixed columns of a change record, in order.
CHANGE_COLUMNS = ["APINumber", "UploadKey", "new_date", "type_of_diff", "fields_changed", "OperatorName", "orig_date"]


def drop_lineage(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove the source-file column (and any ``ignore`` columns), so a row that moved files is not an edit."""
    return rows.drop(spec.lineage, *ignore)


def slice_by_key(rows: DataFrame, keys: DataFrame | dict, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows of the given wells or disclosures.

    ``keys`` is either a dict of column values (one well or one
    disclosure, a plain filter) or a DataFrame of key columns (many, one
    semi-join, which adaptive execution broadcasts when it is small).
    """
    if isinstance(keys, dict):
        cond = F.lit(True)
        for c, v in keys.items():
            cond = cond & (F.col(c) == F.lit(v))
        return rows.where(cond)
    return rows.join(keys.distinct(), list(keys.columns), "left_semi")


def filter_by_side(labelled: DataFrame, sides: Iterable[str], keep: bool = True, side: str = "side") -> DataFrame:
    """Keep (or, with ``keep=False``, drop) rows whose join side is one of ``sides``."""
    hit = F.col(side).isin(list(sides))
    return labelled.where(hit if keep else ~hit)


def stamp_records(rows: DataFrame, label: str | Column, type_of_diff: str, fields: Column | None = None,
                  well: str = "APINumber", upload: str = "UploadKey", operator: str = "OperatorName",
                  orig_date: str = "JobEndDate", keep: Sequence[str] = ()) -> DataFrame:
    """Change records in their fixed seven-column order, stamped with the run label and kind of change.

    Source columns may name struct fields (``rep.upload``); ``keep`` columns
    are carried in front, such as the pair a record belongs to.
    """
    label_col = label if isinstance(label, Column) else F.lit(label)
    return rows.select(
        *keep,
        F.col(well).alias("APINumber"),
        F.col(upload).alias("UploadKey"),
        label_col.cast("string").alias("new_date"),
        F.lit(type_of_diff).alias("type_of_diff"),
        (F.lit("") if fields is None else fields).alias("fields_changed"),
        F.col(operator).alias("OperatorName"),
        F.col(orig_date).alias("orig_date"),
    )


def append_by_name(first: DataFrame, *more: DataFrame) -> DataFrame:
    """Union keeping duplicates, matched by column name; missing columns are null, columns sorted by name."""
    out = first
    for df in more:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*sorted(out.columns))


def align_file_counts(old_counts: DataFrame, new_counts: DataFrame, file: str = "raw_filename",
                      count: str = "n_rows", include_vanished: bool = False) -> DataFrame:
    """Old count beside each new file's count; files that vanished appear only with ``include_vanished``."""
    old = old_counts.select(file, F.col(count).alias("old_count"))
    new = new_counts.select(file, F.col(count).alias("new_count"))
    return old.join(new, file, "full" if include_vanished else "right")
