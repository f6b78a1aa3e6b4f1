"""Jobs that compare two snapshots of the archive.

Each takes the folder holding the tables and, optionally, the old and new
snapshot dates and the run label; by default it compares the latest
accepted snapshot with the accepted one before it and labels the run
with the newer date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import pairs as P
from snapaudit.operators.changes import PairDiff
from snapaudit.operators import diff
from snapaudit.operators.diff import disclosure_digests, rows_behind_changes, shared_disclosures, tuple_counts
from snapaudit.session import stage
from snapaudit.plans.tables import SNAPSHOTS, gate_view, label_of, table
from snapaudit.functions.rows import row_hash as hash_of
from snapaudit.operators import keys as K
from snapaudit.operators.catalog import with_row_text
from snapaudit.operators.changes import hashed_changed_wells as find_hashed
from snapaudit.operators.changes import operator_edit_rate as edit_rate
from snapaudit.spec import DISCLOSURE_SPEC


def _resolve(spark: SparkSession, root: str, old_date, new_date, label):
    if old_date is None or new_date is None:
        old_date, new_date = gate_view(spark, root).latest_pair()
    return P.as_date(old_date), P.as_date(new_date), label if label is not None else label_of(P.as_date(new_date))


def pair_diff(spark: SparkSession, root: str, old_date=None, new_date=None, label=None, staged: bool = True):
    """The diff of a pair and its run label.

    With ``staged`` the distinct tuples of the pair (the one full-width
    aggregation) are computed once and stored, which pays off for every
    product built from more than one branch over them. Equal rows then
    meet in a shuffle before they are counted: few rows of a snapshot are
    equal, so counting them where they are read would only fill memory.
    """
    old_date, new_date, label = _resolve(spark, root, old_date, new_date, label)
    archive = table(spark, root, SNAPSHOTS)
    tagged = P.tag_pair(archive, old_date, new_date, DISCLOSURE_SPEC)
    together = tagged.repartition(*diff.data_columns(tagged))
    tuples = stage(spark, tuple_counts(together), "pair-tuples") if staged else None
    return PairDiff(tagged, tuples=tuples), F.lit(label)


def count_diff(spark: SparkSession, root: str, old_date=None, new_date=None, keep: Sequence[str] = ()) -> PairDiff:
    """The diff of a pair for products that count rows: digests stand for the rows, so only keys and ``keep`` are moved."""
    old_date, new_date, _ = _resolve(spark, root, old_date, new_date, None)
    rows = diff.digested(P.tag_pair(table(spark, root, SNAPSHOTS), old_date, new_date, DISCLOSURE_SPEC), keep)
    return PairDiff(rows, tuples=stage(spark, tuple_counts(rows), "digest-tuples"))


def diff_of_changes(tagged: DataFrame, by: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC) -> PairDiff:
    """A diff for change records alone: full rows are shuffled and stored only for disclosures whose digests tell of a change."""
    spark = tagged.sparkSession
    digests = stage(spark, disclosure_digests(tagged, spec, by), "digests")
    rows = rows_behind_changes(tagged, digests, spec, by)
    return PairDiff(rows, spec, by, tuples=stage(spark, tuple_counts(rows, by), "changed-tuples"))


def _changes(spark: SparkSession, root: str, old_date, new_date, label=None):
    old_date, new_date, label = _resolve(spark, root, old_date, new_date, label)
    return diff_of_changes(P.tag_pair(table(spark, root, SNAPSHOTS), old_date, new_date, DISCLOSURE_SPEC)), F.lit(label)


def change_log(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    """Removed disclosures and silently edited wells between two snapshots."""
    d, lab = _changes(spark, root, old_date, new_date, label)
    return d.change_log(lab)


def disclosure_change_log(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    """Removed disclosures and silently edited ones between two snapshots."""
    d, lab = _changes(spark, root, old_date, new_date, label)
    return d.disclosure_change_log(lab)


def removed_disclosures(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    d, lab = _changes(spark, root, old_date, new_date, label)
    return d.removed_disclosures(lab)


def changed_wells(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    d, lab = _changes(spark, root, old_date, new_date, label)
    return d.changed_wells(lab)


def disclosure_presence(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """The side or sides of each disclosure, from its keys alone."""
    return diff.presence_side(diff.sides(_pair_rows(spark, root, old_date, new_date, keep=DISCLOSURE_SPEC.disclosure))).select(
        *DISCLOSURE_SPEC.disclosure, "side")


def row_diff(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return pair_diff(spark, root, old_date, new_date)[0].row_diff()


def disclosure_differs(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return count_diff(spark, root, old_date, new_date).disclosure_differs()


def affected_wells(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return count_diff(spark, root, old_date, new_date).affected_wells()


def well_row_tally(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return count_diff(spark, root, old_date, new_date).well_row_tally()


def well_representative(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return _changes(spark, root, old_date, new_date)[0].well_representative()


def changed_fields(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return _changes(spark, root, old_date, new_date)[0].changed_fields()


def field_diff(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return _changes(spark, root, old_date, new_date)[0].field_diff()


def header_diff_sample(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return _changes(spark, root, old_date, new_date)[0].header_diff_sample()


def align_lines(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return pair_diff(spark, root, old_date, new_date)[0].align_lines()


def cell_mismatch(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return pair_diff(spark, root, old_date, new_date)[0].cell_mismatch()


def _pair_rows(spark, root, old_date, new_date, complete_keys=True, keep=None):
    old_date, new_date, _ = _resolve(spark, root, old_date, new_date, None)
    return P.tag_pair(table(spark, root, SNAPSHOTS), old_date, new_date, DISCLOSURE_SPEC, keep=keep,
                      complete_keys=complete_keys)


def restrict_to_shared(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Rows of both snapshots in disclosures present in both, without the source file."""
    S = DISCLOSURE_SPEC
    old_date, new_date, _ = _resolve(spark, root, old_date, new_date, None)
    archive = table(spark, root, SNAPSHOTS)
    keys = shared_disclosures(P.tag_pair(archive, old_date, new_date, S, keep=S.disclosure), S)
    rows = P.keyed(archive.where(F.col(S.date).isin(old_date, new_date)), S)
    return rows.join(keys, S.disclosure, "left_semi").select(*[c for c in archive.columns if c != S.lineage])


def affected_well_rows(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Every row of both snapshots whose well is affected, keys missing or not.

    The wells are stored first: Spark then knows how many there are, and can split a well with very many rows over tasks.
    """
    S = DISCLOSURE_SPEC
    old_date, new_date, _ = _resolve(spark, root, old_date, new_date, None)
    archive = table(spark, root, SNAPSHOTS)
    wells = stage(spark, count_diff(spark, root, old_date, new_date).well_row_tally().select(S.well), "affected-wells")
    return archive.where(F.col(S.date).isin(old_date, new_date)).join(wells, S.well, "left_semi")


def hashed_changed_wells(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    return find_hashed(_pair_rows(spark, root, old_date, new_date), DISCLOSURE_SPEC)


def operator_edit_rate(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    return edit_rate(count_diff(spark, root, old_date, new_date, keep=[S.line, S.operator, S.job_end]))


def cas_churn(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    return K.cas_churn(_pair_rows(spark, root, old_date, new_date, complete_keys=False, keep=[S.cas]), S)


def file_count_drift(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    return K.file_count_drift(_pair_rows(spark, root, old_date, new_date, complete_keys=False, keep=[S.lineage]), S)


def file_reshuffle(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    cols = [c for c in table(spark, root, SNAPSHOTS).columns if c != S.date]
    return K.file_reshuffle(_pair_rows(spark, root, old_date, new_date, complete_keys=False, keep=cols), S)


def _latest(spark, root, new_date):
    if new_date is None:
        new_date = gate_view(spark, root).latest_pair()[1]
    return P.snapshot(table(spark, root, SNAPSHOTS), new_date, DISCLOSURE_SPEC)


def disclosure_keys(spark: SparkSession, root: str, new_date=None) -> DataFrame:
    return K.disclosure_keys(_latest(spark, root, new_date), DISCLOSURE_SPEC)


def disclosure_header(spark: SparkSession, root: str, old_date=None) -> DataFrame:
    if old_date is None:
        old_date = gate_view(spark, root).latest_pair()[0]
    return K.disclosure_header(P.snapshot(table(spark, root, SNAPSHOTS), old_date, DISCLOSURE_SPEC), DISCLOSURE_SPEC)


def canonical_row(spark: SparkSession, root: str, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    return with_row_text(_latest(spark, root, new_date), S).select(S.well, S.upload, S.line, "row_text")


def row_hash(spark: SparkSession, root: str, new_date=None) -> DataFrame:
    S = DISCLOSURE_SPEC
    rows = with_row_text(_latest(spark, root, new_date), S)
    return rows.select(S.well, S.upload, S.line, hash_of(F.col("row_text")).alias("row_hash"))


def canonical_line_order(spark: SparkSession, root: str, new_date=None) -> DataFrame:
    return K.canonical_line_order(_latest(spark, root, new_date), DISCLOSURE_SPEC)
