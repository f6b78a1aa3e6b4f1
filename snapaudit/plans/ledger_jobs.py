"""Jobs over the upload ledger, the curated records and the stored change log.

The run label of a ledger update defaults to the date of the latest
accepted snapshot, the one the curated records were built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import history, ledger
from snapaudit.operators import pairs as P
from snapaudit.plans.tables import CURATED, HISTORY, LEDGER, SNAPSHOTS, gate_view, label_of, table
from snapaudit.spec import DISCLOSURE_SPEC as S


def run_label(spark: SparkSession, root: str, label: str | None = None) -> str:
    return label if label is not None else label_of(gate_view(spark, root).accepted[-1])


def records_per_upload(spark: SparkSession, root: str) -> DataFrame:
    return ledger.records_per_upload(table(spark, root, CURATED))


def unseen_records(spark: SparkSession, root: str) -> DataFrame:
    return ledger.unseen_records(table(spark, root, CURATED), table(spark, root, LEDGER))


def new_uploads(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Rows an update would add: uploads the ledger has never recorded."""
    return ledger.new_ledger_rows(table(spark, root, CURATED), table(spark, root, LEDGER),
                                  run_label(spark, root, label))


def update_upload_ledger(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Append the never-seen uploads to a stored copy of the ledger; returns the rows appended.

    The store starts as a copy of ``upload_dates`` in a fresh folder under
    the shared checkpoint folder, so the given table is never written.
    """
    from snapaudit.plans.ingest import append_new_uploads
    from snapaudit.session import new_work_dir
    from snapaudit.sources import stores

    path = f"{new_work_dir(spark, 'ledger')}/upload_dates"
    stores.append_upload_ledger(table(spark, root, LEDGER), path)
    return append_new_uploads(spark, table(spark, root, CURATED), path, run_label(spark, root, label))


def reporting_backlog(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    before = table(spark, root, LEDGER)
    return ledger.reporting_backlog(before, new_uploads(spark, root, label))


def record_count_drift(spark: SparkSession, root: str) -> DataFrame:
    return ledger.record_count_drift(table(spark, root, CURATED), table(spark, root, LEDGER))


def weekly_report_batches(spark: SparkSession, root: str) -> DataFrame:
    return ledger.weekly_report_batches(table(spark, root, LEDGER))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    latest = gate_view(spark, root).accepted[-1]
    rows = P.snapshot(table(spark, root, SNAPSHOTS), latest, S)
    return ledger.ledger_reconciliation(rows, table(spark, root, LEDGER))


def change_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    return history.change_log_dedup(table(spark, root, HISTORY))


def change_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.change_history_summary(table(spark, root, HISTORY))


def field_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    return history.field_change_frequency(table(spark, root, HISTORY))
