"""The weekly report of uploads that no report has covered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import ledger as L
from snapaudit.operators import pairs as P
from snapaudit.operators.keys import disclosure_header
from snapaudit.plans.tables import CURATED, HISTORY, LEDGER, SNAPSHOTS, table
from snapaudit.session import new_work_dir
from snapaudit.sources.state import AuditState
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def issue_report(state: AuditState, snapshot: DataFrame, label: str, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Report every upload of the ledger that has no report yet, and mark it with ``label``.

    One row for each upload and well that ``snapshot`` has for it, with the
    disclosure's operator and job end date; an upload that is not in there
    gets a single row without them. The marked ledger and the report become
    the current state together, in one step, so a run that stops midway
    reports nothing and marks nothing.
    """
    ledger = state.ledger()
    due = ledger.where(F.col("weekly_report").isNull())
    headers = disclosure_header(snapshot.join(due.select(L.UPLOAD), L.UPLOAD, "left_semi"), spec)
    rows = due.join(headers, L.UPLOAD, "left").select(
        L.UPLOAD, spec.well, spec.operator, spec.job_end, "date_added", "num_records", F.lit(label).alias("weekly_report"))
    path = state.write_rows(rows, "reports")
    marked = ledger.withColumn("weekly_report", F.coalesce("weekly_report", F.lit(label)))
    state.commit(ledger=state.write_ledger(marked), report=path, label=label)
    return state.spark.read.parquet(path)


def issue_weekly_report(spark: SparkSession, root: str, new_date: str, label: str) -> DataFrame:
    """The report ``label`` on the ledger as the run of ``new_date`` leaves it, with wells and operators of that day's snapshot."""
    ledger = table(spark, root, LEDGER)
    added = L.new_ledger_rows(table(spark, root, CURATED), ledger, new_date)
    state = AuditState(spark, new_work_dir(spark, "weekly-report"))
    state.start(ledger.unionByName(added), table(spark, root, HISTORY))
    return issue_report(state, P.snapshot(table(spark, root, SNAPSHOTS), new_date), label)
