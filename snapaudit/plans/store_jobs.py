"""Jobs that write the audit's stores and read back what they hold.

Each call works in a fresh folder under the cluster's shared checkpoint
folder, seeded from the given tables where a store must already exist
(the ledger and the cumulative log kept before the archive started).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import catalog
from snapaudit.plans.ingest import update_ledger
from snapaudit.operators.catalog import REJECTED
from snapaudit.plans import diff_jobs
from snapaudit.plans.ledger_jobs import run_label
from snapaudit.plans.tables import BUILD_OUTPUTS, CURATED, DOWNLOADS, HISTORY, LEDGER, SNAPSHOTS, gate_view, table
from snapaudit.session import new_work_dir
from snapaudit.sources import release, stores
from snapaudit.spec import DISCLOSURE_SPEC as S


def store_change_run(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> tuple[str, str, str]:
    """Diff a pair, write the run under its label (also when empty) and merge it into the cumulative log.

    The log store starts as a copy of ``change_history`` in a fresh folder
    under the shared checkpoint folder. Returns (runs folder, log folder, label).
    """
    work = new_work_dir(spark, "change-log")
    log_path, runs_path = f"{work}/log", f"{work}/runs"
    stores.seed_log_store(table(spark, root, HISTORY), log_path)
    run = diff_jobs.change_log(spark, root, old_date, new_date, label)
    lab = run_label_of(spark, root, new_date, label)
    stores.write_change_run(run, runs_path, lab)
    stores.merge_run(stores.read_run(spark, runs_path, lab), log_path, lab)
    return runs_path, log_path, lab


def change_log(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    """The run's change records, as stored under its label after merging them into the cumulative log."""
    runs_path, _, lab = store_change_run(spark, root, old_date, new_date, label)
    return stores.read_run(spark, runs_path, lab)


def write_change_log(spark: SparkSession, root: str, old_date=None, new_date=None, label=None) -> DataFrame:
    """Merge one run into the cumulative log, replacing any earlier records with the run's label."""
    _, log_path, _ = store_change_run(spark, root, old_date, new_date, label)
    return stores.read_log_store(spark, log_path)


def run_label_of(spark, root, new_date, label):
    if label is not None:
        return label
    if new_date is not None:
        return str(new_date)
    return gate_view(spark, root).latest_pair()[1].isoformat()


def write_upload_ledger(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """The stored ledger after appending the uploads first seen in this run."""
    path = f"{new_work_dir(spark, 'ledger')}/upload_dates"
    stores.append_upload_ledger(table(spark, root, LEDGER), path)
    update_ledger(spark, table(spark, root, CURATED), path, run_label(spark, root, label))
    return stores.scan_upload_ledger(spark, path)


def archive_snapshot(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Archive the dates the gate keeps on archive days, then list what the archive holds."""
    path = f"{new_work_dir(spark, 'archive')}/snapshots"
    archive = table(spark, root, SNAPSHOTS)
    gate = catalog.arrival_gate(catalog.snapshot_fingerprint(archive, S), S, force=force)
    days = [r[0] for r in gate.where("archived").select(S.date).collect()]
    stores.archive_snapshots(archive, path, S.date, days)
    return stores.read_archive(spark, path).groupBy(S.date).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """Keep each UTC day's last download in a per-day archive and list it."""
    path = f"{new_work_dir(spark, 'daily')}/downloads"
    stores.write_daily_archive(catalog.daily_archive(table(spark, root, DOWNLOADS)), path)
    return spark.read.parquet(path).select("archive_day", "archive_name", "download_id", "n_bytes", "sha256")


def publish_release(spark: SparkSession, root: str, build_folder: str, day=None) -> DataFrame:
    """Publish a provisional release of the build outputs in ``build_folder``, dated by the latest accepted snapshot."""
    day = day or gate_view(spark, root).accepted[-1]
    target = new_work_dir(spark, "release")
    return release.publish_release(spark, table(spark, root, BUILD_OUTPUTS), target, day, build_folder)


def key_quarantine_split(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Write quarantined rows to a side table and return its path with the clean rows."""
    from snapaudit.operators.keys import key_quarantine as split
    held, clean = split(table(spark, root, SNAPSHOTS), S)
    path = f"{new_work_dir(spark, 'quarantine')}/rows"
    held.write.mode("errorifexists").parquet(path)
    return path, clean


def key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows, as written to their side table."""
    path, _ = key_quarantine_split(spark, root)
    return spark.read.parquet(path)


def not_rejected(gate: DataFrame) -> DataFrame:
    return gate.where(F.col("status") != REJECTED)


def ingest_cycle(spark: SparkSession, root: str, build_folder: str, run_date=None, force_archive: bool = False,
                 skip_gate: bool = False, skip_diff: bool = False) -> DataFrame:
    """Run the ingest for the latest arrival, with state bootstrapped from the stored tables.

    The catalog starts with the fingerprints of the snapshots before the run
    date, the ledger and cumulative log with the tables kept before the run.
    """
    from snapaudit.plans.ingest import IngestState, ingest_cycle as run

    snapshots = table(spark, root, SNAPSHOTS)
    if run_date is None:
        run_date = gate_view(spark, root).rows[-1][0]
    state = IngestState(new_work_dir(spark, "ingest"))
    before = catalog.snapshot_fingerprint(snapshots.where(F.col(S.date) < F.lit(run_date)), S)
    state.bootstrap(before, table(spark, root, LEDGER), table(spark, root, HISTORY))
    return run(spark, state, snapshots, table(spark, root, CURATED), table(spark, root, BUILD_OUTPUTS), run_date,
               force_archive=force_archive, skip_gate=skip_gate, skip_diff=skip_diff, build_folder=build_folder)
