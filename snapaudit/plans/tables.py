"""Reading the stored tables and resolving the default snapshot pair.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Jobs that
compare two snapshots default to the latest accepted snapshot and the
accepted one before it, as the arrival gate decides over the archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import catalog
from snapaudit.operators.catalog import ACCEPTED
from snapaudit.session import read_or_empty, shared_root
from snapaudit.spec import DISCLOSURE_SPEC

SNAPSHOTS = "snapshot_lines"
CURATED = "chem_records"
LEDGER = "upload_dates"
HISTORY = "change_history"
DOWNLOADS = "downloads"
BUILD_OUTPUTS = "build_outputs"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class GateView:
    """The arrival gate's decisions over an archive, collected as metadata."""

    rows: tuple  # (date, status, previous, archived) in date order

    @property
    def accepted(self) -> list:
        return [r[0] for r in self.rows if r[1] == ACCEPTED]

    @property
    def pairs(self) -> list[tuple]:
        return [(r[2], r[0]) for r in self.rows if r[1] == ACCEPTED and r[2] is not None]

    @property
    def kept(self) -> list:
        """Dates that are not rejected, in order."""
        return [r[0] for r in self.rows if r[1] != catalog.REJECTED]

    def latest_pair(self) -> tuple:
        if not self.pairs:
            raise ValueError("the archive holds no pair of accepted snapshots")
        return self.pairs[-1]


def gate_view(spark: SparkSession, root: str) -> GateView:
    """Gate decisions for the archive under ``root`` as it is now; the stored catalog saves the fingerprints."""
    rows = catalog.arrival_gate(stored_catalog(spark, root)).orderBy(DISCLOSURE_SPEC.date).collect()
    return GateView(tuple((r[0], r[1], r[2], r[3]) for r in rows))


def _date_file_keys(spark: SparkSession, root: str, archive: DataFrame) -> dict:
    """Per snapshot date, a digest of the listing (path, size, modification time) of the files holding it.

    In an archive partitioned by date a date's files are those of its
    partition folder; otherwise every date depends on every file, and the
    dates come from a scan of the date column alone.
    """
    date = DISCLOSURE_SPEC.date
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{SNAPSHOTS}.parquet")
    files = sorted(tuple(r) for r in listing.select("path", "length", "modificationTime").collect())
    marker = re.compile(rf"/{date}=(\d{{4}}-\d{{2}}-\d{{2}})/")
    by_date: dict = {}
    for path, size, mtime in files:
        m = marker.search(path)
        by_date.setdefault(m.group(1) if m else None, []).append(f"{path}|{size}|{mtime}")

    def digest(entries):
        return hashlib.sha256("\n".join(entries).encode()).hexdigest()

    if None not in by_date:
        return {dt.date.fromisoformat(d): digest(entries) for d, entries in by_date.items()}
    whole = digest(sorted(e for entries in by_date.values() for e in entries))
    return {r[0]: whole for r in archive.select(date).distinct().collect()}


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot catalog of the archive under ``root``, kept in the shared folder between sessions.

    Catalog rows are stored with the digest of the file listing they were
    computed from. A session fingerprints only the dates whose files are new
    or changed (a date filter, so a partitioned archive reads only those
    partitions) and appends their rows; the other dates are reused.
    """
    date = DISCLOSURE_SPEC.date
    archive = table(spark, root, SNAPSHOTS)
    keys = _date_file_keys(spark, root, archive)
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:24]
    store = f"{shared_root(spark)}/snapaudit/catalogs/{name}"
    current = spark.createDataFrame(sorted(keys.items()), f"{date} date, files_key string")
    schema = f"{date} date, n_rows bigint, size bigint, digest decimal(38,0), files_key string"
    known = {(r[0], r[1]) for r in read_or_empty(spark, store, schema).select(date, "files_key").collect()}
    missing = sorted(d for d, k in keys.items() if (d, k) not in known)
    if missing:
        fresh = catalog.snapshot_fingerprint(archive.where(F.col(date).isin(missing)), DISCLOSURE_SPEC)
        fresh.join(current, date).select(date, "n_rows", "size", "digest", "files_key").write.mode(
            "append").parquet(store)
    stored = read_or_empty(spark, store, schema).join(current, [date, "files_key"]).dropDuplicates([date])
    return stored.select(date, "n_rows", "size", "digest")


def label_of(day) -> str:
    return day.isoformat() if hasattr(day, "isoformat") else str(day)
