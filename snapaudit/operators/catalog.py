"""The snapshot catalog and the arrival gate.

The catalog holds one row per archived snapshot: row count, content size
and an order-free content digest, all sums over rows, so they are
computed with partial aggregation and can be maintained incrementally.

The gate is sequential by nature: whether an arrival is accepted depends
on the latest accepted arrival before it, which depends on the gate's
earlier decisions. It runs as a JVM-side fold over each dataset's catalog
in arrival order. The catalog is metadata (one row per arrival, a few
hundred per year), so one task per dataset handles it easily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.labels import is_archive_day, utc_day
from snapaudit.functions.rows import canonical_row, hash_sum, row_hash
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

ACCEPTED = "accepted"
UNCHANGED = "unchanged"
REJECTED = "rejected"


def row_text_columns(columns: Sequence[str], spec: SnapshotSpec = DISCLOSURE_SPEC) -> list[str]:
    """Every column but the snapshot date: the content a snapshot row carries."""
    return [c for c in columns if c != spec.date]


def with_row_text(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, name: str = "row_text") -> DataFrame:
    return rows.withColumn(name, canonical_row(row_text_columns(rows.columns, spec)))


def snapshot_fingerprint(archive: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows, content bytes and digest (sum of 60-bit row hashes) per snapshot date."""
    text = canonical_row(row_text_columns(archive.columns, spec))
    rows = archive.select(spec.date, text.alias("t"))
    return rows.groupBy(spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("t")).cast("bigint").alias("size"),
        hash_sum(row_hash(F.col("t"))).alias("digest"),
    )


def sequential_gate(catalog: DataFrame, order: Sequence[str], ident: str, size: str, digest: str,
                    allow_shrink: bool = False, partition: Sequence[str] = ()) -> DataFrame:
    """Classify arrivals in ``order``: rejected for shrinking, unchanged, or accepted.

    The first arrival is accepted. A later one is rejected when its
    ``size`` is below the latest accepted one's (never with
    ``allow_shrink``), otherwise unchanged when its ``digest`` equals that
    arrival's, otherwise accepted. ``previous`` is the ``ident`` of the
    latest accepted arrival before an accepted one.
    """
    fields = F.struct(*[F.col(c) for c in order], F.col(ident).alias("_id"),
                      F.col(size).alias("_size"), F.col(digest).alias("_digest"))
    dtypes = dict(catalog.dtypes)
    id_t, size_t, digest_t = dtypes[ident], dtypes[size], dtypes[digest]
    shrink = "false" if allow_shrink else "x._size < acc.size"
    status = (f"CASE WHEN acc.id IS NULL THEN '{ACCEPTED}' "
              f"WHEN {shrink} THEN '{REJECTED}' "
              f"WHEN x._digest <=> acc.digest THEN '{UNCHANGED}' ELSE '{ACCEPTED}' END")
    step = (
        "aggregate(arrivals, "
        f"named_struct('id', CAST(NULL AS {id_t}), 'size', CAST(NULL AS {size_t}), "
        f"'digest', CAST(NULL AS {digest_t}), "
        f"'out', CAST(array() AS array<struct<id:{id_t},status:string,previous:{id_t}>>)), "
        f"(acc, x) -> named_struct("
        f"'id', IF(({status}) = '{ACCEPTED}', x._id, acc.id), "
        f"'size', IF(({status}) = '{ACCEPTED}', x._size, acc.size), "
        f"'digest', IF(({status}) = '{ACCEPTED}', x._digest, acc.digest), "
        f"'out', concat(acc.out, array(named_struct('id', x._id, 'status', {status}, "
        f"'previous', IF(({status}) = '{ACCEPTED}', acc.id, CAST(NULL AS {id_t}))))))"
        ").out"
    )
    folded = (catalog.groupBy(*partition)
              .agg(F.array_sort(F.collect_list(fields)).alias("arrivals"))
              .select(*partition, F.inline(F.expr(step))))
    return folded.withColumnRenamed("id", ident)


def arrival_gate(catalog: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, force: bool = False,
                 allow_shrink: bool = False) -> DataFrame:
    """Status, previous accepted date and archive flag of every snapshot in the catalog."""
    gated = sequential_gate(catalog, [spec.date], spec.date, "size", "digest", allow_shrink)
    archived = (F.col("status") != REJECTED) & is_archive_day(F.col(spec.date), force)
    return gated.select(spec.date, "status", "previous", archived.alias("archived"))


def shrink_gate(gate: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Arrivals the gate rejected for being smaller than the latest accepted one.

    Accepted sizes never fall, so the size to beat is the running maximum
    of accepted sizes; the fold in ``sequential_gate`` keeps it exactly.
    """
    return gate.where(F.col("status") == REJECTED).select(spec.date)


def unchanged_gate(gate: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Arrivals whose digest equals the latest accepted one's: nothing to process."""
    return gate.where(F.col("status") == UNCHANGED).select(spec.date)


def snapshot_pairs(gate: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """(old_date, new_date) for each accepted arrival and the accepted one before it."""
    return (gate.where((F.col("status") == ACCEPTED) & F.col("previous").isNotNull())
            .select(F.col("previous").alias("old_date"), F.col(spec.date).alias("new_date")))


def download_gate(downloads: DataFrame, force: bool = False) -> DataFrame:
    """Gate bulk downloads by ZIP size and digest, in time order; identical entries count once."""
    entries = downloads.dropDuplicates()
    gated = sequential_gate(entries, ["downloaded_at", "download_id"], "download_id", "n_bytes", "sha256")
    day = entries.select("download_id", utc_day(F.col("downloaded_at")).alias("day"))
    archived = (F.col("status") != REJECTED) & is_archive_day(F.col("day"), force)
    return gated.join(day, "download_id").select("download_id", "status", "previous", archived.alias("archived"))


def daily_archive(downloads: DataFrame) -> DataFrame:
    """The download kept for each UTC day: the latest of the day, ties to the higher id."""
    entries = downloads.dropDuplicates()
    latest = F.max(F.struct("downloaded_at", "download_id", "archive_name", "n_bytes", "sha256")).alias("k")
    return (entries.groupBy(utc_day(F.col("downloaded_at")).alias("archive_day")).agg(latest)
            .select("archive_day", "k.archive_name", "k.download_id", "k.n_bytes", "k.sha256"))


def accepted_pairs(gate: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> list[tuple]:
    """(previous, date) of every accepted snapshot that has a predecessor, in date order.

    The gate has one row per arrival, so its accepted rows are collected
    as plain metadata to drive the per-pair jobs.
    """
    rows = snapshot_pairs(gate, spec).orderBy("new_date").collect()
    return [(r[0], r[1]) for r in rows]


def non_rejected_dates(gate: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> list:
    """Dates the archive keeps as published versions, in order."""
    return [r[0] for r in gate.where(F.col("status") != REJECTED).select(spec.date).orderBy(spec.date).collect()]
