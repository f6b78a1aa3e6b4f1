"""What silent changes mean: edits of substance, chemical identities withheld or disclosed, and lines worth recovering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.normal import normal_number, normal_text, registry_number
from snapaudit.operators.diff import N_NEW, N_OLD, disclosure_digests
from snapaudit.operators.pairs import IS_OLD, as_date, keyed
from snapaudit.session import stage
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def substantive_edits(tagged: DataFrame, by: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per edited disclosure: rows lost and gained once case, white space, nulls and ways to write a number are set aside.

    Edited disclosures are found by digests, and only their rows are
    normalised and compared. Old and new rows cancel one for one.
    """
    keys = [*by, *spec.disclosure]
    digests = disclosure_digests(tagged, spec, by)
    edited = digests.where((F.col(N_OLD) > 0) & (F.col(N_NEW) > 0) & (
        (F.col(N_OLD) != F.col(N_NEW)) | (F.col("old_digest") != F.col("new_digest")))).select(*keys)

    def normal(column: str):
        text = normal_text(F.col(column))
        return (normal_number(text) if column in spec.numbers else text).alias(column)

    values = [c for c in tagged.columns if c not in (*keys, spec.line, IS_OLD)]
    rows = tagged.join(edited, keys, "left_semi").select(*keys, spec.line, IS_OLD, *[normal(c) for c in values])
    over = rows.groupBy(*keys, spec.line, *values).agg(F.sum(F.when(F.col(IS_OLD), 1).otherwise(-1)).alias("_over"))
    left = over.groupBy(*keys).agg(
        F.sum(F.greatest("_over", F.lit(0))).cast("bigint").alias("n_lost"),
        F.sum(F.greatest(-F.col("_over"), F.lit(0))).cast("bigint").alias("n_gained"))
    return left.select(*keys, (F.col("n_lost") + F.col("n_gained") > 0).alias("substantive"), "n_lost", "n_gained")


def chemical_identity_changes(tagged: DataFrame, by: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Lines present on both sides whose valid registry numbers differ: withheld, disclosed or replaced.

    Only the keys and the registry number are read. A line's numbers are
    distinct chemicals, so the sets stay small however often it is repeated.
    """
    number, old = registry_number(F.col(spec.cas)), F.col(IS_OLD)
    lines = tagged.select(*by, *spec.disclosure, spec.line, IS_OLD, number.alias("_number")).groupBy(*by, *spec.disclosure, spec.line).agg(
        F.bool_or(old).alias("_old"), F.bool_or(~old).alias("_new"),
        F.array_sort(F.collect_set(F.when(old, F.col("_number")))).alias("old_numbers"),
        F.array_sort(F.collect_set(F.when(~old, F.col("_number")))).alias("new_numbers"))
    change = F.when(F.size("new_numbers") == 0, "withheld").when(F.size("old_numbers") == 0, "disclosed").otherwise("replaced")
    return lines.where(F.col("_old") & F.col("_new") & (F.col("old_numbers") != F.col("new_numbers"))).select(
        *by, *spec.disclosure, spec.line, change.alias("change"), "old_numbers", "new_numbers")


def removed_lines(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows of disclosures that the last of ``dates`` lacks, as the date before their removal published them.

    Keys alone tell when a disclosure was last seen; full rows are then read
    from those dates only. ``upload_remains`` says whether the upload is still
    published, under another well.
    """
    days = [as_date(d) for d in dates]
    published, latest = archive.where(F.col(spec.date).isin(days)), F.lit(max(days))
    seen = keyed(published, spec).groupBy(*spec.disclosure).agg(F.max(spec.date).alias("last_seen"))
    gone = stage(archive.sparkSession, seen.where(F.col("last_seen") < latest), "removed")
    needed = [r[0] for r in gone.select("last_seen").distinct().collect()]
    uploads = published.where(F.col(spec.date) == latest).select(spec.upload).distinct().withColumn("_there", F.lit(True))
    marked = gone.join(uploads, spec.upload, "left").select(
        *spec.disclosure, "last_seen", F.coalesce("_there", F.lit(False)).alias("upload_remains"))
    rows = published.where(F.col(spec.date).isin(needed)).withColumnRenamed(spec.date, "last_seen")
    return rows.join(marked, [*spec.disclosure, "last_seen"]).select(*spec.compared(archive.columns), "last_seen", "upload_remains")
