"""Questions asked of the whole archive: when disclosures appeared, vanished, moved or changed.

They run over the published versions of the dataset: the archived dates
the gate did not reject. That list of dates is metadata (one entry per
arrival) and is passed in as plain values; per-date work is joined to it
through a broadcast table of (date, position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapaudit.functions.labels import leading_us_date
from snapaudit.functions.rows import canonical_row, hash_sum, row_hash
from snapaudit.operators.keys import first_value
from snapaudit.operators.pairs import as_date, keyed
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

POS = "_pos"


def date_positions(spark: SparkSession, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Table of (date, position in order) for the given dates, broadcast when metadata-sized."""
    days = sorted(as_date(d) for d in dates)
    positions = spark.createDataFrame([(d, i) for i, d in enumerate(days)], f"{spec.date} date, {POS} int")
    return positions


def published(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    return archive.where(F.col(spec.date).isin([as_date(d) for d in dates]))


def presence(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Distinct (disclosure, date) pairs over the given dates."""
    return keyed(published(archive, dates, spec), spec).select(*spec.disclosure, spec.date).distinct()


def disclosure_lifecycle(spark: SparkSession, archive: DataFrame, dates: Sequence,
                         spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """First and last date seen, dates present, gaps, and presence at the latest date."""
    latest = max(as_date(d) for d in dates)
    seen = presence(archive, dates, spec).join(date_positions(spark, dates, spec), spec.date)
    agg = seen.groupBy(*spec.disclosure).agg(
        F.min(spec.date).alias("first_seen"), F.max(spec.date).alias("last_seen"),
        F.count(F.lit(1)).alias("n_dates"), F.min(POS).alias("_lo"), F.max(POS).alias("_hi"))
    return agg.select(
        *spec.disclosure, "first_seen", "last_seen", "n_dates",
        ((F.col("_hi") - F.col("_lo") + 1) > F.col("n_dates")).alias("has_gap"),
        (F.col("last_seen") == F.lit(latest)).alias("at_latest"))


def upload_first_seen(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rebuild the first-seen ledger: first date, its line count and least well per upload."""
    rows = published(archive, dates, spec).where(F.col(spec.upload).isNotNull())
    per_day = rows.groupBy(spec.upload, spec.date).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min(spec.well).alias("first_api"))
    first = per_day.groupBy(spec.upload).agg(F.min(F.struct(spec.date, "n_lines", "first_api")).alias("f"))
    return first.select(spec.upload, F.col(f"f.{spec.date}").alias("first_seen"), "f.n_lines", "f.first_api")


def moved_uploads(spark: SparkSession, archive: DataFrame, dates: Sequence,
                  spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Uploads whose set of wells differs between consecutive published dates."""
    rows = published(archive, dates, spec).where(F.col(spec.upload).isNotNull() & F.col(spec.well).isNotNull())
    wells = (rows.select(spec.upload, spec.date, spec.well).distinct()
             .groupBy(spec.upload, spec.date).agg(F.array_sort(F.collect_set(spec.well)).alias("wells"))
             .join(date_positions(spark, dates, spec), spec.date))
    before = wells.select(spec.upload, (F.col(POS) + 1).alias(POS), F.col("wells").alias("old_wells"))
    after = wells.select(spec.upload, POS, spec.date, F.col("wells").alias("new_wells"))
    return (before.join(after, [spec.upload, POS]).where(F.col("old_wells") != F.col("new_wells"))
            .select(spec.upload, spec.date, "old_wells", "new_wells"))


def disclosure_reporting_lag(spark: SparkSession, archive: DataFrame, dates: Sequence,
                             spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Days from job end to first publication, for disclosures that appeared after the archive began."""
    start = min(as_date(d) for d in dates)
    life = disclosure_lifecycle(spark, archive, dates, spec).where(F.col("first_seen") > F.lit(start))
    header = (keyed(published(archive, dates, spec), spec).groupBy(*spec.disclosure, spec.date)
              .agg(first_value(spec, spec.job_end).alias("_end_text")))
    joined = life.join(header, [life[c] == header[c] for c in spec.disclosure] + [
        life["first_seen"] == header[spec.date]])
    job_end = leading_us_date(F.col("_end_text"))
    return joined.select(
        *[life[c] for c in spec.disclosure], "first_seen", job_end.alias("job_end"),
        F.datediff(F.col("first_seen"), job_end).cast("int").alias("lag_days"))


def approx_reporting_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lag per first-seen date."""
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (lags.where(F.col("lag_days").isNotNull()).groupBy("first_seen")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("first_seen", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def restored_disclosures(spark: SparkSession, archive: DataFrame, dates: Sequence,
                         spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Disclosures that vanished and came back, with the date they were removed and restored."""
    pos = date_positions(spark, dates, spec)
    seen = presence(archive, dates, spec).join(pos, spec.date)
    prev = F.lag(POS).over(Window.partitionBy(*spec.disclosure).orderBy(POS))
    gaps = seen.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") < F.col(POS) - 1))
    removed = pos.select(F.col(spec.date).alias("removed_on"), (F.col(POS) - 1).alias("_prev"))
    return gaps.join(removed, "_prev").select(*spec.disclosure, "removed_on",
                                              F.col(spec.date).alias("restored_on"))


def content_digests(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per (disclosure, date): row count, content size and order-free digest of its tuples."""
    rows = keyed(published(archive, dates, spec), spec)
    text = canonical_row(spec.compared(rows.columns))
    hashed = rows.select(*spec.disclosure, spec.date, text.alias("_t"))
    return hashed.groupBy(*spec.disclosure, spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("_t")).cast("bigint").alias("size"),
        hash_sum(row_hash(F.col("_t"))).alias("digest"))


def disclosure_version_count(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Dates present, distinct contents, and the latest date the content changed."""
    digests = content_digests(archive, dates, spec).withColumn("_v", F.struct("n_rows", "size", "digest"))
    prev = F.lag("_v").over(Window.partitionBy(*spec.disclosure).orderBy(spec.date))
    marked = digests.withColumn("_changed", F.when(prev.isNotNull() & (prev != F.col("_v")), F.col(spec.date)))
    return marked.groupBy(*spec.disclosure).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_distinct("_v").alias("n_versions"),
        F.max("_changed").alias("last_change"))


def consecutive_pairs(dates: Sequence) -> list[tuple]:
    """(previous, date, label) for each date after the first, labelled by the later date."""
    days = sorted(as_date(d) for d in dates)
    return [(a, b, b.isoformat()) for a, b in zip(days, days[1:])]


def operator_renames(spark: SparkSession, archive: DataFrame, dates: Sequence,
                     spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Operator name changes on disclosures present at consecutive dates, counted per (date, old, new).

    Each disclosure's operator at a date is taken as ``disclosure_header``
    takes it (first line that has one). One aggregation over the archive
    gives it for every (disclosure, date); consecutive dates are then
    joined by position, so no rows are compared.
    """
    rows = keyed(published(archive, dates, spec), spec)
    named = (rows.groupBy(*spec.disclosure, spec.date).agg(first_value(spec, spec.operator).alias("_op"))
             .join(date_positions(spark, dates, spec), spec.date))
    before = named.select(*spec.disclosure, (F.col(POS) + 1).alias(POS), F.col("_op").alias("old_operator"))
    after = named.select(*spec.disclosure, POS, spec.date, F.col("_op").alias("new_operator"))
    renamed = (before.join(after, [*spec.disclosure, POS])
               .where(~F.col("old_operator").eqNullSafe(F.col("new_operator"))))
    return renamed.groupBy(spec.date, "old_operator", "new_operator").agg(
        F.count(F.lit(1)).alias("n_disclosures"), F.count_distinct(spec.well).alias("n_wells"))


def well_move_chains(spark: SparkSession, archive: DataFrame, dates: Sequence,
                     spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Uploads moved between wells more than once, with their moves in date order.

    A chain holds one entry per published date, so it is bounded by the
    length of the archive, not by the data.
    """
    moves = moved_uploads(spark, archive, dates, spec)
    chains = moves.groupBy(spec.upload).agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.array_sort(F.collect_list(F.struct(spec.date, "old_wells", "new_wells"))).alias("moves"))
    return chains.where(F.col("n_moves") >= 2)
