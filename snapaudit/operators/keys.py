"""Keys, headers and per-snapshot profiles of the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from snapaudit.functions.rows import canonical_row, row_digest, row_hash
from snapaudit.operators.catalog import row_text_columns
from snapaudit.operators.pairs import keyed
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

NULL_KEY = "null_key"
SHARED_LINE_KEY = "shared_line_key"


def disclosure_keys(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Distinct complete disclosure keys of a snapshot."""
    return keyed(rows, spec).select(*spec.disclosure).distinct()


def first_value(spec: SnapshotSpec, column: str):
    """Value of ``column`` on the lowest-line-key row where it is set (nulls first, ties by value)."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct(spec.line, column)))[column]


def disclosure_header(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Operator and job end date of each disclosure, each from its own first line that has one."""
    return keyed(rows, spec).groupBy(*spec.disclosure).agg(
        first_value(spec, spec.operator).alias(spec.operator),
        first_value(spec, spec.job_end).alias(spec.job_end),
    )


def number_within(rows: DataFrame, group: list[str], order: list, name: str) -> DataFrame:
    """Add ``name`` = 0-based position of each row within its group, in ``order``.

    A window partitioned by the group would put a hot group in one task.
    Instead the rows are range-partitioned and sorted on (group, order),
    which spreads a large group over several consecutive partitions; each
    row's position is its rank inside its partition plus the number of the
    group's rows in earlier partitions. The sorted rows are checkpointed so
    that partition numbers stay fixed if a task is retried.
    """
    keys = [F.col(c) for c in group] + list(order)
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    local = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)) - 1)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    numbered = local.join(offsets, ["_part", *group])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint")).drop(
        "_part", "_rank", "_n", "_offset")


def canonical_line_order(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Number each disclosure's lines from 0 by line key, then row text, nulls last."""
    text = canonical_row(row_text_columns(rows.columns, spec))
    lines = keyed(rows, spec).select(*spec.disclosure, spec.line, text.alias("row_text"))
    order = [F.col(spec.line).asc_nulls_last(), F.col("row_text").asc_nulls_last()]
    numbered = number_within(lines, list(spec.disclosure), order, "line_no")
    return numbered.select(*spec.disclosure, "line_no", spec.line, "row_text")


def key_quarantine(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> tuple[DataFrame, DataFrame]:
    """Split rows into (quarantined, clean).

    A row is quarantined when a disclosure key part is missing, or when its
    line key (neither null nor blank) is used by more than one disclosure
    in the same snapshot. Quarantined rows carry a ``reason``.
    """
    line = F.col(spec.line)
    usable = line.isNotNull() & (line != "")
    complete = F.col(spec.well).isNotNull() & F.col(spec.upload).isNotNull()
    owner = F.struct(*spec.disclosure)
    reused = (rows.where(complete & usable).groupBy(spec.date, spec.line)
              .agg((F.min(owner) != F.max(owner)).alias("_reused")).where("_reused")
              .select(spec.date, spec.line, F.lit(True).alias("_reused")))
    flagged = rows.join(reused, [spec.date, spec.line], "left")
    reason = F.when(~complete, F.lit(NULL_KEY)).when(F.col("_reused").isNotNull() & usable, F.lit(SHARED_LINE_KEY))
    flagged = flagged.withColumn("reason", reason)
    quarantined = flagged.where(F.col("reason").isNotNull()).select(
        spec.date, spec.lineage, spec.well, spec.upload, spec.line, "reason")
    clean = flagged.where(F.col("reason").isNull()).select(*rows.columns)
    return quarantined, clean


def rows_per_file(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    return (rows.where(F.col(spec.lineage).isNotNull()).groupBy(spec.date, spec.lineage)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def snapshot_profile(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows, distinct rows, wells, disclosures, files and rows lacking keys or a registry number."""
    all_cols = [c for c in rows.columns if c != spec.date]
    distinct_rows = (rows.select(spec.date, row_digest(all_cols).alias("_row")).distinct()
                     .groupBy(spec.date).agg(F.count(F.lit(1)).alias("n_distinct")))
    complete = F.col(spec.well).isNotNull() & F.col(spec.upload).isNotNull()
    cas = F.col(spec.cas)
    counts = rows.groupBy(spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(spec.well).alias("n_wells"),
        F.count_distinct(F.when(complete, F.struct(*spec.disclosure))).alias("n_disclosures"),
        F.count_distinct(spec.lineage).alias("n_files"),
        F.count_if(~complete).alias("n_null_key"),
        F.count_if(cas.isNull() | (F.trim(cas) == "")).alias("n_blank_cas"),
    )
    return counts.join(distinct_rows, spec.date).select(
        spec.date, "n_rows", "n_distinct", "n_wells", "n_disclosures", "n_files", "n_null_key", "n_blank_cas")


def approx_snapshot_cardinality(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog estimates of distinct wells, uploads and lines per snapshot; exact row count."""
    return rows.groupBy(spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(spec.well, rsd).cast("double").alias("wells"),
        F.approx_count_distinct(spec.upload, rsd).cast("double").alias("uploads"),
        F.approx_count_distinct(spec.line, rsd).cast("double").alias("lines"),
    )


def duplicate_lines(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Rows published more than once on the same date, with their content hash and copy count.

    Rows are told apart by their keys, file and content hash, so nothing else of them is moved.
    """
    content = row_hash(canonical_row(row_text_columns(rows.columns, spec))).alias("row_hash")
    named = rows.select(spec.date, spec.well, spec.upload, spec.line, spec.lineage, content)
    return named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def header_conflicts(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """(date, disclosure, header field) with more than one distinct value; null counts as one.

    A cheap min/max pass finds the conflicting groups first; exact distinct
    counts are taken only over the rows of those groups.
    """
    fields = [c for c in spec.header_fields() if c in rows.columns]
    keys = [spec.date, *spec.disclosure]
    base = keyed(rows, spec)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(fields):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    mixed = F.array(*[
        F.when((F.col(f"_lo{i}") != F.col(f"_hi{i}")) | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("_n"))),
               F.lit(c))
        for i, c in enumerate(fields)])
    conflicts = (base.groupBy(*keys).agg(*aggs)
                 .select(*keys, F.explode(F.filter(mixed, lambda x: x.isNotNull())).alias("field")))
    cells = base.join(conflicts.select(*keys).distinct(), keys, "left_semi").select(
        *keys, F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])))
    values = (cells.join(conflicts, [*keys, "field"], "left_semi")
              .groupBy(*keys, "field", "value").agg(F.count(F.lit(1)).alias("_c")))
    return values.groupBy(*keys, "field").agg(F.count(F.lit(1)).alias("n_values"))


def cas_churn(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, is_old: str = "_is_old") -> DataFrame:
    """Registry numbers whose line count differs between the old and new snapshot."""
    counts = tagged.groupBy(spec.cas).agg(
        F.count_if(F.col(is_old)).alias("old_lines"), F.count_if(~F.col(is_old)).alias("new_lines"))
    return counts.where(F.col("old_lines") != F.col("new_lines"))


def file_count_drift(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, is_old: str = "_is_old",
                     include_vanished: bool = False) -> DataFrame:
    """Files of the new snapshot whose row count changed or that the old one lacked."""
    counts = (tagged.where(F.col(spec.lineage).isNotNull()).groupBy(spec.lineage).agg(
        F.count_if(F.col(is_old)).alias("old_count"), F.count_if(~F.col(is_old)).alias("new_count")))
    counts = counts.select(
        spec.lineage,
        F.when(F.col("old_count") > 0, F.col("old_count")).alias("old_count"),
        F.when(F.col("new_count") > 0, F.col("new_count")).alias("new_count"))
    keep = ~F.col("old_count").eqNullSafe(F.col("new_count"))
    if not include_vanished:
        keep = keep & F.col("new_count").isNotNull()
    return counts.where(keep)


def file_reshuffle(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, is_old: str = "_is_old") -> DataFrame:
    """Tuples seen once in each snapshot, in different files: rows that only moved."""
    cols = [c for c in tagged.columns if c not in (spec.lineage, is_old)]
    old = F.col(is_old)
    per_tuple = tagged.select(row_digest(cols).alias("_row"), spec.lineage, is_old).groupBy("_row").agg(
        F.count_if(old).alias("_o"), F.count_if(~old).alias("_n"),
        F.min(F.when(old, F.col(spec.lineage))).alias("old_file"),
        F.min(F.when(~old, F.col(spec.lineage))).alias("new_file"))
    moved = per_tuple.where((F.col("_o") == 1) & (F.col("_n") == 1) & ~F.col("old_file").eqNullSafe(F.col("new_file")))
    return moved.groupBy("old_file", "new_file").agg(F.count(F.lit(1)).alias("n_rows"))


# Registry-number entries that withhold the chemical's identity, compared after trimming and
# lower-casing; null and blank entries count as withheld too.
WITHHELD_CAS = ("proprietary", "cbi", "na", "n/a", "confidential", "trade secret", "withheld")


def is_withheld(cas: Column) -> Column:
    text = F.lower(F.trim(cas))
    return cas.isNull() | (text == "") | text.isin(list(WITHHELD_CAS))


def withheld_cas_share(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per snapshot and operator (as each line names it): lines, lines withholding the registry number, share."""
    counts = rows.groupBy(spec.date, spec.operator).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_withheld(F.col(spec.cas))).alias("n_withheld"))
    return counts.select(spec.date, spec.operator, "n_lines", "n_withheld",
                         (F.col("n_withheld") / F.col("n_lines")).cast("double").alias("share"))
