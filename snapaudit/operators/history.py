"""The cumulative change log and questions asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.operators.changes import CHANGE_COLUMNS, CHANGED, REMOVED
from snapaudit.operators.keys import disclosure_keys
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def change_log_dedup(log: DataFrame) -> DataFrame:
    """Distinct records: reruns that appended a run twice leave exact repeats."""
    return log.select(*CHANGE_COLUMNS).distinct()


def change_history_summary(log: DataFrame) -> DataFrame:
    return change_log_dedup(log).groupBy("new_date", "type_of_diff").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("APINumber").alias("n_wells"),
        F.count_distinct("UploadKey").alias("n_uploads"))


def field_names(fields_changed):
    """Names in a ``'a; b; '`` field list, blanks dropped."""
    return F.filter(F.split(F.coalesce(fields_changed, F.lit("")), "; "), lambda x: x != "")


def field_change_frequency(log: DataFrame) -> DataFrame:
    edits = change_log_dedup(log).where(F.col("type_of_diff") == CHANGED)
    named = edits.select("*", F.explode(F.array_distinct(field_names(F.col("fields_changed")))).alias("field"))
    return named.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("APINumber").alias("n_wells"),
        F.min("new_date").alias("first_label"),
        F.max("new_date").alias("last_label"))


def well_change_summary(log: DataFrame) -> DataFrame:
    records = change_log_dedup(log)
    return records.groupBy("APINumber").agg(
        F.count_if(F.col("type_of_diff") == REMOVED).alias("n_removed"),
        F.count_if(F.col("type_of_diff") == CHANGED).alias("n_changed"),
        F.min("new_date").alias("first_label"),
        F.max("new_date").alias("last_label"),
        F.count_distinct("UploadKey").alias("n_uploads"))


def audited_disclosures(current: DataFrame, life: DataFrame, edits: DataFrame, ledger: DataFrame, log: DataFrame,
                        spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Every disclosure of ``current`` with its audit record: first publication, silent edits, and its well's stored records.

    ``life`` holds first dates and gaps, ``edits`` one row per disclosure and
    date of an edit. The log names wells, so its records count for all
    disclosures of their well; records that reruns repeat count once.
    """
    edited = edits.groupBy(*spec.disclosure).agg(
        F.count("*").alias("n_edits"), F.max(spec.date).alias("last_edit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("fields")))).alias("edited_fields"))
    wells = log.where(F.col("type_of_diff") == CHANGED).distinct().groupBy(spec.well).agg(F.count("*").alias("n_well_records"))
    marked = disclosure_keys(current, spec).join(life.select(*spec.disclosure, "first_seen", "has_gap"), spec.disclosure)
    marked = marked.join(ledger.select(spec.upload, "date_added"), spec.upload, "left").join(edited, spec.disclosure, "left").join(wells, spec.well, "left")
    none = F.lit(0).cast("bigint")
    return marked.select(
        *spec.disclosure, "first_seen", "has_gap", "date_added", F.coalesce("n_edits", none).alias("n_edits"), "last_edit",
        F.coalesce("edited_fields", F.array().cast("array<string>")).alias("edited_fields"),
        F.coalesce("n_well_records", none).alias("n_well_records"))
