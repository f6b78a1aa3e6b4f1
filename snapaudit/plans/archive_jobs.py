"""Jobs over the whole archive: catalog, gate, profiles and the history of each disclosure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import catalog, diff, edits, keys, links, successors, timeline, validity
from snapaudit.operators import pairs as P
from snapaudit.operators.changes import CHANGE_COLUMNS
from snapaudit.operators.history import well_change_summary as summarise_wells
from snapaudit.operators.pairs import PAIR
from snapaudit.plans.diff_jobs import diff_of_changes
from snapaudit.plans.tables import DOWNLOADS, HISTORY, SNAPSHOTS, gate_view, table
from snapaudit.session import stage
from snapaudit.spec import DISCLOSURE_SPEC as S


def snapshot_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return catalog.snapshot_fingerprint(table(spark, root, SNAPSHOTS), S)


def arrival_gate(spark: SparkSession, root: str, force: bool = False, allow_shrink: bool = False) -> DataFrame:
    """Gate decisions for every archived date; the default decisions are kept for the session's later jobs."""
    if force or allow_shrink:
        return catalog.arrival_gate(snapshot_fingerprint(spark, root), S, force, allow_shrink)
    rows = gate_view(spark, root).rows
    return spark.createDataFrame(list(rows), f"{S.date} date, status string, previous date, archived boolean")


def download_gate(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    return catalog.download_gate(table(spark, root, DOWNLOADS), force)


def daily_archive_days(spark: SparkSession, root: str) -> DataFrame:
    return catalog.daily_archive(table(spark, root, DOWNLOADS))


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    return keys.rows_per_file(table(spark, root, SNAPSHOTS), S)


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    return keys.snapshot_profile(table(spark, root, SNAPSHOTS), S)


def approx_snapshot_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return keys.approx_snapshot_cardinality(table(spark, root, SNAPSHOTS), S)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return keys.duplicate_lines(table(spark, root, SNAPSHOTS), S)


def header_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return keys.header_conflicts(table(spark, root, SNAPSHOTS), S)


def _kept(spark: SparkSession, root: str):
    return table(spark, root, SNAPSHOTS), gate_view(spark, root).kept


def disclosure_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.disclosure_lifecycle(spark, archive, dates, S)


def upload_first_seen(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.upload_first_seen(archive, dates, S)


def moved_uploads(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.moved_uploads(spark, archive, dates, S)


def disclosure_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.disclosure_reporting_lag(spark, archive, dates, S)


def well_move_chains(spark: SparkSession, root: str) -> DataFrame:
    """Uploads moved from well to well more than once over the published dates."""
    archive, dates = _kept(spark, root)
    return timeline.well_move_chains(spark, archive, dates, S)


def withheld_cas_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines per snapshot and operator that withhold the chemical's registry number."""
    return keys.withheld_cas_share(table(spark, root, SNAPSHOTS), S)


def operator_renames(spark: SparkSession, root: str) -> DataFrame:
    """Operator names changed on the same disclosures between consecutive accepted snapshots."""
    return timeline.operator_renames(spark, table(spark, root, SNAPSHOTS), gate_view(spark, root).accepted, S)


def approx_reporting_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return timeline.approx_reporting_lag_quantiles(disclosure_reporting_lag(spark, root))


def restored_disclosures(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.restored_disclosures(spark, archive, dates, S)


def disclosure_version_count(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return timeline.disclosure_version_count(archive, dates, S)


def well_link_components(spark: SparkSession, root: str) -> DataFrame:
    archive, dates = _kept(spark, root)
    return links.well_link_components(P.keyed(timeline.published(archive, dates, S), S), S.well, S.upload)


def accepted_pairs(spark: SparkSession, root: str) -> list[tuple]:
    return [(o, n, n.isoformat()) for o, n in gate_view(spark, root).pairs]


def change_log_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Change records of every consecutive pair of accepted snapshots, in one pass over the archive."""
    tagged = P.tag_pairs(spark, table(spark, root, SNAPSHOTS), accepted_pairs(spark, root), S)
    return diff_of_changes(tagged, [PAIR], S).change_log(F.col(PAIR)).select(*CHANGE_COLUMNS)


def disclosure_edit_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a disclosure present on consecutive published dates changed, and how."""
    pairs = timeline.consecutive_pairs(gate_view(spark, root).kept)
    d = diff_of_changes(P.tag_pairs(spark, table(spark, root, SNAPSHOTS), pairs, S), [PAIR], S)
    considered = diff.considered_disclosures(d.stats, None, S, [PAIR])
    groups = diff.line_groups(d.tuples, considered, S, [PAIR])
    fields = diff.changed_field_names(groups, [PAIR, *S.disclosure], S)
    sizes = d.stats.select(PAIR, *S.disclosure, "old_rows", "new_rows")
    return fields.join(sizes, [PAIR, *S.disclosure]).select(
        *S.disclosure, F.col(PAIR).cast("date").alias("snapshot_date"), "fields", "old_rows", "new_rows")


def pair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed, shared, differing, affected and logged counts for each accepted pair."""
    pairs, archive = accepted_pairs(spark, root), table(spark, root, SNAPSHOTS)
    d = diff_of_changes(P.tag_pairs(spark, archive, pairs, S), [PAIR], S)
    keys_only = P.tag_pairs(spark, archive, pairs, S, keep=S.disclosure)
    side = diff.presence_side(diff.sides(keys_only, S, [PAIR])).groupBy(PAIR).agg(
        F.count_if(F.col("side") == "new_only").alias("n_added"),
        F.count_if(F.col("side") == "old_only").alias("n_removed"),
        F.count_if(F.col("side") == "both").alias("n_shared"))
    differing = d.disclosure_differs().groupBy(PAIR).agg(F.count_if("differs").alias("n_differing"))
    wells = d.wells.groupBy(PAIR).agg(F.count_if("affected").alias("n_affected_wells"))
    records = d.change_log(F.col(PAIR)).groupBy(PAIR).agg(F.count(F.lit(1)).alias("n_change_records"))
    frame = spark.createDataFrame([(o, n, lab) for o, n, lab in pairs], f"old_date date, new_date date, {PAIR} string")
    out = frame
    for part in (side, differing, wells, records):
        out = out.join(part, PAIR, "left")
    counts = ["n_added", "n_removed", "n_shared", "n_differing", "n_affected_wells", "n_change_records"]
    return out.select("old_date", "new_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def well_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per well, its records in the stored log and in the archive's own pairs, counted once."""
    history = table(spark, root, HISTORY).select(*CHANGE_COLUMNS)
    return summarise_wells(history.unionByName(change_log_backfill(spark, root)))


def row_history(spark: SparkSession, root: str) -> DataFrame:
    """The archive's published snapshots as one history of rows and their periods of validity, as stored."""
    archive, dates = _kept(spark, root)
    return stage(spark, validity.row_history(archive, dates, S), "row-history")


def _consecutive(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each published snapshot and the one before it, tagged with the later date and their side."""
    pairs = timeline.consecutive_pairs(gate_view(spark, root).kept)
    return P.tag_pairs(spark, table(spark, root, SNAPSHOTS), pairs, S)


def substantive_edits(spark: SparkSession, root: str) -> DataFrame:
    """Every silent edit of a disclosure, told apart by whether more than case, white space or number format changed."""
    found = edits.substantive_edits(_consecutive(spark, root), [PAIR], S)
    return found.select(*S.disclosure, F.col(PAIR).cast("date").alias(S.date), "substantive", "n_lost", "n_gained")


def chemical_identity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every line whose chemical identity was withheld, disclosed or replaced after publication."""
    found = edits.chemical_identity_changes(_consecutive(spark, root), [PAIR], S)
    return found.select(F.col(PAIR).cast("date").alias(S.date), *S.disclosure, S.line, "change", "old_numbers", "new_numbers")


def recover_removed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all disclosures that are no longer published, as they were last published."""
    archive, dates = _kept(spark, root)
    return edits.removed_lines(archive, dates, S)


def removal_successors(spark: SparkSession, root: str) -> DataFrame:
    """For every disclosure removed from one published snapshot to the next, the new one that repeats most of its lines."""
    found = successors.removal_successors(_consecutive(spark, root), [PAIR], S)
    return found.select(*S.disclosure, F.col(PAIR).cast("date").alias("removed_on"), "n_lines", "new_api", "new_upload", "n_shared")
