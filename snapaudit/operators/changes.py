"""Everything one comparison of snapshots yields, from presence labels to change records.

``PairDiff`` wraps the tagged rows of one or many snapshot pairs. Its
products share the distinct-tuple aggregation, so in one query plan the
full-width shuffle happens once and is reused by every branch. With
``by`` naming a pair column, each product is computed for many pairs at
once, grouped by that column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.labels import format_field_list
from snapaudit.operators import diff
from snapaudit.operators.diff import N_NEW, N_OLD
from snapaudit.operators.records import CHANGE_COLUMNS, stamp_records
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

REMOVED = "disclosure removed"
CHANGED = "changes within disclosure"



def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (line keys may be null)."""
    lhs, rhs = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys]
    rest = [F.col(f"r.`{c}`") for c in right.columns if c not in keys]
    return lhs.join(rhs, cond).select(*[F.col(f"l.`{c}`") for c in left.columns], *rest)


class PairDiff:
    """Lazy products of the diff of tagged snapshot rows (see ``operators.pairs``)."""

    def __init__(self, tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = (),
                 tuples: DataFrame | None = None):
        """``tuples`` may be a stored copy of ``diff.tuple_counts(tagged, by)``, so that
        products with several branches aggregate the snapshots only once."""
        self.spec = spec
        self.by = list(by)
        self.tagged = tagged
        self.columns = diff.data_columns(tagged, by)
        self.tuples = diff.tuple_counts(tagged, by) if tuples is None else tuples
        self.stats = diff.disclosure_stats(self.tuples, spec, by)
        self.wells = diff.well_stats(self.stats, spec, by)

    # -- disclosures ---------------------------------------------------------------------------
    def disclosure_presence(self) -> DataFrame:
        return diff.presence_side(self.stats).select(*self.by, *self.spec.disclosure, "side")

    def shared_keys(self) -> DataFrame:
        return diff.shared(self.stats).select(*self.by, *self.spec.disclosure)

    def disclosure_differs(self) -> DataFrame:
        return diff.shared(self.stats).select(*self.by, *self.spec.disclosure, "differs")

    def removed_keys(self) -> DataFrame:
        return self.stats.where(F.col("has_old") & ~F.col("has_new")).select(*self.by, *self.spec.disclosure)

    def removed_disclosures(self, label: Column) -> DataFrame:
        s = self.spec
        gone = diff.row_picks(self.tuples, self.removed_keys(), s.disclosure, s, self.by)
        return stamp_records(gone, label, REMOVED, well=s.well, upload=s.upload, operator="old_operator.v",
                             orig_date="old_job_end.v", keep=self.by)

    # -- rows ----------------------------------------------------------------------------------
    def row_diff(self) -> DataFrame:
        """Distinct tuples of shared disclosures with their copy counts."""
        rows = self.tuples.join(self.shared_keys(), [*self.by, *self.spec.disclosure], "left_semi")
        return rows.select(*self.by, *self.columns, N_OLD, N_NEW)

    # -- wells ---------------------------------------------------------------------------------
    def affected_wells(self) -> DataFrame:
        s = self.spec
        return self.affected_shared_keys().groupBy(*self.by, s.well).agg(
            F.array_sort(F.collect_set(s.upload)).alias("shared_uploads"))

    def well_row_tally(self) -> DataFrame:
        return diff.affected(self.wells).select(*self.by, self.spec.well, "n_shared", "n_old_only", "n_new_only")

    def affected_shared_keys(self) -> DataFrame:
        """Shared disclosures of affected wells."""
        s = self.spec
        hit = diff.affected(self.wells).select(*self.by, s.well)
        return self.shared_keys().join(hit, [*self.by, s.well], "left_semi")

    def representatives(self) -> DataFrame:
        s = self.spec
        return diff.row_picks(self.tuples, self.affected_shared_keys(), [s.well], s, self.by).select(
            *self.by, s.well, "rep")

    def well_representative(self) -> DataFrame:
        s = self.spec
        return self.representatives().select(
            *self.by, s.well,
            F.col("rep.upload").alias(s.upload),
            F.col("rep.line").alias(s.line),
            F.col("rep.operator").alias(s.operator),
            F.col("rep.job_end").alias(s.job_end),
        )

    def considered(self) -> DataFrame:
        """Differing shared disclosures of affected wells: the ones drilled into."""
        return diff.considered_disclosures(self.stats, self.wells, self.spec, self.by)

    def changed_fields(self) -> DataFrame:
        groups = diff.line_groups(self.tuples, self.considered(), self.spec, self.by)
        return diff.changed_field_names(groups, [*self.by, self.spec.well], self.spec)

    def changed_wells(self, label: Column) -> DataFrame:
        s = self.spec
        hit = self.representatives().join(self.changed_fields(), [*self.by, s.well], "left")
        fields = format_field_list(F.coalesce(F.col("fields"), F.array().cast("array<string>")))
        return stamp_records(hit, label, CHANGED, fields, well=s.well, upload="rep.upload", operator="rep.operator",
                             orig_date="rep.job_end", keep=self.by)

    def change_log(self, label: Column) -> DataFrame:
        """Removal records plus one record per silently edited well."""
        cols = [*self.by, *CHANGE_COLUMNS]
        return self.removed_disclosures(label).select(*cols).unionByName(self.changed_wells(label).select(*cols))

    def disclosure_change_log(self, label: Column) -> DataFrame:
        """Removal records plus one record per edited disclosure; a changed number of copies is an edit."""
        s, keys = self.spec, [*self.by, *self.spec.disclosure]
        edited = diff.considered_disclosures(self.stats, None, s, self.by)
        fields = diff.changed_field_names(diff.line_groups(self.tuples, edited, s, self.by), keys, s)
        rows = diff.row_picks(self.tuples, edited, s.disclosure, s, self.by).join(fields, keys)
        records = stamp_records(rows, label, CHANGED, format_field_list(F.col("fields")), well=s.well, upload=s.upload,
                                operator="old_operator.v", orig_date="old_job_end.v", keep=self.by)
        cols = [*self.by, *CHANGE_COLUMNS]
        return self.removed_disclosures(label).select(*cols).unionByName(records.select(*cols))

    # -- cells ---------------------------------------------------------------------------------
    def _value_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.spec.line]

    def field_diff(self, considered: DataFrame | None = None) -> DataFrame:
        """Old and new value of each differing cell of the considered disclosures."""
        s = self.spec
        keys = [*self.by, *s.disclosure, s.line]
        considered = self.considered() if considered is None else considered
        rows = self.tuples.join(considered, [*self.by, *s.disclosure], "left_semi")
        cells = F.inline(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in self._value_columns()]))
        exploded = rows.select(*keys, (F.col(N_OLD) > 0).alias("in_old"), (F.col(N_NEW) > 0).alias("in_new"), cells)
        values = exploded.groupBy(*keys, "field", "value").agg(
            F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
        sides = rows.groupBy(*keys).agg(
            F.bool_or(F.col(N_OLD) > 0).alias("has_old"), F.bool_or(F.col(N_NEW) > 0).alias("has_new"))
        values = _null_safe_join(values, sides, keys)
        paired = values.where(F.col("has_old") & F.col("has_new"))
        old = paired.where("in_old").select(*keys, "field", F.col("value").alias("old_value"))
        new = paired.where("in_new").select(*keys, "field", F.col("value").alias("new_value"))
        both = (_null_safe_join(old, new, [*keys, "field"]).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
                .select(*keys, F.lit("both").alias("side"), "field", "old_value", "new_value"))
        lonely = values.where(~(F.col("has_old") & F.col("has_new"))).select(
            *keys,
            F.when(F.col("has_old"), "old_only").otherwise("new_only").alias("side"),
            "field",
            F.when(F.col("has_old"), F.col("value")).alias("old_value"),
            F.when(~F.col("has_old"), F.col("value")).alias("new_value"),
        )
        return both.unionByName(lonely)

    def header_diff_sample(self) -> DataFrame:
        """One sample per header field and disclosure; every differing pair for line fields."""
        s = self.spec
        cells = self.field_diff().withColumn("is_header", F.col("field").isin(list(s.header)))
        lines = cells.where(~F.col("is_header"))
        pick = F.min(F.struct(s.line, "old_value", "new_value", "side")).alias("pick")
        headers = (cells.where("is_header").groupBy(*self.by, *s.disclosure, "field").agg(pick)
                   .select(*self.by, *s.disclosure, "pick.*", "field", F.lit(True).alias("is_header")))
        return lines.unionByName(headers)

    def _line_pairs(self) -> DataFrame:
        """Distinct old lines against distinct new lines of shared disclosures, by line key."""
        s = self.spec
        rows = self.row_diff()
        old = rows.where(F.col(N_OLD) > 0).alias("o")
        new = rows.where(F.col(N_NEW) > 0).alias("n")
        cond = [F.col(f"o.{c}") == F.col(f"n.{c}") for c in (*self.by, *s.disclosure)]
        cond.append(F.col(f"o.{s.line}").eqNullSafe(F.col(f"n.{s.line}")))
        return old.join(new, cond, "full")

    def _pair_frame(self) -> DataFrame:
        s = self.spec
        pairs = self._line_pairs()
        has_o = F.col(f"o.{N_OLD}").isNotNull()
        has_n = F.col(f"n.{N_NEW}").isNotNull()
        side = F.when(has_o & has_n, "both").when(has_o, "old_only").otherwise("new_only")
        keys = [F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in (*self.by, *s.disclosure)]
        line = F.when(has_o, F.col(f"o.{s.line}")).otherwise(F.col(f"n.{s.line}")).alias(s.line)
        return pairs, keys, line, side, has_o, has_n

    def align_lines(self) -> DataFrame:
        pairs, keys, line, side, has_o, has_n = self._pair_frame()

        def as_map(prefix: str) -> Column:
            return F.create_map(*chain.from_iterable((F.lit(c), F.col(f"{prefix}.{c}")) for c in self.columns))

        n_pairs = F.coalesce(F.col(f"o.{N_OLD}"), F.lit(1)) * F.coalesce(F.col(f"n.{N_NEW}"), F.lit(1))
        return pairs.select(
            *keys, line, side.alias("side"),
            F.when(has_o, as_map("o")).alias("old_row"),
            F.when(has_n, as_map("n")).alias("new_row"),
            n_pairs.alias("n_pairs"),
        )

    def cell_mismatch(self) -> DataFrame:
        pairs, keys, line, side, has_o, has_n = self._pair_frame()
        cols = self._value_columns()
        differing = F.filter(
            F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols]),
            lambda x: x.isNotNull())
        everything = F.array(*[F.lit(c) for c in cols])
        mismatched = F.array_sort(F.when(has_o & has_n, differing).otherwise(everything))
        out = pairs.select(*keys, line, side.alias("side"), mismatched.alias("mismatched"))
        return out.where(F.size("mismatched") > 0).distinct()


def hashed_changed_wells(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Wells whose shared disclosures' tuples differ as multisets, found by content digests.

    Only keys and one 60-bit hash per row are aggregated, so no row is
    shuffled. Different digests prove a difference; a changed well is
    missed only if its old and new hash sums collide.
    """
    from snapaudit.functions.rows import canonical_row, hash_sum, row_hash
    from snapaudit.operators.pairs import IS_OLD

    cols = [c for c in tagged.columns if c != IS_OLD]
    old = F.col(IS_OLD)
    h = row_hash(canonical_row(cols))
    per_disclosure = tagged.select(*spec.disclosure, old.alias("_o"), h.alias("_h")).groupBy(*spec.disclosure).agg(
        F.count_if("_o").alias(N_OLD), F.count_if(~F.col("_o")).alias(N_NEW),
        hash_sum(F.when(F.col("_o"), F.col("_h"))).alias("_ho"),
        hash_sum(F.when(~F.col("_o"), F.col("_h"))).alias("_hn"))
    wells = (per_disclosure.where((F.col(N_OLD) > 0) & (F.col(N_NEW) > 0)).groupBy(spec.well)
             .agg(F.sum(N_OLD).alias(N_OLD), F.sum(N_NEW).alias(N_NEW),
                  F.sum("_ho").alias("_ho"), F.sum("_hn").alias("_hn")))
    moved = (F.col(N_OLD) != F.col(N_NEW)) | (F.col("_ho") != F.col("_hn"))
    return wells.where(moved).select(spec.well, N_OLD, N_NEW)


def operator_edit_rate(d: PairDiff) -> DataFrame:
    """Per operator (as the old snapshot names it): shared, edited and removed disclosures."""
    s = d.spec
    old_keys = d.stats.where("has_old").select(*d.by, *s.disclosure)
    ops = diff.row_picks(d.tuples, old_keys, s.disclosure, s, d.by).select(
        *d.by, *s.disclosure, F.col("old_operator.v").alias("_op"))
    stats = d.stats.where("has_old").join(ops, [*d.by, *s.disclosure])
    is_shared = F.col("has_new")
    out = stats.groupBy(*d.by, F.col("_op").alias(d.spec.operator)).agg(
        F.count_if(is_shared).alias("n_shared"),
        F.count_if(is_shared & F.col("differs")).alias("n_differing"),
        F.count_if(~is_shared).alias("n_removed"))
    share = F.when(F.col("n_shared") > 0, F.col("n_differing") / F.col("n_shared"))
    return out.select(*d.by, d.spec.operator, "n_shared", "n_differing", share.cast("double").alias("share"),
                      "n_removed")
