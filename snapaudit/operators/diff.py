"""The snapshot diff: distinct tuples with copy counts, and what follows from them.

One full-width aggregation (``tuple_counts``) turns the tagged rows of two
snapshots into distinct tuples with their number of copies on each side;
it is the only shuffle that moves whole rows, and partial aggregation
collapses repeated rows before it. Everything per disclosure and per well
(presence, multiset difference, tallies, the representative row, changed
fields) is derived from it with further partial aggregations, so a hot
key such as a placeholder well never forces a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.rows import hash_sum, row_digest
from snapaudit.operators.pairs import IS_OLD
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

N_OLD = "n_old"
N_NEW = "n_new"
CHANGED = "_changed_"


def data_columns(tagged: DataFrame, by: Sequence[str] = ()) -> list[str]:
    """Compared columns of a tagged frame, in table order."""
    skip = set(by) | {IS_OLD}
    return [c for c in tagged.columns if c not in skip]


def tuple_counts(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct tuples of the tagged rows with their copies in the old and new snapshot.

    Null equals null, as in any grouping. A tuple is one-sided when one of
    the counts is 0.
    """
    cols = data_columns(tagged, by)
    return tagged.groupBy(*by, *cols).agg(
        F.count_if(F.col(IS_OLD)).alias(N_OLD),
        F.count_if(~F.col(IS_OLD)).alias(N_NEW),
    )


def digested(tagged: DataFrame, keep: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """The tagged rows with a digest in place of their content; the disclosure and the columns of ``keep`` stay.

    Its tuples have the same copy counts at a fraction of the width.
    """
    return tagged.select(*spec.disclosure, *keep, row_digest(data_columns(tagged)).alias("_row"), IS_OLD)


def disclosure_digests(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows and sum of row hashes of each disclosure in the old and new snapshot; only keys and hashes are moved."""
    columns = data_columns(tagged, by)
    # The hash passes over nulls, so which values are null is hashed as well.
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    rows = tagged.select(*by, *spec.disclosure, F.col(IS_OLD).alias("_old"), content.alias("_hash"))
    return rows.groupBy(*by, *spec.disclosure).agg(
        F.count_if("_old").alias(N_OLD), F.count_if(~F.col("_old")).alias(N_NEW),
        hash_sum(F.when(F.col("_old"), F.col("_hash"))).alias("old_digest"),
        hash_sum(F.when(~F.col("_old"), F.col("_hash"))).alias("new_digest"))


def rows_behind_changes(tagged: DataFrame, digests: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC,
                        by: Sequence[str] = ()) -> DataFrame:
    """The tagged rows that change records are made of.

    These are the rows of removed disclosures, of shared ones whose digests
    differ, and of the first shared disclosure of each well with such a one,
    which names its record. An edit is missed only if the sums of 64-bit
    hashes collide, with a chance of about one in 10^19 for each disclosure.
    """
    is_shared = (F.col(N_OLD) > 0) & (F.col(N_NEW) > 0)
    differs = is_shared & ((F.col(N_OLD) != F.col(N_NEW)) | (F.col("old_digest") != F.col("new_digest")))
    first = digests.where(is_shared).groupBy(*by, spec.well).agg(F.bool_or(differs).alias("_hit"), F.min(spec.upload).alias(spec.upload))
    keys = [*by, *spec.disclosure]
    wanted = digests.where((F.col(N_NEW) == 0) | differs).select(*keys).unionByName(first.where("_hit").select(*keys)).distinct()
    return tagged.join(wanted, keys, "left_semi")


def _first_value(spec: SnapshotSpec, column: str, side: str = N_OLD):
    """Value on the lowest-line-key row (nulls first) where it is not null; ties by value."""
    present = F.col(column).isNotNull() & (F.col(side) > 0)
    return F.min(F.when(present, F.struct(F.col(spec.line).alias("k"), F.col(column).alias("v"))))


def disclosure_stats(tuples: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """One row per disclosure of either snapshot: sides present, multiset difference and row tallies.

    Only counts and flags are aggregated here, so the aggregation stays
    hash-based over all tuples; values picked from rows (``row_picks``) are
    computed for the few disclosures that need them.
    """
    n_old, n_new = F.col(N_OLD), F.col(N_NEW)
    return tuples.groupBy(*by, *spec.disclosure).agg(
        F.bool_or(n_old > 0).alias("has_old"),
        F.bool_or(n_new > 0).alias("has_new"),
        F.bool_or(n_old != n_new).alias("differs"),
        F.bool_or((n_old == 0) | (n_new == 0)).alias("one_sided"),
        F.sum(n_old).alias("old_rows"),
        F.sum(n_new).alias("new_rows"),
        F.sum(n_old * n_new).alias("n_shared"),
        F.sum(F.when(n_new == 0, n_old).otherwise(0)).alias("n_old_only"),
        F.sum(F.when(n_old == 0, n_new).otherwise(0)).alias("n_new_only"),
    )


def representative(spec: SnapshotSpec = DISCLOSURE_SPEC):
    """The tuple lowest by (upload, line key, not in old, operator, job end), nulls first."""
    return F.min(F.struct(
        F.col(spec.upload).alias("upload"),
        F.col(spec.line).alias("line"),
        (F.col(N_OLD) == 0).alias("not_in_old"),
        F.col(spec.operator).alias("operator"),
        F.col(spec.job_end).alias("job_end"),
    ))


def row_picks(tuples: DataFrame, keys: DataFrame, group: Sequence[str], spec: SnapshotSpec = DISCLOSURE_SPEC,
              by: Sequence[str] = ()) -> DataFrame:
    """Per ``group``, over the tuples of the disclosures in ``keys``: representative row and old header values."""
    rows = tuples.join(keys, [*by, *spec.disclosure], "left_semi")
    return rows.groupBy(*by, *group).agg(
        representative(spec).alias("rep"),
        _first_value(spec, spec.operator).alias("old_operator"),
        _first_value(spec, spec.job_end).alias("old_job_end"),
    )


def shared_disclosures(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Keys of disclosures with rows on both sides, from tagged rows alone."""
    return shared(sides(tagged, spec, by)).select(*by, *spec.disclosure)


def sides(tagged: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Whether each disclosure has old and new rows."""
    return tagged.groupBy(*by, *spec.disclosure).agg(
        F.bool_or(F.col(IS_OLD)).alias("has_old"), F.bool_or(~F.col(IS_OLD)).alias("has_new"))


def shared(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("has_old") & F.col("has_new"))


def presence_side(stats: DataFrame) -> DataFrame:
    """Label each disclosure old only, new only or both."""
    side = (F.when(F.col("has_old") & F.col("has_new"), "both")
            .when(F.col("has_old"), "old_only").otherwise("new_only"))
    return stats.withColumn("side", side)


def well_stats(stats: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Per well, over its shared disclosures: affected flag and row tallies."""
    return shared(stats).groupBy(*by, spec.well).agg(
        F.bool_or("one_sided").alias("affected"),
        F.sum("n_shared").alias("n_shared"),
        F.sum("n_old_only").alias("n_old_only"),
        F.sum("n_new_only").alias("n_new_only"),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )


def affected(wells: DataFrame) -> DataFrame:
    return wells.where(F.col("affected"))


def considered_disclosures(stats: DataFrame, wells: DataFrame | None, spec: SnapshotSpec = DISCLOSURE_SPEC,
                           by: Sequence[str] = ()) -> DataFrame:
    """Shared disclosures whose rows differ as multisets, of affected wells if ``wells`` is given."""
    differing = shared(stats).where(F.col("differs")).select(*by, *spec.disclosure)
    if wells is None:
        return differing
    return differing.join(affected(wells).select(*by, spec.well), [*by, spec.well], "left_semi")


def line_groups(tuples: DataFrame, considered: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC,
                by: Sequence[str] = ()) -> DataFrame:
    """Per (disclosure, line key) of the considered disclosures: sides present and changed columns.

    Old and new lines with equal line keys pair up. A column is changed in
    a group when a pair differs in it, which happens exactly when the
    group's lines hold more than one distinct value of it (null counting
    as a value); when one side has no line, every column is changed.
    Only aggregates are kept, so no pairs of lines are ever built.
    """
    cols = [c for c in data_columns(tuples, by) if c not in (N_OLD, N_NEW, spec.line)]
    rows = tuples.join(considered, [*by, *spec.disclosure], "left_semi")
    aggs = [F.bool_or(F.col(N_OLD) > 0).alias("_has_old"), F.bool_or(F.col(N_NEW) > 0).alias("_has_new"),
            F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count(c).alias(f"_cnt{i}")]
    grouped = rows.groupBy(*by, *spec.disclosure, spec.line).agg(*aggs)
    one_sided = ~(F.col("_has_old") & F.col("_has_new"))
    flags = []
    for i, c in enumerate(cols):
        mixed = (F.col(f"_min{i}") != F.col(f"_max{i}")) | (
            (F.col(f"_cnt{i}") > 0) & (F.col(f"_cnt{i}") < F.col("_n")))
        flags.append((one_sided | mixed).alias(CHANGED + c))
    side = (F.when(~one_sided, "both").when(F.col("_has_old"), "old_only").otherwise("new_only"))
    return grouped.select(*by, *spec.disclosure, spec.line, side.alias("side"), *flags)


def changed_field_names(groups: DataFrame, keys: Sequence[str], spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Sorted names of the columns changed anywhere in each group of ``keys``."""
    flags = [c for c in groups.columns if c.startswith(CHANGED)]
    merged = groups.groupBy(*keys).agg(*[F.bool_or(F.col(f"`{c}`")).alias(c) for c in flags])
    names = F.filter(
        F.array(*[F.when(F.col(f"`{c}`"), F.lit(c[len(CHANGED):])) for c in flags]),
        lambda x: x.isNotNull())
    return merged.select(*keys, F.array_sort(names).alias("fields"))
