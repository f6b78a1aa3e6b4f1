"""Chemicals across snapshots and curated records: where they are used, how they are curated, and how their mass moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.normal import read_day, read_number, registry_number
from snapaudit.operators.diff import N_NEW, N_OLD, tuple_counts
from snapaudit.operators.keys import first_value
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

CODE = "bgCAS"
MASS = "calcMass"


def chemical_use(records: DataFrame, rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per curated number, state, county and year of the job: curated records, uploads and total mass.

    ``rows`` is the snapshot that ``records`` curates. Records are summed per
    number and upload before they meet their job, so an upload or a chemical
    with very many records moves as a few rows, and uploads are counted
    without gathering them.
    """
    jobs = rows.where(F.col(spec.upload).isNotNull()).groupBy(spec.upload).agg(
        *[first_value(spec, c).alias(c) for c in (spec.state, spec.county, spec.job_end)])
    jobs = jobs.select(spec.upload, spec.state, spec.county, F.year(read_day(F.col(spec.job_end))).alias("job_year"))
    mass = F.nanvl(F.col(MASS), F.lit(None).cast("double"))
    each = records.groupBy(CODE, spec.upload).agg(
        F.count("*").alias("n"), F.count(mass).alias("weighed"), F.sum(mass).alias("mass"))
    return each.join(jobs, spec.upload, "left").groupBy(CODE, spec.state, spec.county, "job_year").agg(
        F.sum("n").alias("n_records"), F.count(spec.upload).alias("n_uploads"),
        F.sum(F.col("n") - F.col("weighed")).alias("n_without_mass"), F.sum("mass").alias("total_mass"))


def chemical_translation(records: DataFrame, rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per chemical as published (number and name): its lines, the numbers they were curated to, and lines still open.

    A line published under more than one name is left out, because its
    curated records do not say which of them they are for.
    """
    line, published = [spec.upload, spec.line], [spec.cas, spec.ingredient]
    name = F.struct(*published)
    lines = rows.where((F.col(spec.upload) != "") & (F.col(spec.line) != "")).groupBy(*line).agg(
        F.min(name).alias("name"), F.max(name).alias("other")).where(F.col("name").eqNullSafe(F.col("other")))
    codes = records.where(F.col(CODE).isNotNull()).groupBy(*line).agg(F.collect_set(CODE).alias("codes"))
    return lines.join(codes, line, "left").groupBy("name").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("curated"),
        F.count_if(F.col("codes").isNull()).alias("n_open")).select("name.*", "n_lines", "curated", "n_open")


def chemical_mass_balance(tagged: DataFrame, by: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Per valid registry number (null: none): mass removed, added, and kept before and after, and disclosures that restate it.

    ``tagged`` needs the disclosure, registry number and mass of each row.
    Equal masses of a disclosure are counted before anything else, so masses
    are compared as multisets without being gathered.
    """
    values = tagged.withColumns({spec.cas: registry_number(F.col(spec.cas)), spec.mass: read_number(F.col(spec.mass))})
    mass, old, new = F.col(spec.mass), F.col(N_OLD), F.col(N_NEW)
    each = tuple_counts(values, by).groupBy(*by, *spec.disclosure, spec.cas).agg(
        F.sum(old).alias(N_OLD), F.sum(new).alias(N_NEW),
        F.sum(mass * old).alias("old_mass"), F.sum(mass * new).alias("new_mass"),
        F.bool_or(mass.isNotNull() & (old != new)).alias("restated"))
    sides = each.groupBy(*by, *spec.disclosure).agg((F.sum(N_OLD) > 0).alias("in_old"), (F.sum(N_NEW) > 0).alias("in_new"))
    kept = F.col("in_old") & F.col("in_new")
    total = lambda condition, column: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0.0))
    return each.join(sides, [*by, *spec.disclosure]).groupBy(*by, F.col(spec.cas).alias("cas_number")).agg(
        total(~F.col("in_new"), "old_mass").alias("removed_mass"), total(~F.col("in_old"), "new_mass").alias("added_mass"),
        total(kept, "old_mass").alias("kept_old_mass"), total(kept, "new_mass").alias("kept_new_mass"),
        F.count_if(kept & F.col("restated")).alias("n_restated"))
