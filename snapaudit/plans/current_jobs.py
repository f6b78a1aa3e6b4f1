"""Jobs that prepare the current data for analysis: typed, marked with its audit record, and joined with the curated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators import chemicals, history, timeline, twins, typed
from snapaudit.operators import pairs as P
from snapaudit.operators.pairs import PAIR
from snapaudit.plans.archive_jobs import accepted_pairs, disclosure_edit_dates
from snapaudit.plans.tables import CURATED, HISTORY, LEDGER, SNAPSHOTS, gate_view, table
from snapaudit.session import new_work_dir
from snapaudit.spec import DISCLOSURE_SPEC as S


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest accepted snapshot; none if there is no such snapshot."""
    return table(spark, root, SNAPSHOTS).where(F.col(S.date).isin(gate_view(spark, root).accepted[-1:]))


def _curated(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The curated records and the latest snapshot, which they curate."""
    archive = table(spark, root, SNAPSHOTS)
    return table(spark, root, CURATED), archive.where(F.col(S.date) == F.lit(archive.agg(F.max(S.date)).first()[0]))


def store_typed_snapshot(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path``/rows in typed columns, and the values that cannot be read to ``path``/unreadable."""
    typed.unreadable_values(rows).write.parquet(f"{path}/unreadable")
    typed.typed_rows(rows).write.parquet(f"{path}/rows")


def typed_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest accepted snapshot in typed columns, as stored."""
    path = new_work_dir(spark, "typed-snapshot")
    store_typed_snapshot(_accepted(spark, root), path)
    return spark.read.parquet(f"{path}/rows")


def audited_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Every disclosure of the latest accepted snapshot with its audit record."""
    life = timeline.disclosure_lifecycle(spark, table(spark, root, SNAPSHOTS), gate_view(spark, root).kept, S)
    return history.audited_disclosures(
        _accepted(spark, root), life, disclosure_edit_dates(spark, root), table(spark, root, LEDGER), table(spark, root, HISTORY))


def double_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Disclosures of the latest accepted snapshot, grouped where they report the same job."""
    return twins.double_disclosures(_accepted(spark, root), S)


def chemical_use(spark: SparkSession, root: str) -> DataFrame:
    """Curated records and mass of each chemical by state, county and year of the job."""
    return chemicals.chemical_use(*_curated(spark, root), S)


def chemical_translation(spark: SparkSession, root: str) -> DataFrame:
    """Each chemical as published, with the registry numbers that it was curated to."""
    return chemicals.chemical_translation(*_curated(spark, root), S)


def chemical_mass_balance(spark: SparkSession, root: str) -> DataFrame:
    """How each chemical's reported mass moved between consecutive accepted snapshots."""
    tagged = P.tag_pairs(spark, table(spark, root, SNAPSHOTS), accepted_pairs(spark, root), S, keep=[*S.disclosure, S.cas, S.mass])
    found = chemicals.chemical_mass_balance(tagged, [PAIR], S)
    return found.select(F.col(PAIR).cast("date").alias(S.date), *[c for c in found.columns if c != PAIR])
