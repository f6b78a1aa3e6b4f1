"""One history instead of many full copies: each row once for every period in which it was published unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.operators.pairs import as_date
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

COPIES, FROM, TO = "n_copies", "valid_from", "valid_to"


def row_history(archive: DataFrame, dates: Sequence, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    """Each row of the snapshots of ``dates``, in order, with its copies and the period from ``valid_from`` up to ``valid_to``.

    A period ends where a row disappears or changes its number of copies; it
    is open (null) if it reaches the last date. All copies of a row meet in one
    shuffle, and its periods come from one number for each date.
    """
    columns = spec.compared(archive.columns)
    days = F.array(*[F.lit(as_date(d)) for d in dates])
    rows = archive.where(F.col(spec.date).isin([as_date(d) for d in dates])).repartition(*columns)
    counts = rows.groupBy(*columns, F.array_position(days, F.col(spec.date)).cast("int").alias("_at")).agg(F.count("*").alias("_n"))
    seen = counts.groupBy(*columns).agg(F.array_sort(F.collect_list(F.struct("_at", "_n"))).alias("_seen"))

    def at_edge(step: int):
        """Entries whose neighbour ``step`` places on is not the same number of copies on the neighbouring date."""
        def test(x, i):
            other = F.get("_seen", i + step)
            return ~(F.coalesce((other["_at"] == x["_at"] + step) & (other["_n"] == x["_n"]), F.lit(False)))
        return F.filter("_seen", test)

    periods = seen.select(*columns, F.explode(F.arrays_zip(at_edge(-1).alias("first"), at_edge(1).alias("last"))).alias("_p"))
    return periods.select(*columns, F.col("_p.first._n").alias(COPIES), F.get(days, F.col("_p.first._at") - 1).alias(FROM),
                          F.get(days, F.col("_p.last._at")).alias(TO))


def snapshot_on(history: DataFrame, day) -> DataFrame:
    """The snapshot of ``day`` as the history holds it, repeated rows included."""
    day = F.lit(as_date(day))
    valid = history.where((F.col(FROM) <= day) & (F.col(TO).isNull() | (F.col(TO) > day)))
    return valid.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES)))).drop("_copy", COPIES, FROM, TO)
