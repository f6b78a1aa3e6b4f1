"""Successors of removed disclosures: newly published ones that repeat most of their lines.

Disclosures that share a line meet over it. A line that very many new
disclosures hold, such as plain water, would bring all of them together with
every removed one. Such common lines are therefore compared as sets: all
disclosures with the same common lines count as one there, and what two sets
share is worked out once. A pair's shared lines are the others that it meets
over plus what its two sets share, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.rows import canonical_row, hash_sum, row_hash
from snapaudit.operators.diff import sides
from snapaudit.operators.pairs import IS_OLD
from snapaudit.session import stage
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec

#: What makes up a line's content, its key and the disclosure's header aside.
CONTENT = ("Purpose", "TradeName", "Supplier", "IngredientName", "CASNumber", "PercentHighAdditive", "PercentHFJob", "MassIngredient")
#: A line that more new disclosures than this hold is common.
COMMON = 100


def removal_successors(tagged: DataFrame, by: Sequence[str] = (), spec: SnapshotSpec = DISCLOSURE_SPEC,
                       content: Sequence[str] = CONTENT, common: int = COMMON) -> DataFrame:
    """Per removed disclosure: its lines, the added disclosure that shares most of them (ties to the lowest key), and how many."""
    spark, by, key = tagged.sparkSession, list(by), F.struct(*spec.disclosure)
    one_sided = sides(tagged, spec, by).where("NOT (has_old AND has_new)").select(*by, *spec.disclosure)
    text = canonical_row(content)
    lines = tagged.join(one_sided, [*by, *spec.disclosure], "left_semi").select(
        *by, key.alias("key"), F.col(IS_OLD).alias("old"), F.unhex(F.sha2(text, 256)).alias("line"), row_hash(text).alias("h"), F.xxhash64(text).alias("g"))
    lines = stage(spark, lines.distinct(), "one-sided-lines")

    often = lines.where("NOT old").groupBy(*by, "line").agg(F.count("*").alias("n")).where(F.col("n") > common).select(*by, "line", F.lit(True).alias("common"))
    lines = lines.join(often, [*by, "line"], "left").withColumn("common", F.coalesce("common", F.lit(False)))
    # Equal sets of common lines have equal sums of hashes; without any, the sums are zero.
    summed = lambda column: hash_sum(F.when(F.col("common"), F.col(column)).otherwise(0))
    each = stage(spark, lines.groupBy(*by, "old", "key").agg(
        F.count("*").alias("n_lines"), F.struct(summed("h"), summed("g")).alias("set")), "one-sided")
    lines = stage(spark, lines, "one-sided-lines")

    # What each two sets of common lines share, with the first new disclosure of the newer set.
    in_set = lines.where("common").join(each, [*by, "old", "key"]).select(*by, "old", "set", "line").distinct()
    old_set, new_set = (in_set.where(side).select(*by, F.col("set").alias(name), "line") for side, name in (("old", "old_set"), ("NOT old", "new_set")))
    first = each.where("NOT old").groupBy(*by, F.col("set").alias("new_set")).agg(F.min("key").alias("new"))
    shared = old_set.join(new_set, [*by, "line"]).groupBy(*by, "old_set", "new_set").agg(F.count("*").alias("in_sets"))
    shared = stage(spark, shared.join(first, [*by, "new_set"]), "common-lines")
    best = lambda n: F.min(F.struct((-F.col(n)).alias("less"), F.col("new")))
    over_sets = shared.groupBy(*by, "old_set").agg(best("in_sets").alias("pick"))

    # Pairs that meet over other lines.
    rest = lines.where("NOT common")
    met = rest.where("old").select(*by, "line", F.col("key").alias("key")).join(rest.where("NOT old").select(*by, "line", F.col("key").alias("new")), [*by, "line"])
    met = met.groupBy(*by, "key", "new").agg(F.count("*").alias("met"))
    removed = each.where("old").select(*by, "key", "n_lines", F.col("set").alias("old_set"))
    added = each.where("NOT old").select(*by, F.col("key").alias("new"), F.col("set").alias("new_set"))
    met = met.join(removed, [*by, "key"]).join(added, [*by, "new"]).join(shared.drop("new"), [*by, "old_set", "new_set"], "left")
    met = met.withColumn("n", F.col("met") + F.coalesce("in_sets", F.lit(0))).groupBy(*by, "key").agg(best("n").alias("other"))

    found = removed.join(met, [*by, "key"], "left").join(over_sets, [*by, "old_set"], "left")
    pick = F.least("pick", "other")
    return found.select(
        *by, "key.*", "n_lines", pick["new"][spec.well].alias("new_api"), pick["new"][spec.upload].alias("new_upload"),
        F.coalesce(-pick["less"], F.lit(0)).cast("bigint").alias("n_shared"))
