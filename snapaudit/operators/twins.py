"""Disclosures that report the same job twice, found by the lines that they share.

Two disclosures are twins if the line contents they share are more than half
of those that the two have together. Equal sets of contents are compared once,
whatever number of disclosures has them. The contents of a set are put in order
from rare to common; twins always share one within the first half of both, at
places that leave room for all the others they must share. Only combinations
of size and place that leave this room are joined, so plain water, which
nearly every disclosure lists, does not bring all of them together. The result
is exact; work grows with the pairs of different sets that share rare lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.functions.rows import canonical_row, hash_sum, row_hash
from snapaudit.operators.components import components
from snapaudit.operators.keys import disclosure_keys, number_within
from snapaudit.operators.pairs import keyed
from snapaudit.operators.successors import CONTENT
from snapaudit.session import stage
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def _links(sets: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of different sets that share more than half of their contents; ``sets`` has (key, n), ``lines`` (key, line)."""
    spark = lines.sparkSession
    counted = lines.join(lines.groupBy("line").agg(F.count("*").alias("held_by")), "line").join(sets.select("key", "n"), "key")
    placed = number_within(counted.where("held_by > 1 OR n > 1"), ["key"], [F.col("held_by"), F.col("line")], "place")
    early = stage(spark, placed.where("held_by > 1 AND 2 * place < n").select("line", "n", "place", "key"), "rare-lines")

    spots = early.select("line", "n", "place").distinct()
    other = spots.toDF("line", "other_n", "other_place")
    room = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    fits = spots.join(other, "line").where(3 * room > F.col("n") + F.col("other_n"))
    pairs = early.withColumnRenamed("key", "a").join(fits, ["line", "n", "place"]).join(
        early.toDF("line", "other_n", "other_place", "b"), ["line", "other_n", "other_place"]).where("a < b")
    pairs = pairs.select("a", "b", (F.col("n") + F.col("other_n")).alias("both")).distinct()
    shared = pairs.join(lines.withColumnRenamed("key", "a"), "a").join(lines.withColumnRenamed("key", "b"), ["b", "line"])
    return stage(spark, shared.groupBy("a", "b", "both").agg(F.count("*").alias("shared")).where("3 * shared > both").select("a", "b"), "twins")


def double_disclosures(rows: DataFrame, spec: SnapshotSpec = DISCLOSURE_SPEC, content: Sequence[str] = CONTENT) -> DataFrame:
    """Per disclosure of a snapshot: its distinct line contents, its twins, and the lowest disclosure of its group.

    Contents that are null or blank throughout do not count. Disclosures
    without any content have no twins.
    """
    spark, text = rows.sparkSession, canonical_row(content)
    filled = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in content]) != ""
    lines = keyed(rows, spec).where(filled).select(
        F.struct(*spec.disclosure).alias("key"), F.unhex(F.sha2(text, 256)).alias("line"), row_hash(text).alias("h"), F.xxhash64(text).alias("g"))
    lines = stage(spark, lines.distinct(), "line-contents")
    # Equal sets have equal sums of hashes.
    each = stage(spark, lines.groupBy("key").agg(F.count("*").alias("n"), hash_sum(F.col("h")).alias("h"), hash_sum(F.col("g")).alias("g")), "disclosures")
    sets = stage(spark, each.groupBy("n", "h", "g").agg(F.min("key").alias("key"), F.count("*").alias("size")), "line-sets")

    links = _links(sets, lines.join(sets.select("key"), "key", "left_semi").select("key", "line"))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = ends.join(sets.select(F.col("key").alias("b"), "size"), "b").groupBy(F.col("a").alias("key")).agg(F.sum("size").alias("near"))
    groups = components(links).withColumnRenamed("node", "key")
    sets = sets.join(near, "key", "left").join(groups, "key", "left").select(
        "n", "h", "g", (F.col("size") - 1 + F.coalesce("near", F.lit(0))).alias("n_twins"), F.coalesce("component", "key").alias("group"))
    found = each.join(sets, ["n", "h", "g"]).select("key.*", F.col("n").alias("n_contents"), "n_twins", "group")
    none = F.lit(0).cast("bigint")
    return disclosure_keys(rows, spec).join(found, spec.disclosure, "left").select(
        *spec.disclosure, F.coalesce("n_contents", none).alias("n_contents"), F.coalesce("n_twins", none).alias("n_twins"),
        F.coalesce(F.col("group")[spec.well], spec.well).alias("group_api"),
        F.coalesce(F.col("group")[spec.upload], spec.upload).alias("group_upload"))
