"""Connected components of large graphs, without gathering a node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.session import stage


def components(links: DataFrame) -> DataFrame:
    """Links (a, b) between nodes to (node, component): the smallest node that each one reaches.

    Nodes without a link to another one are left out. Every round moves each
    node's larger neighbours to its smallest one, then does the same among the
    smaller ones, until only stars are left; chains shorten by a constant
    factor a round. Smallest neighbours are aggregates that are joined back, so
    a node with very many links is spread over tasks.
    """
    spark = links.sparkSession
    edges = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stage(spark, small.select("e.*").where("a != b").distinct(), "links")
