"""Wells linked through uploads published under more than one well number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapaudit.operators.components import components


def well_link_components(rows: DataFrame, well: str = "APINumber", upload: str = "UploadKey") -> DataFrame:
    """Wells sharing a component with at least one other well, with the component's least well and size.

    Only uploads with two or more wells link anything. Each of them joins
    its wells to the least one, so links grow with the rows and not with
    the pairs of wells.
    """
    edges = rows.select(F.col(well).alias("a"), F.col(upload).alias("via")).dropna().distinct()
    least = edges.groupBy("via").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most")
    found = components(edges.join(least.select("via", "b"), "via").select("a", "b"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n_wells"))
    return found.join(sizes, "component").select(F.col("node").alias(well), "component", "n_wells")
