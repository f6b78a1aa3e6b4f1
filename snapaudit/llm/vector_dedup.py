"""Near-duplicate embeddings, by passes over sorted projections.

Equal vectors are first brought to one, so that copies take no places from
others. Each pass signs every vector with the concatenated sides of random
planes on which it lies, orders the vectors by signature, and compares each
with a bounded window of neighbours. The order is cut into stretches for the
tasks; each also gets the last window of the stretch before it, so no
neighbours are missed at a cut. The more vectors there are, the more of them
come between two similar ones, so the number of passes grows with the table.

Pairs that reach the cosine join their vectors; passes are united into
components. A component may be larger than a window, so direct links are then counted inside it: vectors close enough to the
component's first vector are linked for certain, and the rest of a component
that is too wide for that is compared block by block. Copies count as links.

Vectors that are null, zero, or hold null or non-finite components link with
nothing; nor do vectors of different lengths. Copies link with each other.
Repeated ids keep a row each. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.ragged import local_components
from snapaudit.operators.components import components
from snapaudit.operators.keys import number_within
from snapaudit.session import stage

COSINE = 0.9
WINDOW = 128
#: Share of isolated pairs at the least cosine that should meet in some pass, and passes that any table gets.
RECALL = 0.99
LEAST_PASSES = 12
#: Vectors in one block where a wide component is compared in full.
BLOCK = 1024


def passes_for(count: int, cosine: float = COSINE, window: int = WINDOW) -> int:
    """Passes in which a pair at ``cosine`` among ``count`` scattered vectors meets with probability RECALL.

    The two share a window if no plane parts them before the order is divided down to a window's size.
    """
    together = 1 - math.acos(cosine) / math.pi
    missed = 1 - together ** math.log2(max(count / window, 2))
    return max(LEAST_PASSES, math.ceil(math.log(1 - RECALL) / math.log(missed))) if missed else LEAST_PASSES


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.values.to_numpy(zero_copy_only=False)[vectors.offsets[0].as_py():vectors.offsets[-1].as_py()]
    rows = rows.astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centred(cosine: float, mean: np.ndarray) -> float:
    """What ``cosine`` between two unit vectors comes to as seen from the mean of all, for vectors at the usual distance from it.

    It is 0.5 at least: vectors that crowd more than that are mostly linked anyway, by way of others.
    """
    return max(1 - (1 - cosine) / max(1 - float(mean @ mean), 1e-9), min(cosine, 0.5))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of the vectors of each length in a batch."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield pa.record_batch({"size": pa.array([size], pa.int32()), "total": pa.array([_unit(part["v"]).sum(0)]), "n": pa.array([len(part)])})


def _means(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean of the vectors of each length."""
    sums = vectors.mapInArrow(_sums, "size int, total array<double>, n long").select("size", "n", F.posexplode("total"))
    rows = sums.groupBy("size", "pos").agg((F.sum("col") / F.sum("n")).alias("mean")).orderBy("size", "pos").collect()
    means: dict[int, list] = {}
    for row in rows:
        means.setdefault(row["size"], []).append(row["mean"])
    return {size: np.array(mean) for size, mean in means.items()}


def _signed(passes: int, means: dict[int, np.ndarray]):
    """One row per vector and pass, with the pass's signature. The planes go through the mean, or they would not part a crowd."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _unit(part["v"]) - means[int(size)]
                for number in range(passes):
                    planes = np.random.default_rng((number, int(size))).standard_normal((int(size), 63))
                    signature = (unit @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    yield pa.record_batch({"pass": pa.array(np.full(len(part), number), pa.int32()), "size": part["size"],
                                           "signature": pa.array(signature), "node": part["node"]})

    return run


def _linked(cosine: float, window: int):
    """(a, b) for vectors joined by links within ``window`` places of each other in a sorted stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            kinds = np.stack([batch[name].to_numpy() for name in ("pass", "size", "stretch")])
            edges = np.r_[0, np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1, batch.num_rows]
            for first, last in zip(edges, edges[1:]):
                part, kind = batch.slice(first, last - first), tuple(kinds[:, first])
                nodes, unit = part["node"].to_numpy(), _unit(part["v"])
                if before and before[0] == kind:
                    nodes, unit = np.concatenate([before[1], nodes]), np.concatenate([before[2], unit])
                before = kind, nodes[-window:], unit[-window:]
                a, b = [], []
                for k in range(0, len(nodes), window):
                    i, j = np.nonzero(unit[k:k + window] @ unit[k:k + 2 * window].T >= cosine)
                    near = (j > i) & (j - i <= window)
                    a.append(i[near] + k)
                    b.append(j[near] + k)
                label = local_components(len(nodes), np.concatenate(a), np.concatenate(b))
                joined = np.flatnonzero(label != np.arange(len(nodes)))
                yield pa.record_batch({"a": pa.array(nodes[joined]), "b": pa.array(nodes[label[joined]])})

    return run


def _compare(cosine: float):
    """Links of each vector of two blocks of one component with the other block, or within a single block; its own copies aside."""

    def run(table: pa.Table) -> pa.Table:
        nodes, copies, own, other = (table[name].to_numpy() for name in ("node", "copies", "own", "other"))
        unit = _unit(table["v"].combine_chunks())
        left, right = own <= other, own >= other
        links = unit[left] @ unit[right].T >= cosine
        if (own == other).all():
            np.fill_diagonal(links, False)
            counts = links @ copies
        else:
            counts, nodes = np.r_[links @ copies[right], copies[left] @ links], np.r_[nodes[left], nodes[right]]
        return pa.table({"node": nodes, "n": counts})

    return run


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE,
                 passes: int | None = None, window: int = WINDOW) -> DataFrame:
    """Per vector: (id, n_links, component_id, kept). The number of passes follows that of distinct vectors, if not given."""
    spark, v = vectors.sparkSession, F.col("v")
    sound = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).withColumn("node", F.monotonically_increasing_id())
    rows = stage(spark, rows.withColumn("sound", sound), "vectors")
    nodes = rows.where("sound").groupBy("v").agg(F.min("node").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
    # Vectors of length 1, scaled by their largest component first, so that none is too small or too large to square.
    scaled = F.transform("v", lambda x: x / F.array_max(F.transform("v", F.abs)))
    nodes = nodes.withColumn("size", F.size("v")).withColumn("scaled", scaled)
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    nodes = stage(spark, nodes.withColumn("length", length).withColumn("unit", F.transform("scaled", lambda x: x / F.col("length"))).drop("scaled", "length"), "vectors")
    units = nodes.select("node", "size", F.col("unit").alias("v"), "copies", "first_id")

    means = _means(units.select("size", "v"))
    passes = passes or passes_for(nodes.count(), min((centred(cosine, m) for m in means.values()), default=cosine), window)
    signed = units.select("node", "size", "v").mapInArrow(_signed(passes, means), "pass int, size int, signature long, node long")
    placed = number_within(signed, ["pass", "size"], [F.col("signature"), F.col("node")], "place")
    length = 32 * window
    stretch = F.floor(F.col("place") / length)
    stretches = F.when(F.col("place") % length >= length - window, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))
    ordered = placed.select("pass", "size", "place", "node", F.explode(stretches).alias("stretch")).join(units.select("node", "v"), "node")
    ordered = ordered.repartition("pass", "size", "stretch").sortWithinPartitions("pass", "size", "stretch", "place")
    member = stage(spark, components(ordered.mapInArrow(_linked(cosine, window), "a long, b long")), "members")

    # Angle of each member to its component's first vector. Two members are no further apart than both angles together.
    inner = units.join(member, "node")
    heads = units.join(member.where("node = component"), "node").select("component", F.col("v").alias("head"))
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, z: s + z)
    angle = F.acos(F.least(F.lit(1.0), dot("v", "head") / F.sqrt(dot("v", "v")) / F.sqrt(dot("head", "head"))))
    inner = stage(spark, inner.join(heads, "component").select("component", "node", "v", "copies", "first_id", angle.alias("angle")), "members")
    sizes = inner.groupBy("component").agg(
        F.count("*").alias("size"), F.sum("copies").alias("total"), F.max("angle").alias("widest"), F.min("first_id").alias("component_id"))
    sizes = stage(spark, sizes.withColumn("tight", 2 * F.col("widest") < F.acos(F.lit(cosine)) - 1e-6), "components")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    wide = inner.join(sizes.where("NOT tight"), "component").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    wide = wide.select("component", "node", "v", "copies", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    counted = wide.groupBy("component", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(_compare(cosine), "node long, n long")
    counted = counted.groupBy("node").agg(F.sum("n").alias("n"))

    links = F.when(F.col("tight"), F.col("total")).otherwise(F.coalesce("n", F.lit(0)) + F.col("copies")) - 1
    found = nodes.join(member, "node", "left").join(sizes.drop("size"), "component", "left").join(counted, "node", "left").select(
        "v", links.alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "v").join(found, "v", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and verdict for every embedding."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
