"""Hard negatives: vectors of other labels that lie close to an anchor, but clearly less close than its positives.

An anchor's positives are the nearest vectors of its own label by inner
product. For each of them, the negatives are the nearest vectors of other
labels whose product lies in a window, from ``low`` to ``high`` percent of the
positive's. Components are scaled to whole numbers first, so products are
exact and ties are real; they go to the smaller id.

Vectors are dealt into blocks of bounded size, and each block builds a cover
tree. A vector of norm below the block's largest gets one more component that
brings it up to that norm; the distance to an anchor then orders vectors by
inner product. Each node of the tree covers its vectors within a radius, so
the triangle inequality bounds their products from both sides. An anchor goes
down the tree best first, passes over nodes that no window reaches or that
cannot improve on what it has, and settles leaves by exact products.
Anchors come in blocks too, and meet each tree once a round: one round finds
the positives, another the negatives.

Rows with a null label or id, a null vector, or null or non-finite components
take no part. Vectors of other lengths are never compared. Copies count each;
repeated ids are told apart by their rows. An anchor without positives, or a
window without vectors, gives no row. Other columns are ignored.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapaudit.session import stage

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Window of a negative's product, in percent of the positive's.
LOW, HIGH = 30, 90
#: Vectors of a tree, and anchors that meet it at a time.
TREE_ROWS = 8192
ANCHORS = 1024
#: Vectors that a node holds before it is divided, and nodes that it is divided into at most.
LEAF = 128
CHILDREN = 16
#: Vectors that are compared with an anchor in one step.
AT_ONCE = 1024

FOUND = "anchor long, part int, row long, id long, score long"


class CoverTree:
    """Vectors in the order of a tree's leaves; each node covers a stretch of them within a radius of its centre."""

    def __init__(self, vectors: np.ndarray):
        norms = np.sqrt((vectors ** 2).sum(1))
        self.norm = norms.max()
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - norms ** 2, 0))])
        self.order = np.arange(len(points))
        first_of, last_of, begin, end = [0], [len(points)], [], []
        centres, radii = [0], [self._distances(points, points[0]).max()]
        node = 0
        while node < len(first_of):
            first, last = first_of[node], last_of[node]
            begin.append(len(first_of))
            if last - first > LEAF and radii[node] > 0:
                own = self.order[first:last].copy()
                chosen, nearest, member = self._cover(points[own], radii[node] / 2)
                order = np.argsort(member, kind="stable")
                self.order[first:last] = own[order]
                ends = first + np.cumsum(np.bincount(member, minlength=len(chosen)))
                first_of += [first, *ends[:-1].tolist()]
                last_of += ends.tolist()
                centres += own[chosen].tolist()
                radii += [nearest[member == k].max() for k in range(len(chosen))]
            end.append(len(first_of))
            node += 1
        self.centres, self.radii = points[centres], np.array(radii)
        # Stretch of vectors and children of each node; leaves have none.
        self.first, self.last, self.begin, self.end = (np.array(x) for x in (first_of, last_of, begin, end))

    @staticmethod
    def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points - centre) ** 2).sum(1))

    def _cover(self, points: np.ndarray, radius: float) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Centres, each the farthest from those before it, until all points lie within ``radius`` of one or there are enough."""
        chosen, member = [0], np.zeros(len(points), np.int64)
        nearest = self._distances(points, points[0])
        while len(chosen) < CHILDREN and nearest.max() > radius or len(chosen) == 1:
            far = int(nearest.argmax())
            distance = self._distances(points, points[far])
            closer = distance < nearest
            closer[far] = True
            member[closer], nearest[closer] = len(chosen), distance[closer]
            chosen.append(far)
        return chosen, nearest, member

    def bounds(self, query: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product that the query can have with a vector of each node."""
        length = query @ query + self.norm ** 2
        distance = np.sqrt(np.maximum(length - 2 * (self.centres[nodes, :-1] @ query), 0))
        low = (length - (distance + self.radii[nodes]) ** 2) / 2
        high = (length - np.maximum(distance - self.radii[nodes], 0) ** 2) / 2
        slack = 1e-9 * length + 1e-6
        return low - slack, high + slack


class Windows:
    """The best vectors found so far for each of an anchor's windows of products."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.best = [np.empty((3, 0), np.int64) for _ in low]

    def reached(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether nodes with products from ``low`` to ``high`` can hold a vector that a window still lacks."""
        return ((high[:, None] >= self.low) & (low[:, None] <= self.high)).any(1)

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        fits = (scores >= self.low[:, None]) & (scores <= self.high[:, None])
        for k in np.flatnonzero(fits.any(1)):
            at = np.flatnonzero(fits[k])
            if len(at) > self.size:
                # Only the greatest products count, with all that tie with the last of them.
                at = at[scores[at] >= np.partition(scores[at], len(at) - self.size)[len(at) - self.size]]
            found = np.concatenate([self.best[k], np.stack([-scores[at], ids[at], rows[at]])], axis=1)
            self.best[k] = found[:, np.lexsort(found[::-1])[:self.size]]
            if self.best[k].shape[1] == self.size:
                self.low[k] = -self.best[k][0, -1]


def search(tree: CoverTree, query: np.ndarray, windows: Windows, settle) -> None:
    """Take the query down the tree, best nodes first; ``settle`` adds the vectors of leaves, some ``AT_ONCE`` together."""
    nodes = np.zeros(1, np.int64)
    low, high = tree.bounds(query, nodes)
    while len(nodes):
        order = np.argsort(-high, kind="stable")
        count = 1 + int(np.searchsorted(np.cumsum(tree.last[nodes[order]] - tree.first[nodes[order]]), AT_ONCE))
        now, later = nodes[order[:count]], order[count:]
        leaf = tree.begin[now] == tree.end[now]
        if leaf.any():
            settle(np.concatenate([np.arange(a, b) for a, b in zip(tree.first[now[leaf]], tree.last[now[leaf]])]))
        inner = now[~leaf]
        below = np.concatenate([np.arange(a, b) for a, b in zip(tree.begin[inner], tree.end[inner])] or [np.zeros(0, np.int64)])
        below_low, below_high = tree.bounds(query, below)
        nodes, low, high = np.r_[nodes[later], below], np.r_[low[later], below_low], np.r_[high[later], below_high]
        due = windows.reached(low, high)
        nodes, low, high = nodes[due], low[due], high[due]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _meet(same: bool, size: int):
    """Rows that a block of vectors has for a block of anchors: of the anchor's label or of others, ``size`` for each window."""

    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(block) and len(anchors):
            points, queries = _vectors(block["v"]), _vectors(anchors["v"])
            # Whole numbers up to 2^53 are exact as floats, which multiply faster.
            exact = float(np.abs(points.astype(float)).max(initial=0)) * np.abs(queries.astype(float)).max(initial=0) * points.shape[1] < 2 ** 53
            values = points.astype(np.float64 if exact else np.int64)
            ids, rows = block["id"].to_numpy(), block["row"].to_numpy()
            names = pa.chunked_array([*block["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            tree = CoverTree(points.astype(np.float64))
            values, ids, rows, labels = (x[tree.order] for x in (values, ids, rows, names[:len(block)]))
            for k, (row, lows, highs) in enumerate(zip(anchors["row"].to_pylist(), anchors["low"].to_pylist(), anchors["high"].to_pylist())):
                query, label = queries[k].astype(values.dtype), names[len(block) + k]
                windows = Windows(np.array(lows, np.int64), np.array(highs, np.int64), size)

                def settle(at: np.ndarray) -> None:
                    at = at[((labels[at] == label) == same) & (rows[at] != row)]
                    windows.add((values[at] @ query).astype(np.int64), ids[at], rows[at])

                search(tree, queries[k].astype(np.float64), windows, settle)
                found += [(row, part, *hit) for part, best in enumerate(windows.best) for hit in best.T.tolist()]
        columns = list(zip(*found)) or [()] * 5
        anchor, part, score, number, hit = (pa.array(c, pa.int64()) for c in columns)
        return pa.table({"anchor": anchor, "part": part.cast(pa.int32()), "row": hit, "id": number, "score": pc.negate(score)})

    return run


def _nearest(points: DataFrame, anchors: DataFrame, blocks: int, groups: int, same: bool, size: int) -> DataFrame:
    """The first ``size`` rows, by product and then id, for each window of each anchor: FOUND and ``rank``."""
    dealt = points.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["size", "block", "group"]
    found = dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_meet(same, size), FOUND)
    rank = F.expr("row_number() OVER (PARTITION BY anchor, part ORDER BY score DESC, id, row)")
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW,
                        high: int = HIGH, scale: int = SCALE, tree_rows: int = TREE_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds."""
    spark = vectors.sparkSession
    v = F.col(vector_column).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & sound & (F.size(v) > 0)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.transform(v, lambda x: F.floor(x * scale)).alias("v"), F.size(v).alias("size"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    points = stage(spark, points, "points")
    count, asking = points.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, groups = -(-count // tree_rows) or 1, -(-asking // ANCHORS) or 1
    dealt = points.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).drop("anchor")

    # A window without limits finds the positives.
    limits = 2 ** 63 - 1
    anchors = stage(spark, points.where("anchor").drop("anchor"), "anchors")
    asked = anchors.withColumns({"low": F.array(F.lit(-limits)), "high": F.array(F.lit(limits))})
    own = stage(spark, _nearest(dealt, asked, blocks, groups, True, positives), "positives")

    # Products of at least low% and at most high% of the positive's, in whole numbers.
    place = F.struct(F.col("rank"), F.expr(f"CAST(ceil(score * {low}BD / 100) AS LONG)").alias("low"), F.expr(f"CAST(floor(score * {high}BD / 100) AS LONG)").alias("high"))
    windows = own.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(place)).alias("w"))
    asked = anchors.join(windows.select("row", F.col("w.low").alias("low"), F.col("w.high").alias("high")), "row")
    other = _nearest(dealt, asked, blocks, groups, False, negatives)
    positive = own.select("anchor", (F.col("rank") - 1).alias("part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (other.join(positive, ["anchor", "part"]).join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
