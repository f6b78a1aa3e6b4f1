"""Near-duplicate documents by probability MinHash.

A document is the set of its five-word shingles, each weighted by how often
it occurs (in logarithmic steps). For every shingle, points arrive by a
Poisson process whose rate is the weight; each point falls into one of the
registers, which keep the shingle of their earliest point. Two documents
agree in a register with a probability that is their probability Jaccard
similarity. A process ends as soon as it can no longer be the earliest
anywhere, so long documents cost little more than one point a shingle.

Registers are grouped into bands. Texts that agree in a band are candidates;
each is verified by the exact Jaccard similarity of the shingle sets. First
every candidate is compared with the first text of its band. Texts of one band
that are still apart are then compared where they share one of their rarest
shingles, as all similar texts do. Verified pairs are united into groups, whose
smallest id stands for them.

Copies are found by digest first and handled as one text. Texts of fewer than
five words are one shingle; null, empty and blank texts are copies of one
another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.hashing import BASE, SubstringHashes, mix
from snapaudit.llm.ragged import starts_of, text_slices
from snapaudit.operators.components import components
from snapaudit.session import stage

SIMILARITY = 0.8
WORDS = 5
BANDS = 26
BAND_ROWS = 5
#: 64-bit words in the parity of a text's shingles.
PARITY = 8


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(where each text's shingles start, distinct shingles, their counts, a digest of each text's words)."""
    texts = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    bounds = starts_of(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    blank = (data == 0x20) | ((data >= 9) & (data <= 13))
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    word = SubstringHashes(data)(first, last)
    at = np.searchsorted(first, bounds)  # words before each text
    counts = np.diff(at)
    # A shingle starts at each word that has enough words after it; a short text is one shingle.
    size = np.minimum(counts, words)
    starts = np.where(counts > 0, counts - size + 1, 0)
    doc = np.repeat(np.arange(len(texts)), starts)
    begin = np.arange(len(doc)) + np.repeat(at[:-1] - starts_of(starts)[:-1], starts)
    code = np.zeros(len(doc), np.uint64)
    for i in range(words):
        use = i < size[doc]
        code[use] = mix(code[use] + word[begin[use] + i])
    digest = np.zeros(len(texts), np.uint64)
    order = mix(word + np.arange(len(word), dtype=np.uint64) - np.repeat(at[:-1], counts).astype(np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(order)])
    digest = total[at[1:]] - total[at[:-1]]
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    new = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])][:len(code)])
    return np.searchsorted(doc[new], np.arange(len(texts) + 1)), code[new], np.diff(np.r_[new, len(code)]), digest


def sketch(starts: np.ndarray, codes: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The shingle that each register of each text keeps; 0 for texts without shingles."""
    n = len(starts) - 1
    earliest, kept = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    doc = np.repeat(np.arange(n), np.diff(starts))
    time, step = np.zeros(len(codes)), 0
    while len(codes):
        step += 1
        draw = mix(codes + np.uint64(step * BASE % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights
        slot = doc * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        kept[slot[won]] = codes[won]
        going = time < earliest.reshape(n, registers).max(1)[doc]
        codes, weights, doc, time = codes[going], weights[going], doc[going], time[going]
    return kept.reshape(n, registers)


def _sketched(bands: int, rows: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                starts, codes, counts, digest = shingles(part.column(1), words)
                kept = sketch(starts, codes, 1 + np.log2(counts), bands * rows)
                keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(kept), 1))
                for i in range(rows):
                    keys = mix(keys + kept[:, i::rows])
                yield pa.record_batch({
                    "id": part.column(0), "digest": pa.array(digest.view(np.int64)), "n": pa.array(np.diff(starts)),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64())),
                })

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                starts, codes, _, _ = shingles(part.column(1), words)
                # Every shingle turns one bit over, so sets differ in at least as many shingles as their parities do in bits.
                parity, text = np.zeros(PARITY * part.num_rows, np.uint64), np.repeat(np.arange(part.num_rows), np.diff(starts))
                np.bitwise_xor.at(parity, PARITY * text + (codes >> np.uint64(6)).astype(np.int64) % PARITY, np.uint64(1) << (codes & np.uint64(63)))
                yield pa.record_batch({
                    "node": part.column(0), "codes": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(codes.view(np.int64))),
                    "parity": pa.FixedSizeListArray.from_arrays(pa.array(parity.view(np.int64)), PARITY).cast(pa.list_(pa.int64())),
                })

    return run


def _rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles by which similar texts must meet: (code, node, n, parity, component, left: shingles from this one on).

    With all shingles in one order, two sets of that similarity share one of the
    first ``n - similarity * n + 1`` of each. Rare shingles come first, so texts
    that only have a common passage do not meet. Shingles of a single text
    take up places, but need no row.
    """
    single = sets.select("node", "component", F.size("codes").alias("n"), "parity", F.explode("codes").alias("code"))
    counts = single.groupBy("code").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = single.join(counts, "code").groupBy("node", "component", "n", "parity").agg(F.array_sort(F.collect_list(F.struct("texts", "code"))).alias("shared"))
    # The small part keeps a product such as 0.8 * 35 from being rounded up past a whole number.
    first = shared.select("node", "n", "parity", "component", F.size("shared").alias("size"), F.posexplode("shared").alias("place", "shingle"))
    return first.select("shingle.code", "node", "n", "parity", "component", (F.col("size") - F.col("place")).alias("left")).where(
        F.col("left") >= similarity * F.col("n") - 1e-6)


def marked(docs: DataFrame, keys: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with ``__maybe``: true where the columns ``names`` may be among those of ``keys``, as it is for few others.

    Tasks get a bit map of two bytes for each key. A join of the marked rows then
    gives the exact answer, and the texts of all others need not be moved for it.
    """
    bits, part = 16 * (keys.count() + 1), 1 << 15
    place = F.pmod(F.xxhash64(*names), F.lit(bits))
    maps = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / part).alias("__part")).agg(
        F.bitmap_construct_agg(F.col("place") % part).alias("__map"))
    byte = F.conv(F.hex(F.substring("__map", F.floor(place % part / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("__part", F.floor(place / part)).join(F.broadcast(maps), "__part", "left")
    return found.withColumn("__maybe", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("__part", "__map")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY,
                    words: int = WORDS, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Per document: (id, class_id: smallest id of its group, kept: whether it stands for the group)."""
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = stage(spark, plain.mapInArrow(_sketched(bands, rows, words), f"id {kind}, digest long, n long, bands array<long>"), "sketches")
    # Texts with the same words: number of shingles and digest together name them.
    texts = sketches.groupBy("digest", "n").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
    texts = stage(spark, texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    keys = texts.where("n > 0").select("node", "n", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size"), F.min(F.struct("node", "n")).alias("first")).where("size > 1")
    buckets = stage(spark, keys.join(shared, "band").select("band", "node", "n", "first"), "buckets")
    close = lambda a, b: F.least(a, b) >= similarity * F.greatest(a, b)
    stars = buckets.where((F.col("node") != F.col("first.node")) & close(F.col("n"), F.col("first.n")))
    stars = stars.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()

    members = stage(spark, buckets.select("node").distinct().join(texts.select("node", "id"), "node"), "members")
    sets = marked(plain, members, ["id"]).where("__maybe").join(members, "id").select("node", "text").mapInArrow(_sets(words), "node long, codes array<long>, parity array<long>")
    sets = stage(spark, sets.dropDuplicates(["node"]), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("codes").alias("x")), "a")
        both = both.join(sets.select(F.col("node").alias("b"), F.col("codes").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")

    links = stage(spark, verified(stars), "links")
    groups = components(links)
    # Texts of one band that are still apart, besides its first one, which all were compared with.
    placed = buckets.where(F.col("node") != F.col("first.node")).join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stage(spark, placed.join(mixed.select("band"), "band").select("node", "component").distinct(), "apart")
    rare = stage(spark, _rarest(sets.join(apart, "node"), similarity), "rare")
    other = rare.select("code", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "parity", "component", "left")))
    # The first shingle that two texts share leaves room for all others that they must share.
    both = (F.col("n") + F.col("other_n")) / (1 + similarity)
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY))
    pairs = rare.join(other, "code").where((F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component"))
                                           & (F.least("left", "other_left") >= similarity * both - 1e-6) & (differ <= (1 - similarity) * both + 1e-6))
    pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    groups = components(links.unionByName(verified(pairs)))

    classes = texts.select("digest", "n", "node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = classes.join(classes.groupBy("component").agg(F.min("id").alias("class_id")), "component").select("digest", "n", "class_id")
    return sketches.select("id", "digest", "n").join(classes, ["digest", "n"]).select(
        F.col("id").alias(id_column), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    Rows that share an id are told apart by their texts; those that repeat
    both are reduced to one. Rows without an id stay.
    """
    docs, key = docs.withColumn("__hash", F.xxhash64(text_column)), [id_column, "__hash"]
    named = docs.where(F.col(id_column).isNotNull()).select(F.struct(*key).alias("key"), text_column)
    groups = near_duplicates(named, "key", text_column).groupBy("key").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    groups = stage(docs.sparkSession, groups.where(~F.col("kept") | (F.col("n") > 1)).select("key.*", "kept"), "groups")
    docs = marked(docs, groups, key)
    found = docs.where("__maybe")
    # Stored on their own, as there are few of them if any, which Spark then knows.
    twice = stage(docs.sparkSession, groups.where("kept").select(key), "repeated")
    repeated = found.join(twice, key, "left_semi").dropDuplicates(key)
    rest = docs.where("NOT __maybe").unionByName(found.join(groups.select(key), key, "left_anti"))
    return rest.unionByName(repeated).drop("__hash", "__maybe")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
