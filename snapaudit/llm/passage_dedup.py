"""Removal of repeated passages, found in merged Burrows-Wheeler transforms.

Every byte covered by a passage of ``LENGTH`` bytes that also starts anywhere
else is removed. Passages are compared across all texts without sorting all
suffixes in one place:

1. The hashed 32-byte strings inside each passage name an anchor, the lowest
   of them. Equal passages have equal anchors, so only anchors that occur
   twice can lead to a repeat. Neighbouring passages with one anchor form a
   run, kept as one string; equal strings are kept once, with their number.
2. The strings of an anchor are split into shards. Each shard gets the
   Burrows-Wheeler transform of its strings. The transforms are merged by
   refining their interleave: every round orders the suffixes by one more
   symbol, using the transforms alone, and notes where neighbours part. What
   never parts is an interval of equal passages.
3. Repeated passages are laid back on every text that holds the string.

An anchor with very many different strings is not brought to one task: digests
are counted instead, which spreads over tasks. Neighbouring passages form blocks
that are aligned to the anchor. All passages of a block that occurs twice are
repeated; only those of other blocks are looked up one by one.

Texts are UTF-8 bytes; null is empty, and texts shorter than a passage stay
whole. Matches never cross texts. Rows that are equal in id and text are
repeats of each other and get equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.hashing import SubstringHashes
from snapaudit.llm.ragged import starts_of, text_slices
from snapaudit.session import stage

LENGTH = 200
GRAM = 32
#: Bytes in one symbol of a transform; divides LENGTH.
SYMBOL = 40
SHARD_STRINGS = 256
#: An anchor with more different strings than this is settled by counting digests.
MANY_STRINGS = 1000
#: Passages in a block of such an anchor.
BLOCK = 16
#: Bytes of strings that are merged in one call, about.
GROUP_BYTES = 1 << 18


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), starts_of(np.fromiter(map(len, texts), np.int64, len(texts)))


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: (text, first passage, bytes of the run, anchor hash, digest of its bytes)."""
    data, bounds = _joined(texts)
    width = LENGTH - GRAM + 1
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes, at = SubstringHashes(data), np.arange(len(data) - GRAM + 1)
    grams = hashes(at, at + GRAM)
    # Lowest hash of each window of grams, and of equal ones the first: hash and place share one number.
    bits = np.uint64(len(data).bit_length())
    lowest, span = ((grams >> bits) << bits) | at.astype(np.uint64), 1
    while 2 * span <= width:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    count = len(at) - width + 1
    anchor = (np.minimum(lowest[:count], lowest[width - span:][:count]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    start = np.arange(count)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:count]
    inside = start + LENGTH <= bounds[text + 1]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(start)] - 1
    begin, end = start[first], start[last] + LENGTH
    return text[first], begin - bounds[text[first]], end - begin, grams[anchor[first]].view(np.int64), hashes(begin, end).view(np.int64)


class Shard:
    """The Burrows-Wheeler transform of some strings over symbols of SYMBOL bytes.

    Each string is read from every start in steps of one symbol, up to an end
    mark of its own. ``transform`` holds the symbol before each suffix, in the
    order of the suffixes; 0 is the end mark. ``place`` is where a suffix
    starts, and -1 for end marks, which come first.
    """

    def __init__(self, codes: np.ndarray, following: np.ndarray, previous: np.ndarray, first: int, last: int):
        places = np.arange(first, last)
        keys, now = [], places
        while (now >= 0).any():
            keys.append(np.where(now >= 0, codes[now], 0))
            now = np.where(now >= 0, following[now], -1)
        # Suffixes that are equal to the end keep the order of their end marks, which is that of their starts.
        order = places[np.lexsort(keys[::-1])]
        ends = places[following[places] < 0]
        before = previous[order]
        self.place = np.r_[np.full(len(ends), -1), order]
        self.transform = np.r_[codes[ends], np.where(before >= 0, codes[before], 0)]
        self.ends = len(ends)


def merge(shards: list[Shard], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards: (places in merged order, interval of each, equal over ``rounds`` symbols)."""
    transforms = np.concatenate([s.transform for s in shards])
    owner = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.transform) for s in shards])
    marks = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.ends for s in shards])
    interval = np.zeros(len(owner), np.int64)
    for _ in range(rounds):
        # The next row of each shard, in the order of the interleave so far.
        symbols = np.empty_like(transforms)
        symbols[np.argsort(owner, kind="stable")] = transforms
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0):]
        symbols, before = symbols[order], interval[order]
        parted = np.r_[True, (symbols[1:] != symbols[:-1]) | (before[1:] != before[:-1])][:len(order)]
        interval = np.r_[np.arange(len(marks)), len(marks) + np.cumsum(parted)]
        owner = np.r_[marks, owner[order]]
    places = np.empty(len(owner), np.int64)
    places[np.argsort(owner, kind="stable")] = np.concatenate([s.place for s in shards])
    return places, interval


def repeated_starts(strings: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each string, which of its passages occur twice or more, counting ``copies`` of each string."""
    data, bounds = _joined(strings)
    string = np.repeat(np.arange(len(strings)), np.diff(bounds))
    at = np.arange(len(data))
    whole = at + SYMBOL <= bounds[string + 1]
    place = np.where(whole, np.cumsum(whole) - 1, -1)
    at, string = at[whole], string[whole]
    codes = np.unique(SubstringHashes(data)(at, at + SYMBOL), return_inverse=True)[1] + 1
    codes = codes.astype(np.uint16 if codes.max() < 1 << 16 else np.int64)
    step = np.minimum(at + SYMBOL, len(data) - 1)
    following = np.where(at + 2 * SYMBOL <= bounds[string + 1], place[step], -1)
    previous = np.where(at - SYMBOL >= bounds[string], place[np.maximum(at - SYMBOL, 0)], -1)
    edges = np.searchsorted(string, np.arange(0, len(strings) + SHARD_STRINGS, SHARD_STRINGS))
    shards = [Shard(codes, following, previous, a, b) for a, b in zip(edges, edges[1:]) if b > a]
    places, interval = merge(shards, LENGTH // SYMBOL)
    full = places >= 0
    full[full] = at[places[full]] + LENGTH <= bounds[string[places[full]] + 1]
    places, interval = places[full], interval[full]
    found = np.bincount(interval, weights=copies[string[places]])[interval] > 1
    flags = np.zeros(len(data), bool)
    flags[at[places]] = found
    return [flags[a:max(a, b - LENGTH + 1)] for a, b in zip(bounds, bounds[1:])]


def spans_of(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last places of the runs of true flags."""
    edge = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.flatnonzero(edge > 0).tolist(), (np.flatnonzero(edge < 0) - 1).tolist()


def _encoded(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            text, start, size, anchor, digest = runs(_encoded(part.column(1)))
            yield pa.record_batch({"doc": part.column(0).take(pa.array(text)), "start": pa.array(start, pa.int32()), "size": pa.array(size, pa.int32()),
                                   "anchor": pa.array(anchor), "digest": pa.array(digest)})


def _blocks(hashes: SubstringHashes, begin: int, end: int, anchor: int) -> list[dict]:
    """Blocks of the passages between two places: where they start from ``begin``, and digests of them and of their passages."""
    last = end - LENGTH
    inside = np.arange(last, begin + LENGTH - GRAM + 1)  # the anchor lies in every passage
    middle = inside[np.argmax(hashes(inside, inside + GRAM).view(np.int64) == anchor)]
    first = np.unique(np.r_[begin, np.arange(begin + (middle - begin) % BLOCK, last + 1, BLOCK)])
    after = np.r_[first[1:], last + 1]
    at = np.arange(begin, last + 1)
    passages = np.split(hashes(at, at + LENGTH).view(np.int64), first[1:] - begin)
    return [{"place": f, "block": b, "passages": p} for f, b, p in zip((first - begin).tolist(), hashes(first, after - 1 + LENGTH).view(np.int64).tolist(), passages)]


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run of a text; for anchors with many strings, digests of its blocks and their passages instead."""
    for batch in batches:
        for part in text_slices(batch, 0):
            out = []
            for text, wanted in zip(_encoded(part.column(0)), part.column(1).to_pylist()):
                hashes = SubstringHashes(np.frombuffer(text, np.uint8)) if any(w["many"] for w in wanted) else None
                for w in wanted:
                    a, b = w["start"], w["start"] + w["size"]
                    if w["many"]:
                        out.append((w["anchor"], w["digest"], w["copies"], None, _blocks(hashes, a, b, w["anchor"])))
                    else:
                        out.append((w["anchor"], w["digest"], w["copies"], text[a:b], None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct({"place": pa.int32(), "block": pa.int64(), "passages": pa.list_(pa.int64())}))]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)], ["anchor", "digest", "copies", "string", "blocks"])


def _merge_bucket(table: pa.Table) -> pa.Table:
    """Repeated passages of the strings of one bucket of anchors: runs of them, counted from the start of the string."""
    flags = repeated_starts(table["string"].to_pylist(), table["copies"].to_numpy())
    spans = [spans_of(f) for f in flags]
    some = [i for i, s in enumerate(spans) if s[0]]
    return pa.table({
        "anchor": table["anchor"].take(pa.array(some, pa.int64())), "digest": table["digest"].take(pa.array(some, pa.int64())),
        "firsts": pa.array([spans[i][0] for i in some], pa.list_(pa.int32())), "lasts": pa.array([spans[i][1] for i in some], pa.list_(pa.int32())),
    })


def _count_blocks(blocks: DataFrame) -> DataFrame:
    """Repeated passages of strings that are given as blocks, like those of ``_merge_bucket``."""
    known = stage(blocks.sparkSession, blocks.groupBy("block").agg(F.sum("copies").alias("n"), F.any_value("passages").alias("passages")), "blocks")
    again = known.select("n", F.explode("passages").alias("passage")).groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1").select("passage")
    parts = known.where("n = 1").select("block", F.posexplode("passages").alias("at", "passage")).join(again, "passage")
    parts = parts.groupBy("block").agg(F.collect_list("at").alias("firsts")).withColumn("lasts", F.col("firsts"))
    whole = known.where("n > 1").select("block", F.array(F.lit(0)).alias("firsts"), F.array(F.size("passages") - 1).alias("lasts"))
    found = blocks.select("anchor", "digest", "place", "block").join(parts.unionByName(whole), "block")
    moved = lambda name: F.flatten(F.collect_list(F.transform(name, lambda at: at + F.col("place")))).alias(name)
    return found.groupBy("anchor", "digest").agg(moved("firsts"), moved("lasts"))


def _covered(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes of the joined texts lie in a repeated passage."""
    start, firsts, lasts = spans.flatten().flatten()
    text = np.repeat(bounds[:-1], pc.fill_null(pc.list_value_length(spans), 0))
    edge = np.zeros(bounds[-1] + 1, np.int32)
    for places, change, beyond in ((firsts, 1, 0), (lasts, -1, LENGTH)):
        at = np.repeat(text + start.to_numpy() + beyond, pc.list_value_length(places)) + places.flatten().to_numpy()
        np.add.at(edge, at, np.int32(change))
    return np.cumsum(edge[:-1], dtype=np.int32) > 0


def _remove(as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                data, bounds = _joined(_encoded(part.column(1)))
                gone = _covered(part.column(2), bounds)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = bounds[:-1][bounds[:-1] < len(data)]
                begins[edges] = gone[edges]  # a run ends with its text
                removed, counts = (np.r_[0, np.cumsum(x)][bounds] for x in (gone, begins))
                left, cut = data[~gone].tobytes(), (bounds - removed).tolist()
                kept = [left[a:b] for a, b in zip(cut, cut[1:])]
                yield pa.record_batch({
                    "rest": part.column(0), "kept": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary()),
                    "n_removed": pa.array(np.diff(removed), pa.int64()), "n_spans": pa.array(np.diff(counts), pa.int64())})

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", as_text: bool = False) -> DataFrame:
    """All columns but the text, and (kept: remaining bytes, n_removed, n_spans).

    With ``as_text``, what remains is a string, without characters that a cut has split.
    """
    spark = docs.sparkSession
    rest = F.struct(*(c for c in docs.columns if c != text_column)).alias("rest")
    texts = docs.select(F.xxhash64(id_column, text_column).alias("doc"), rest, F.col(text_column).alias("text"))
    found = stage(spark, texts.where(F.octet_length("text") >= LENGTH).select("doc", "text").mapInArrow(
        _find_runs, "doc long, start int, size int, anchor long, digest long"), "runs")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = stage(spark, found.join(anchors, "anchor"), "runs")

    strings = found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "size")).alias("at"))
    number = strings.groupBy("anchor").agg(F.count("*").alias("n"))
    strings = stage(spark, strings.join(number, "anchor").withColumn("many", F.col("n") > MANY_STRINGS), "strings")
    wanted = strings.where("n > 1").groupBy("at.doc").agg(F.collect_list(F.struct("anchor", "digest", "copies", "at.start", "at.size", "many")).alias("wanted"))
    # Rows that are equal in id and text would each yield the same strings.
    cut = texts.select("doc", "text").join(wanted, "doc").dropDuplicates(["doc"]).select("text", "wanted").mapInArrow(
        _cut_strings, "anchor long, digest long, copies long, string binary, blocks array<struct<place:int,block:long,passages:array<long>>>")
    cut = stage(spark, cut, "strings")

    result = "anchor long, digest long, firsts array<int>, lasts array<int>"
    groups = 1 + (strings.where("n > 1").agg(F.sum("at.size")).first()[0] or 0) // GROUP_BYTES
    merged = cut.where("string IS NOT NULL").groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(_merge_bucket, result)
    counted = _count_blocks(cut.where("string IS NULL").select("anchor", "digest", "copies", F.inline("blocks")))
    # All that an anchor's only string holds is repeated wherever the string is.
    alone = strings.where("n = 1").select("anchor", "digest", F.array(F.lit(0)).alias("firsts"), F.array((F.col("at.size") - LENGTH)).alias("lasts"))
    repeats = merged.unionByName(counted).unionByName(alone)

    spans = found.join(repeats, ["anchor", "digest"]).groupBy("doc").agg(F.collect_set(F.struct("start", "firsts", "lasts")).alias("spans"))
    kind = texts.schema["rest"].dataType.simpleString()
    kept = texts.join(spans, "doc", "left").select("rest", "text", "spans").mapInArrow(
        _remove(as_text), f"rest {kind}, kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    return kept.select("rest.*", "kept", "n_removed", "n_spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
