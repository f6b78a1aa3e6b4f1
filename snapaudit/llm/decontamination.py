"""Benchmark passages in training texts: find them word by word, and remove them or the texts that hold them.

Texts are compared by their words of letters and digits, with A-Z in lower
case; marks, spaces and line ends do not count. A benchmark item gives one
window for every ten consecutive words of it, or a single window if it is
shorter. Every occurrence of a window in a text marks its words.

The windows go to the tasks as a broadcast set of hashes. Each text is read
once: the hash of every run of words is looked up, and hits are verified
against the window's own words. A benchmark of more than ``PART_BYTES`` is
taken part by part, each with a pass of its own over the texts, so what is
broadcast stays bounded at any size.

Null and empty texts hold no words, and null or empty items give no window.
Items without an id mark words but are not listed. Repeated rows are judged
alike, repeated ids of items count once. Very long texts are read whole; per
word they take some 60 bytes. Columns of the texts pass through, but for any
that is named like a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapaudit.llm.ragged import gather, starts_of, text_slices
from snapaudit.llm.word_runs import WordRuns, byte_kinds, longer, word_runs
from snapaudit.session import stage

WINDOW = 10
#: Text of benchmark items that is broadcast at a time. The set takes about 30 times as much memory.
PART_BYTES = 8 << 20
#: Bytes that are neither digits, letters nor parts of characters beyond ASCII.
GAPS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
KINDS = byte_kinds(GAPS)

RESULT = "n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


class WindowSet:
    """Windows of benchmark items, by hash; each knows its words and the items that hold it."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.names = np.array(sorted({i for i, _ in items if i is not None}), object)
        number = {name: k for k, name in enumerate(self.names)}
        runs = word_runs(pa.array([text for _, text in items], pa.string()), KINDS)
        words = np.bincount(runs.text, minlength=len(items))
        begin = starts_of(words)[:-1]
        length = np.minimum(words, window)
        count = np.where(words > 0, words - length + 1, 0)
        item = np.repeat(np.arange(len(items)), count)
        first = np.arange(len(item)) - np.repeat(starts_of(count)[:-1], count) + begin[item]
        texts = runs.phrases(first, length[item]).dictionary_encode()
        code, one = np.unique(texts.indices.to_numpy(), return_index=True)
        hashes, single = np.zeros(len(code), np.uint64), runs.hashes()
        self.lengths = sorted(set(length[item[one]].tolist()))
        run = single
        for k in range(1, max(self.lengths, default=0) + 1):
            run = single if k == 1 else longer(run, single, k)
            here = length[item[one]] == k
            hashes[here] = run[first[one[here]]]
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        kept = texts.dictionary.take(pa.array(order))
        self.at = np.frombuffer(kept.buffers()[1], np.int64)[:len(kept) + 1]
        self.data = np.frombuffer(kept.buffers()[2] or b"", np.uint8)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        named = np.array([number.get(i, -1) for i, _ in items], np.int64)[item]
        pairs = np.unique(np.stack([place[texts.indices.to_numpy()], named])[:, named >= 0], axis=1)
        self.holders, self.holders_at = pairs[1], starts_of(np.bincount(pairs[0], minlength=len(order)))

    def _same(self, runs: WordRuns, word: np.ndarray, length: int, window: np.ndarray) -> np.ndarray:
        """Whether the words from ``word`` on are those of the window."""
        first, size = runs.first[word], runs.last[word + length - 1] - runs.first[word]
        same = size == self.at[window + 1] - self.at[window]
        first, size, window = first[same], size[same], window[same]
        at = starts_of(size)
        step = np.arange(at[-1], dtype=np.int64)
        equal = runs.data[step + np.repeat(first - at[:-1], size)] == self.data[step + np.repeat(self.at[window] - at[:-1], size)]
        same[same] = np.logical_and.reduceat(equal, at[:-1]) if len(size) else False
        return same

    def occurrences(self, runs: WordRuns) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """(first words, number of words, windows) of all occurrences, by the windows' length."""
        single = runs.hashes()
        run = single
        for k in range(1, min(max(self.lengths, default=0), len(single)) + 1):
            run = single if k == 1 else longer(run, single, k)
            if k not in self.lengths:
                continue
            place = np.minimum(np.searchsorted(self.hashes, run), len(self.hashes) - 1)
            word = np.flatnonzero((self.hashes[place] == run) & (runs.text[:len(run)] == runs.text[k - 1:]))
            place = place[word]
            while len(word):
                same = self._same(runs, word, k, place)
                yield word[same], k, place[same]
                # Other windows may share the hash; they follow in order.
                word, place = word[~same], place[~same] + 1
                more = place < len(self.hashes)
                more[more] = self.hashes[place[more]] == run[word[more]]
                word, place = word[more], place[more]

    def mark(self, texts: pa.Array) -> tuple[np.ndarray, list[list], list[list]]:
        """Per text: number of words, marked spans, and ids of the items found."""
        runs = word_runs(texts, KINDS)
        depth, text, window = np.zeros(len(runs.first) + 1, np.int64), [], []
        for word, length, place in self.occurrences(runs):
            np.add.at(depth, word, 1)
            np.add.at(depth, word + length, -1)
            pairs = np.unique(np.stack([runs.text[word], place]), axis=1)
            text.append(pairs[0])
            window.append(pairs[1])
        spans: list[list] = [[] for _ in range(len(texts))]
        items: list[list] = [[] for _ in range(len(texts))]
        hit = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
        if len(hit):
            cut = np.flatnonzero((np.diff(hit) > 1) | (np.diff(runs.text[hit]) > 0))
            first, last = hit[np.r_[0, cut + 1]], hit[np.r_[cut, len(hit) - 1]]
            before = starts_of(np.bincount(runs.text, minlength=len(texts)))[runs.text[first]]
            for t, *span in zip(runs.text[first].tolist(), (first - before).tolist(), (last - before + 1).tolist(),
                                runs.start[first].tolist(), runs.end[last].tolist()):
                spans[t].append(span)
            text, window = np.concatenate(text), np.concatenate(window)
            held = np.diff(self.holders_at)[window]
            found = np.unique(np.stack([np.repeat(text, held), gather(self.holders, self.holders_at, window)]), axis=1)
            for t, item in zip(found[0].tolist(), self.names[found[1]]):
                items[t].append(item)
        return np.bincount(runs.text, minlength=len(texts)), spans, items


def _united(a: list, b: list) -> list:
    """Spans of two passes over one text, merged where they touch or overlap."""
    out: list[list] = []
    for span in sorted([*a, *b]):
        if out and span[0] <= out[-1][1]:
            if span[1] > out[-1][1]:
                out[-1][1], out[-1][3] = span[1], span[3]
        else:
            out.append(list(span))
    return out


def _parts(items: DataFrame, size: int) -> Iterator[list]:
    """Items in lists of at most ``size`` bytes of text, or one item."""
    part, left = [], size
    for name, text in items.toLocalIterator():
        used = len((text or "").encode())
        if part and used > left:
            yield part
            part, left = [], size
        part.append((name, text))
        left -= used
    yield part


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with n_words, spans (words and bytes, up to ``last`` and ``end``) and items (ids in order) of benchmark passages."""
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c == text_column or c not in ("n_words", "spans", "items")]
    schema = StructType([*docs.select(kept).schema.fields, *StructType.fromDDL(RESULT).fields])
    at = kept.index(text_column)

    def passes(windows, again: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in text_slices(whole, at, 4 << 20)):
                n_words, spans, items = windows.value.mark(batch.column(at))
                if again:
                    old = [[list(s.values()) for s in row] for row in batch.column(len(kept) + 1).to_pylist()]
                    spans = [_united(a, b) for a, b in zip(old, spans)]
                    items = [sorted({*a, *b}) for a, b in zip(batch.column(len(kept) + 2).to_pylist(), items)]
                flat = np.array([s for row in spans for s in row], np.int64).reshape(-1, 4)
                struct = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(4)], ["first", "last", "start", "end"])
                offsets = pa.array(starts_of(np.array([len(row) for row in spans])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(kept)], pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, struct),
                     pa.array(items, pa.list_(pa.string()))], names=schema.fieldNames())

        return run

    marked = docs.select(kept)
    chosen = benchmark.select(F.col(item_id).cast("string"), item_text)
    for number, part in enumerate(_parts(chosen, part_bytes)):
        if number:
            marked = stage(spark, marked, "benchmark-marks")
        marked = marked.mapInArrow(passes(spark.sparkContext.broadcast(WindowSet(part, window)), number > 0), schema)
    return marked


def _without(text: Column, spans: Column) -> Column:
    """The text less the bytes from the first to the last word of each span."""
    raw = text.cast("binary")
    begin = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    end = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    between = F.zip_with(begin, end, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(between, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, whole_texts: bool = False, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages, or without the texts that hold any if ``whole_texts``."""
    marked = mark_benchmark(docs, benchmark, text_column, **options)
    if whole_texts:
        return marked.where(F.size("spans") == 0).select([c for c in marked.columns if c in docs.columns])
    text = _without(F.col(text_column), F.col("spans"))
    return marked.withColumn(text_column, text).select([c for c in marked.columns if c in docs.columns])


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
