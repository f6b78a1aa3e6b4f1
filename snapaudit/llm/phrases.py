"""Collocations: phrases of two to four words that stay together more often than their parts alone suggest.

Phrases are counted per language by Toivonen's method. A sample of the texts
proposes phrases that may be frequent. A full pass then counts these and
their negative border exactly: every single word, and every longer phrase
whose two phrases of one word less were proposed. If a phrase of the border
proves frequent, longer ones built on it may have been left out. Further
passes count just those, until no pass finds a frequent phrase that had not
been proposed. The sample therefore decides how many passes it takes, never
the result.

These passes count phrases by 64-bit hashes. Phrases that share one can only
look more frequent than they are, so no frequent one is missed; a last pass
counts those found by their words. What is proposed or found goes to the tasks
as a table of bits of fixed size, so what is broadcast does not grow with the
texts. Two phrases may share a bit; then one more is counted than needed.

Texts are split into pieces at ``.,;:!?`` and line ends, and pieces at spaces
and tabs; A-Z count as lower case. Null and empty texts hold no words, a null
language is ``und``, repeated rows count each time. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.hashing import mix
from snapaudit.llm.ragged import text_slices
from snapaudit.llm.word_runs import byte_kinds, longer, word_runs
from snapaudit.session import stage

LEAST = 30
LONGEST = 4
TOP = 2000
#: A phrase is dropped if a longer one around it is at least this frequent, in percent of its own count.
COVERED = 80
SCALE = 2_000_000
#: Share of the texts that proposes phrases, and how often they have to occur there.
SAMPLE = 0.2
SAMPLE_LEAST = 2
#: Bits in the table of proposed phrases, as a power of two: 8 MB.
TABLE_BITS = 26
#: Bytes of text that are counted at a time, before counts are added up by Spark.
SLICE = 2 << 20
OUT_ROWS = 50_000

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")


class Phrases:
    """All runs of words in some texts, by hashes that tell the language and, in their last two bits, the number of words less one."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        langs = langs.fill_null("und").dictionary_encode()
        self.langs, self.runs = langs.dictionary, word_runs(texts, KINDS)
        self.lang = langs.indices.to_numpy()[self.runs.text]
        seeds = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in self.langs.to_pylist()]
        self.seed = np.array(seeds, np.uint64)[self.lang]

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the hash of the run that starts at each word, and whether it lies within one piece."""
        run = words = self.runs.hashes()
        for k in range(1, min(longest, len(words)) + 1):
            if k > 1:
                run = longer(run, words, k)
            yield k, mix(run ^ self.seed[:len(run)]) & ~np.uint64(3) | np.uint64(k - 1), self.runs.piece[:len(run)] == self.runs.piece[k - 1:]


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table may hold the phrases with these hashes."""
    at = keys >> np.uint64(2) & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _table(keys: DataFrame, table: np.ndarray | None = None) -> np.ndarray:
    """A table of bits with those of ``keys`` set. Its words come to the driver, a million at most."""
    at = F.shiftright("key", 2).bitwiseAND((1 << TABLE_BITS) - 1)
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(shiftright(key, 2) & 63 AS INT))"))
    words = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(bits.alias("bits")).toArrow()
    out = np.zeros(1 << (TABLE_BITS - 6), np.int64) if table is None else table.view(np.int64).copy()
    out[words["at"].to_numpy()] |= words["bits"].to_numpy()
    return out.view(np.uint8)


def _frequent_keys(texts: DataFrame, least: int, longest: int = LONGEST, proposed=None, counted=None) -> DataFrame:
    """Hashes of the phrases that occur ``least`` times; stored.

    Only phrases whose parts are ``proposed`` are counted (all without it),
    but for those that a pass with the proposals ``counted`` had counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1, SLICE)):
            parts = before = None
            for k, keys, due in Phrases(batch.column(0), batch.column(1)).hashes(longest):
                if k > 1 and proposed:
                    due &= parts[:-1] & parts[1:]
                if counted:
                    due &= ~(before[:-1] & before[1:]) if k > 1 else False
                    before = _holds(counted.value, keys)
                if proposed:
                    parts = _holds(proposed.value, keys)
                distinct, n = np.unique(keys[due], return_counts=True)
                for first in range(0, len(n), OUT_ROWS):
                    yield pa.record_batch({"key": distinct[first:first + OUT_ROWS].view(np.int64), "n": n[first:first + OUT_ROWS]})

    counts = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stage(texts.sparkSession, counts.where(F.col("n") >= least).select("key"), "phrase-hashes")


def _not_proposed(keys: DataFrame, proposed) -> DataFrame:
    """Phrases that longer ones may be built on, but that had not been proposed; stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_holds(proposed.value, batch["key"].to_numpy().view(np.uint64))))

    return stage(keys.sparkSession, keys.where(F.col("key").bitwiseAND(3) < LONGEST - 1).mapInArrow(run, "key long"), "phrase-hashes")


def _count(texts: DataFrame, wanted) -> DataFrame:
    """(lang, words, phrase, n) for the phrases in the table ``wanted``, told apart by their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1, SLICE)):
            found = Phrases(batch.column(0), batch.column(1))
            # The phrase of no words stands for all words of a language.
            total = np.bincount(found.lang, minlength=len(found.langs))
            yield pa.record_batch({"lang": found.langs, "words": np.zeros(len(total), np.int32), "phrase": [""] * len(total), "n": total})
            for k, keys, due in found.hashes(LONGEST):
                at = np.flatnonzero(due & _holds(wanted.value, keys))
                _, one, n = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[one]
                yield pa.record_batch({"lang": found.langs.take(pa.array(found.lang[at])), "words": np.full(len(n), k, np.int32),
                                       "phrase": found.runs.phrases(at, k).cast(pa.string()), "n": n})

    return texts.mapInArrow(run, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, text_column: str = "text", lang_column: str = "lang",
                     sample: float = SAMPLE) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of up to four words that occur ``least`` times; the empty phrase has the number of words."""
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col(lang_column).cast("string"), text_column)
    table = _table(_frequent_keys(texts.sample(sample, seed=1), min(SAMPLE_LEAST, least), LONGEST - 1))
    proposed, counted, wanted = share(table), None, None
    while True:
        frequent = _frequent_keys(texts, least, LONGEST, proposed, counted)
        wanted = _table(frequent, wanted)
        failed = _not_proposed(frequent, proposed)
        if failed.isEmpty():
            break
        table = _table(failed, table)
        proposed, counted = share(table), proposed
    counts = _count(texts, share(wanted))
    return stage(docs.sparkSession, counts.where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")


def collocations(phrases: DataFrame, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together; ``phrases`` as counted above.

    A phrase is cut in two wherever that is possible, and its score is twice
    its count by those of both parts, in millionths, at the weakest cut.
    """
    spark = phrases.sparkSession
    words = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    many = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = many.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), join(F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("left"), join(F.col("k") + 1, F.col("words") - F.col("k")).alias("part")))).alias("side"))
    parts = sides.select("lang", "phrase", "a", "k", "side.*").join(known, ["lang", "part"])
    both = parts.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    score = F.expr(f"CAST({SCALE} AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV CAST(l + r AS DECIMAL(20,0))")
    scored = both.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = many.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))
    alone = stage(spark, alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "collocations")

    # The best of each share of a language first, so that no task sorts a whole language.
    order = "ORDER BY score DESC, a DESC, phrase"
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    best = alone.withColumn("share", share).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, share {order})")).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})")).where(F.col("rank") <= top)
    total = phrases.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(total) if total.limit(10_001).count() <= 10_000 else total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The closest phrases of each language in the documents."""
    return collocations(frequent_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")))
