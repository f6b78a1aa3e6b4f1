"""A text quality classifier on learned word and character n-gram vectors.

Words, and the byte n-grams that run through words and their borders, are
hashed to buckets that each hold a small vector. A document is the average
of its vectors; a softmax layer turns it into a score. Vectors and layer are
trained together by stochastic gradient descent, in one task, on a bounded
sample of labelled documents. As the layer is linear, scoring only needs one
number per bucket, and every whole text is scored on all its n-grams.

Null and empty texts have no vectors and get the score of the bias alone.
Rows without a label are not trained on; without labels of both kinds every
score is 0.5. Repeated rows are scored alike. No column but the text is used
for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from snapaudit.llm.ragged import starts_of, text_slices

#: Labelled documents to train on, at most: the sample with the lowest hashes of their ids.
TRAINING_DOCUMENTS = 4000
BUCKETS = 1 << 18
WIDTH = 8
GRAMS = (3, 4)
EPOCHS = 6
RATE = 0.5
KEEP_SCORE = 0.3

BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _spread(values: np.ndarray, kind: int) -> np.ndarray:
    """Bucket of each hashed value; each kind of feature has buckets of its own."""
    mixed = (values ^ (values >> np.uint64(31))) * np.uint64(BASE)
    return (mixed >> np.uint64(64 - 18)).astype(np.int32) + kind * BUCKETS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(where each text's buckets start, all buckets): its words, byte n-grams, and words that follow themselves."""
    texts = [(t or "").encode() for t in texts.to_pylist()]
    # A space on either side keeps n-grams and words inside their text.
    data = np.frombuffer(b" " + b"  ".join(texts) + b" ", np.uint8).copy()
    data[data < 0x20] = 0x20
    bounds = starts_of(np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts)))
    blank = data == 0x20
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    # Polynomial hash of each word from running sums, scaled back by the power at its first byte.
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(BASE, len(data)))])
    words = (summed[last] - summed[first]) * _powers(pow(BASE, -1, 1 << 64), len(data))[first]
    doc = np.searchsorted(bounds, first, "right") - 1
    again = np.flatnonzero((words[1:] == words[:-1]) & (doc[1:] == doc[:-1])) + 1
    found = [(first, _spread(words, 0)), (first[again], np.full(len(again), BUCKETS * (1 + len(GRAMS)), np.int32))]
    for kind, n in enumerate(GRAMS, 1):
        code = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for i in range(n):
            code = (code << np.uint64(8)) | data[i:len(data) - n + 1 + i]
        at = np.flatnonzero(~(blank[:len(code)] & blank[1:1 + len(code)]))
        at = at[np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + n - 1, "right")]
        found.append((at, _spread(code[at], kind)))
    counts = sum(np.diff(np.searchsorted(at, bounds)) for at, _ in found)
    starts = starts_of(counts)
    out, room = np.empty(starts[-1], np.int32), starts[:-1].copy()
    for at, buckets in found:
        n = np.diff(np.searchsorted(at, bounds))
        out[np.arange(len(at)) + np.repeat(room - starts_of(n)[:-1], n)] = buckets
        room += n
    return starts, out


N_BUCKETS = BUCKETS * (1 + len(GRAMS)) + 1


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Log-odds that each bucket adds for label 1, and the bias last."""
    weights = np.zeros(N_BUCKETS + 1, np.float32)
    if len(set(labels.tolist())) < 2:
        return weights
    rng = np.random.default_rng(0)
    documents = []
    for i in range(0, len(texts), 100):
        starts, buckets = features(texts.slice(i, 100))
        for a, b in zip(starts, starts[1:]):
            own, counts = np.unique(buckets[a:b], return_counts=True)
            documents.append((own, (counts / max(1, b - a)).astype(np.float32)))
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (N_BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(documents)):
            own, share = documents[i]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = share @ vectors[own]
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            vectors[own] -= rate * back
    weights[:-1] = vectors @ (layer[:, 1] - layer[:, 0])
    weights[-1] = bias[1] - bias[0]
    return weights


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """Train in one task on a bounded table of texts and labels (0 or 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("t", pa.string()), ("y", pa.int32())]))
        model = train(rows["t"].combine_chunks(), rows["y"].to_numpy())
        yield pa.record_batch({"model": pa.array([model.tobytes()], pa.binary())})

    chosen = labelled.select(F.col(text_column).alias("t"), F.col(label_column).cast("int").alias("y")).where("y IN (0, 1)")
    found = chosen.repartition(1).sortWithinPartitions("t", "y").mapInArrow(run, "model binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(N_BUCKETS + 1, np.float32)


def score(docs: DataFrame, model: np.ndarray, text_column: str = "text", name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the score of each whole text; a column called ``name`` is replaced."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.astype(np.float64)
        for batch in batches:
            for part in text_slices(batch, text):
                starts, buckets = features(part.column(text))
                total = np.concatenate([[0.0], np.cumsum(weights[buckets])])
                mean = np.diff(total[starts]) / np.maximum(1, np.diff(starts))
                scores = 1 / (1 + np.exp(-np.clip(mean + weights[-1], -50, 50)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is set aside to test the classifier: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on at most TRAINING_DOCUMENTS labelled documents that are not held out."""
    sample = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and predict whether it is of good quality."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
