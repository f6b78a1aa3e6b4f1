"""Token ids stored as directly addressable codes.

Each id is cut into chunks of eight bits. All first chunks lie in level 0,
the second chunks of ids that need one in level 1, and so on. A bitmap per
level says which ids go on, and a rank directory counts the set bits before
every block of 512, so the place of an id's next chunk is known at once: any
single id is read without decoding its neighbours.

A store is a Parquet table of segments, so that Spark's commit protocol keeps
it whole when tasks are repeated. Segments follow one another in ascending
order of document id: (part, segment, start within the part, ids of the
documents, their token counts, codes). Null texts hold the end id alone;
documents without an id come first; repeated ids keep a row each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapaudit.llm.pieces import PieceEncoder, tokenizer_path
from snapaudit.llm.ragged import text_slices
from snapaudit.session import new_work_dir

END_ID = 2
SEGMENT_TOKENS = 1 << 20
BLOCK = 512


def encode_segment(ids: np.ndarray) -> bytes:
    """Codes of one segment: number of levels, then per level its size, chunks, bitmap and rank directory."""
    parts, rest = [], ids.astype(np.uint32)
    while len(rest) or not parts:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)])
        counts = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(1)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        parts.append(struct.pack("<I", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
    return struct.pack("<I", len(parts)) + b"".join(parts)


class Segment:
    """Reads ids from the codes of one segment."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 4
        for _ in range(struct.unpack_from("<I", codes)[0]):
            (n,) = struct.unpack_from("<I", codes, at)
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(codes, np.uint8, n, at + 4)
            bits = np.frombuffer(codes, np.uint8, blocks * BLOCK // 8, at + 4 + n)
            ranks = np.frombuffer(codes, "<u4", blocks, at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """One id, by its position."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * depth)
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            first = i // BLOCK * (BLOCK // 8)
            i = int(ranks[i // BLOCK]) + int(np.bitwise_count(bits[first:byte]).sum()) + int(bits[byte] & ((1 << bit) - 1)).bit_count()
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        below = np.empty(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            values = chunks.astype(np.uint32)
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            values[more] |= below << 8
            below = values
        return below


def write_token_store(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, end each with the end id, and write the segments to ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, start = PieceEncoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in (part for whole in batches for part in text_slices(whole, 1, 16 << 20)):
            starts, ids = encoder(batch.column(1))
            ids = np.insert(ids, starts[1:], END_ID).astype(np.uint32)
            starts = starts + np.arange(len(starts))
            first = 0
            while first < len(starts) - 1:
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + SEGMENT_TOKENS, "right")) - 1)
                rows = batch.column(0).slice(first, last - first)
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()), "start": pa.array([start], pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    "counts": pa.array([np.diff(starts[first:last + 1])], pa.list_(pa.int64())),
                    "codes": pa.array([encode_segment(ids[starts[first]:starts[last]])], pa.binary()),
                })
                start += int(starts[last] - starts[first])
                segment, first = segment + 1, last

    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, f"part int, segment int, start long, ids array<{kind}>, counts array<long>, codes binary").write.option("compression", "uncompressed").parquet(path)


def _ids_before(segments: DataFrame) -> DataFrame:
    """Per part, the number of ids in all parts before it."""
    totals = segments.groupBy("part").agg(F.sum(_length()).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))


def _length() -> Column:
    """Number of ids in a segment."""
    return F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The id at each distinct ``position``, counted over the whole store: (position, token).

    The starts of the segments lead to the right one, and its rank directories
    to the id: codes are stored uncompressed, and no other id is decoded.
    Null positions and those outside the store are left out.
    """
    segments = spark.read.parquet(path)
    starts = segments.select("part", "segment", "start", _length().alias("n")).join(_ids_before(segments), "part").select(
        "part", "segment", "n", (F.col("start") + F.col("before")).alias("first"))
    # Positions meet segments by blocks of positions; a segment can reach into several.
    block = lambda at: F.floor(at / SEGMENT_TOKENS)
    starts = starts.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("first") + F.col("n") - 1))))
    wanted = positions.select(F.col("position").cast("long")).distinct().withColumn("block", block(F.col("position")))
    picks = wanted.join(starts, "block").withColumn("at", F.col("position") - F.col("first")).where("at >= 0 AND at < n")
    picks = picks.groupBy("part", "segment").agg(F.collect_list("position").alias("positions"), F.any_value("first").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, first, codes in zip(batch["positions"], batch["first"], batch["codes"]):
                segment = Segment(codes.as_buffer())
                yield pa.record_batch({"position": places.values, "token": pa.array([segment[i - first.as_py()] for i in places.as_py()], pa.int64())})

    return segments.select("part", "segment", "codes").join(picks, ["part", "segment"]).select("positions", "first", "codes").mapInArrow(
        run, "position long, token long")


def read_token_store(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Per stored document: (id, start, n_tokens, ids_crc32), decoded from the stored codes."""
    segments = spark.read.parquet(path)
    kind = segments.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, rows, counts, codes in zip(batch["part"], batch["start"], batch["ids"], batch["counts"], batch["codes"]):
                ids = Segment(codes.as_py()).ids().astype("<u4")
                lengths = counts.values.to_numpy()
                at = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch({
                    id_column: rows.values, "part": pa.array(np.full(len(lengths), part.as_py()), pa.int32()),
                    "start": pa.array(at[:-1] + start.as_py()), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
                })

    documents = segments.select("part", "start", "ids", "counts", "codes").mapInArrow(
        run, f"`{id_column}` {kind}, part int, start long, n_tokens long, ids_crc32 long")
    return documents.join(_ids_before(segments), "part").select(
        id_column, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokens of all documents as directly addressable codes and report what the store holds."""
    path = f"{new_work_dir(spark, 'tokens')}/segments"
    write_token_store(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_path())
    return read_token_store(spark, path)
