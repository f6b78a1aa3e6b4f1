"""Packing token ids into fixed windows with bounded memory.

Each task keeps a fixed number of open windows. A document is cut at whole
windows; what remains goes to the open window that it fits best. If it fits
none and no further window may open, its head fills up the fullest one, which
is emitted. At the end, the few windows still open in each task are merged:
their pieces are packed again, and the last window is cut at powers of two,
which need no padding. So no window but those few is ever short.

Null texts hold the end id alone. Documents may be of any length; repeated
documents are packed as often as they occur; an empty table gives no window.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.pieces import PieceEncoder, tokenizer_path
from snapaudit.llm.ragged import text_slices
from snapaudit.session import stage

WINDOW = 4096
OPEN_WINDOWS = 64
END_ID = 2
#: Tasks whose last windows are merged together, as a power of two.
MERGED_TASKS = 8


class Packer:
    """Online best-fit packing with ``limit`` open windows. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, size: int = WINDOW, limit: int = OPEN_WINDOWS):
        self.size, self.limit = size, limit
        self.open: list[tuple[int, int, list]] = []  # (free, order of opening, pieces), least free first
        self.opened = 0

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> Iterator[list]:
        """Place one piece; yields the windows that this completes."""
        while len(ids) >= self.size:
            yield [(doc, start, ids[:self.size], total)]
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            at = bisect_left(self.open, (len(ids), -1))
            if at < len(self.open):
                free, order, pieces = self.open.pop(at)
                head = ids
            elif len(self.open) < self.limit:
                self.opened += 1
                free, order, pieces, head = self.size, self.opened, [], ids
            else:
                free, order, pieces = self.open.pop(0)
                head = ids[:free]
            pieces.append((doc, start, head, total))
            start, ids, free = start + len(head), ids[len(head):], free - len(head)
            if free:
                insort(self.open, (free, order, pieces))
            else:
                yield pieces

    def close(self) -> Iterator[list]:
        """Merge the open windows, fullest first. The last of them may be short."""
        left, self.open = self.open, []
        merger = Packer(self.size, 1)
        for _, _, pieces in left:
            for piece in pieces:
                yield from merger.add(*piece)
        yield from (pieces for _, _, pieces in merger.open)


def at_powers_of_two(pieces: list) -> Iterator[list]:
    """Cut a short window into windows whose lengths are powers of two."""
    left = sum(len(p[2]) for p in pieces)
    window, room = [], 0
    for doc, start, ids, total in pieces:
        while len(ids):
            if not room:
                if window:
                    yield window
                window, room = [], 1 << (left.bit_length() - 1)
                left -= room
            window.append((doc, start, ids[:room], total))
            taken = min(room, len(ids))
            start, ids, room = start + taken, ids[taken:], room - taken
    if window:
        yield window


def _rows(windows: list[tuple[int, list]], id_column: str, kind: pa.DataType, full: int, keep_ids: bool) -> pa.RecordBatch:
    """One row per piece; ids are kept where asked for and in windows shorter than ``full``."""
    rows = []
    for sequence, pieces in windows:
        at, short = 0, sum(len(p[2]) for p in pieces) < full
        for doc, start, ids, total in pieces:
            data = np.ascontiguousarray(ids, "<u4")
            rows.append((doc, start, len(ids), zlib.crc32(data), total, sequence, at, data.tobytes() if keep_ids or short else None, short))
            at += len(ids)
    columns = list(zip(*rows)) or [()] * 9
    kinds = [kind, *[pa.int64()] * 6, pa.binary(), pa.bool_()]
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "short"]
    return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW,
         open_windows: int = OPEN_WINDOWS, keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids).

    ``ids`` are little-endian 32-bit integers, or null without ``keep_ids``.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, short boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, sequence, arrow = PieceEncoder(tokenizer), Packer(size, open_windows), TaskContext.get().partitionId() << 32, None
        for batch in (part for whole in batches for part in text_slices(whole, 1, 8 << 20)):
            starts, ids = encoder(batch.column(1))
            windows, arrow = [], batch.schema.field(0).type
            for doc, a, b in zip(batch.column(0).to_pylist(), starts, starts[1:]):
                for pieces in packer.add(doc, 0, np.append(ids[a:b], np.uint32(END_ID)), int(b - a) + 1):
                    windows.append((sequence, pieces))
                    sequence += 1
            yield _rows(windows, id_column, arrow, size, keep_ids)
        if arrow is not None:
            yield _rows([(sequence + i, p) for i, p in enumerate(packer.close())], id_column, arrow, size, keep_ids)

    def merge(table: pa.Table) -> pa.Table:
        """The short windows of a bounded number of tasks, packed again."""
        if not len(table):
            return table
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        packer, done, first = Packer(size, 1), [], (1 << 62) + table["sequence_id"][0].as_py()
        for doc, start, ids, total in zip(*(table[c].to_pylist() for c in (id_column, "start", "ids", "doc_tokens"))):
            done += packer.add(doc, start, np.frombuffer(ids, "<u4"), total)
        for pieces in packer.close():
            done += at_powers_of_two(pieces)
        return pa.Table.from_batches([_rows([(first + i, p) for i, p in enumerate(done)], id_column, table[id_column].type, 0, keep_ids)])

    packed = stage(docs.sparkSession, docs.select(id_column, text_column).mapInArrow(run, schema), "packed")
    short = packed.where("short").groupBy(F.shiftright("sequence_id", 32 + MERGED_TASKS)).applyInArrow(merge, schema)
    return packed.where("NOT short").unionByName(short).drop("short")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens and say where each piece lies."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(), keep_ids=False).drop("ids")
