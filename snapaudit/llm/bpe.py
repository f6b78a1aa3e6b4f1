"""BPE encoding and decoding as streaming transducers with bounded memory.

Merges are applied in the order of the merge list. Text that is appended can
change the tokens near the end of what was read, but only so far back: a
merge whose left part ends there may or may not happen, which can move the
first uncertain position to the start of that part, and so on for merges
further down the list. ``lookahead`` computes the longest such chain. Tokens
that end further back than that are final and are emitted at once, so a
piece of any length is encoded in constant memory.

Decoding turns token bytes into text with a machine that keeps at most one
unfinished character.

Null texts are empty: no ids, and they decode to the empty text. Texts may
hold anything, special tokens included, and be of any length; repeated rows
each give a row; further columns are kept or ignored.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapaudit.llm.pieces import PieceEncoder, tokenizer_path
from snapaudit.llm.ragged import gather, starts_of, text_slices

NEVER = 1 << 60


def lookahead(merges: list[tuple[str, str]], width=len) -> int:
    """How many symbols before the end of the text read so far its tokens may still change."""
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), width(left) + before)
    return max(reach.values(), default=0)


class Merger:
    """Encodes pieces by a merge list whose last symbol carries an end mark."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.vocab, self.end = vocab, end
        self.ranks = {(a, b): r for r, (a, b) in reversed(list(enumerate(merges)))}
        self.lookahead = lookahead(merges)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the earliest merge of the list, leftmost first, until none applies."""
        rank = self.ranks.get
        pairs = [rank(p, NEVER) for p in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) < NEVER:
            i = pairs.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((symbols[i - 1], symbols[i]), NEVER)
            if i < len(pairs):
                pairs[i] = rank((symbols[i], symbols[i + 1]), NEVER)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a stream of symbols, each emitted as soon as nothing that follows can change it."""
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= 2 * self.lookahead + 64:
                tokens, done, n = self.merge(held.copy()), 0, 0
                for token in tokens:
                    if done + len(token) > len(held) - self.lookahead:
                        break
                    yield token
                    done, n = done + len(token), n + 1
                del held[:done]
        yield from self.merge(held)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each piece, all ids); an empty piece has none."""
        lengths, ids, vocab, end, short = np.zeros(len(pieces), np.int64), [], self.vocab, self.end, 2 * self.lookahead + 64
        for i, piece in enumerate(pieces):
            if piece:
                symbols = [*piece[:-1], piece[-1] + end]
                tokens = self.merge(symbols) if len(symbols) < short else self.stream(symbols)
                found = [vocab[t] for t in tokens]
                lengths[i] = len(found)
                ids += found
        return lengths, np.array(ids, np.uint32)


def load_merger(path: str) -> Merger:
    """The merge list of a tokenizers file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    return Merger(model["vocab"], merges, model["end_of_word_suffix"] or "")


class TextMachine:
    """Bytes in, text out: holds back at most one unfinished UTF-8 character."""

    def __init__(self):
        self._decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, data: bytes, last: bool = False) -> str:
        return self._decoder.decode(data, last)


class Decoder:
    """Ids to text for a vocabulary without a decoding rule: its token strings, one space between two."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        names = [b""] * (max(tokenizer.get_vocab(True).values()) + 1)
        for token, i in tokenizer.get_vocab(True).items():
            names[i] = token.encode() + b" "
        self.starts = starts_of(np.fromiter(map(len, names), np.int64, len(names)))
        self.flat = np.frombuffer(b"".join(names), np.uint8)

    def stream(self, ids: np.ndarray, block: int = 1 << 16) -> Iterator[str]:
        """The text of ``ids`` in parts, from a bounded number of ids at a time."""
        machine = TextMachine()
        for k in range(0, len(ids), block):
            data = gather(self.flat, self.starts, ids[k:k + block]).tobytes()
            last = k + block >= len(ids)
            yield machine.feed(data[:-1] if last else data, last)


def encode_decode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again: (id, ids, decoded text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = PieceEncoder(path, load_merger(path)), Decoder(path)
        for batch in (part for whole in batches for part in text_slices(whole, 1, 16 << 20)):
            starts, ids = encoder(batch.column(1))
            yield pa.record_batch({
                id_column: batch.column(0),
                "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                "decoded": pa.array(["".join(decoder.stream(ids[a:b])) for a, b in zip(starts, starts[1:])], pa.large_string()).cast(pa.string()),
            })

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of BPE tokens, digest of the ids, and digest of the text they decode to."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_decode(docs, tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
