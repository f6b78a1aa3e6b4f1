"""Token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text; dynamic
programming over its positions carries the best score and the number of
pieces that reach it. Ties are settled as the tokenizers library does: among
equal scores the path whose last piece starts first stays. A character that
is no piece costs ten less than the worst piece and counts as its UTF-8 bytes.

A text is read with a word mark before it and in place of each space. Pieces
hold that mark only at their start, so texts are cut there and each distinct
part is counted once. Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from snapaudit.llm.ragged import text_slices

MARK = "▁"
UNKNOWN_PENALTY = 10.0


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain]


class Counter:
    """Counts the best pieces of strings."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.cuts = not any(MARK in piece.lstrip(MARK) for piece, _ in vocabulary)

    def count(self, text: str) -> int:
        best, pieces = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done = 0  # ends up to here are settled
        top, single, n = None, False, 0

        def settle(end: int) -> None:
            # The last character alone, if it is no piece, is the path that starts last.
            nonlocal top, single, n
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, n = best[end - 1] + self.unknown, pieces[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))
            best[end], pieces[end] = top, n
            top, single = None, False

        for last, (length, score) in self.automaton.iter(text):
            while done < last:
                done += 1
                settle(done)
            start = last + 1 - length
            # Matches at one end come longest first, that is, by where they start.
            if top is None or best[start] + score > top:
                top, n = best[start] + score, pieces[start] + 1
            single = single or length == 1
        while done < len(text):
            done += 1
            settle(done)
        return pieces[-1]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of an Arrow array."""
        texts = pc.fill_null(texts, "")
        if not self.cuts:
            return np.array([self.count(MARK + t.replace(" ", MARK)) if t else 0 for t in texts.to_pylist()], np.int64)
        # Cut with a character that no text holds; a run of marks stays with the word after it.
        cut = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        marked = pc.replace_substring(pc.binary_join_element_wise(MARK, texts, ""), " ", cut + MARK)
        parts = pc.split_pattern(pc.replace_substring(marked, MARK + cut, MARK), cut)
        units = parts.flatten().dictionary_encode()
        counts = np.fromiter(map(self.count, units.dictionary.to_pylist()), np.int64, len(units.dictionary))
        total = np.concatenate([[0], np.cumsum(counts[units.indices.to_numpy()])])
        return np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, np.diff(total[parts.offsets.to_numpy()]))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: (id, n_tokens) of the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            for part in text_slices(batch, 1):
                yield pa.record_batch({id_column: part.column(0), "n_tokens": pa.array(counter(part.column(1)), pa.int64())})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_tokens long")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), unigram_vocabulary(path))
