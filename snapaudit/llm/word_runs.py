"""Words of many texts at once, as runs in one array of bytes, and hashes of consecutive words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapaudit.llm.hashing import SubstringHashes, mix
from snapaudit.llm.ragged import starts_of

WORD, GAP, BREAK = 0, 1, 2
#: A-Z in lower case; all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that are hashed at a time.
BLOCK = 1 << 20


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, a gap between words, or a break that no phrase crosses."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


@dataclass
class WordRuns:
    """Words in lower case, each followed by a space in ``data``, and where they come from."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Number of the text, and bytes of that text before the word and up to its end.
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Number of the piece between breaks; texts share no piece if a line feed is a break.
    piece: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash for each word."""
        out, k = np.empty(len(self.first), np.uint64), 0
        while k < len(out):
            at = self.first[k]
            end = max(k + 1, int(np.searchsorted(self.last, at + BLOCK, "right")))
            out[k:end] = mix(SubstringHashes(self.data[at:self.last[end - 1]])(self.first[k:end] - at, self.last[k:end] - at))
            k = end
        return out

    def phrases(self, word: np.ndarray, words: np.ndarray | int) -> pa.Array:
        """Phrases that start at the numbered words, their words parted by one space."""
        first, last = self.first[word], self.last[word + words - 1]
        at = starts_of(last - first)
        index = np.arange(at[-1], dtype=np.int64) + np.repeat(first - at[:-1], last - first)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at), pa.py_buffer(self.data[index]))


def word_runs(texts: pa.Array, kinds: np.ndarray) -> WordRuns:
    """Split texts into words; a line feed has to be a gap or a break. Null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_string()
    lines = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(kind), pa.scalar("", kind), pa.scalar("\n", kind))
    at = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    raw = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    kind = kinds[raw]
    inside = np.zeros(len(raw) + 1, bool)
    np.equal(kind, WORD, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    text = np.searchsorted(at, first, "right") - 1
    kept = inside[1:] | inside[:-1]
    data = np.where(inside[1:], LOWER[raw], np.uint8(32))[kept]
    place = starts_of(last - first + 1)[:-1]
    return WordRuns(data, place, place + last - first, text, first - at[text], last - at[text],
                    np.searchsorted(np.flatnonzero(kind == BREAK), first))


def longer(hashes: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from those of one word less and those of single words."""
    return mix(hashes[:len(words) - length + 1] * np.uint64(0xD6E8FEB86659FD93) + words[length - 1:])


