"""Ragged arrays: many lists in one flat array, without a Python object for each."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts in the flat array, plus the total length at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(flat: np.ndarray, starts: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The lists numbered ``pick``, one after the other; ``starts`` as from ``starts_of``."""
    lengths = (starts[1:] - starts[:-1])[pick]
    at = starts_of(lengths)
    index = np.arange(at[-1], dtype=np.int64)
    index += np.repeat(starts[:-1][pick] - at[:-1], lengths)
    return flat[index]


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at spaces and line feeds: (words in each text, code of each word, distinct words).

    Null texts have no words but the empty one. Other white space stays inside the words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    parts = pc.split_pattern(texts, " ")
    words = parts.flatten().dictionary_encode()
    return np.diff(parts.offsets.to_numpy()), words.indices.to_numpy(), words.dictionary


def text_slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with at most ``limit`` bytes of text each, or one row, to bound memory.

    Memory that the slices took goes back to the system after each batch, as workers serve many jobs.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last
    release_memory()


def release_memory() -> None:
    """Give free memory back to the system; the allocators of Arrow and of the C library keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected number for each of ``n`` numbered items that the pairs ``a``, ``b`` link."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
