"""Quality rules on repetition inside a document, found with a suffix array over its words.

The suffixes of a document's words are sorted by prefix doubling. The longest
common prefix of neighbours gives, for each word, the longest passage from
there on that occurs elsewhere in the same document; these are the maximal
repeated passages. The union of the long ones must not cover too much of the
document, and none may be too long itself.

Words are runs of characters other than ASCII white space. Null and empty
texts have no words and are rejected for being short. Documents are judged
each on its own, so repeated rows get equal rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm.ragged import starts_of, text_slices

MIN_WORDS = 50
#: A document fails if more than this share of its words lies in repeated three-word windows.
MAX_WINDOW_SHARE = 0.5
#: Passages of at least so many words count as long repeats.
LONG_REPEAT = 8
#: A document fails if long repeats cover more than this share of its words (a short clean text may well repeat a sentence).
#: Words in long repeats lie in repeated windows too, so only a share below MAX_WINDOW_SHARE can reject anything.
MAX_COVERED_SHARE = 0.3
#: It also fails if one passage that repeats holds more than this share of them. Two copies side by side cover twice as
#: much; a passage that overlaps its own copy, as in a run of one phrase, covers less and is caught here.
MAX_LONGEST_SHARE = 0.15

SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\x0c\r"


def repeat_lengths(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest passage starting there that its document repeats.

    ``codes`` are the words of many documents, ``doc`` their ascending document numbers.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    end = np.searchsorted(doc, doc, "right")
    # A rank is the number of suffixes whose first ``width`` words sort before one's own.
    _, kind, count = np.unique((doc.astype(np.int64) << 32) | codes, return_inverse=True, return_counts=True)
    levels, width = [(np.cumsum(count) - count)[kind]], 1
    while True:
        rank = levels[-1]
        alike = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(alike):
            break
        after = alike + width
        follow = np.where(after < end[alike], rank[np.minimum(after, n - 1)], -1)
        order = np.lexsort((follow, rank[alike]))
        own, follow = rank[alike][order], follow[order]
        at = np.arange(len(order))
        group = np.maximum.accumulate(np.where(np.r_[True, own[1:] != own[:-1]], at, 0))
        part = np.maximum.accumulate(np.where(np.r_[True, (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])], at, 0))
        refined = rank.copy()
        refined[alike[order]] = own + part - group
        levels.append(refined)
        width *= 2
    some = np.flatnonzero(np.bincount(levels[0], minlength=n)[levels[0]] > 1)
    order = some[np.argsort(levels[-1][some])]
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        ok = (left < n) & (right < n)
        same = np.zeros(len(left), bool)
        same[ok] = levels[depth][left[ok]] == levels[depth][right[ok]]
        step = same * (1 << depth)
        common, left, right = common + step, left + step, right + step
    out = np.zeros(n, np.int64)
    if len(order):
        out[order] = np.maximum(np.r_[common, 0], np.r_[0, common])
    return out


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a passage of at least ``least`` words that starts at a word with such a length."""
    edge = np.zeros(len(lengths) + 1, np.int64)
    at = np.flatnonzero(lengths >= least)
    edge[at] += 1
    np.subtract.at(edge, at + lengths[at], 1)
    return np.cumsum(edge[:-1]) > 0


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[starts])


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    texts = pc.fill_null(texts, "")
    lines = pc.split_pattern(texts, "\n")
    plain = texts
    for c in SPACES:
        plain = pc.replace_substring(plain, c, " ")
    parts = pc.split_pattern(plain, " ")
    flat = parts.flatten()
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    counts = _sums(full, parts.offsets.to_numpy() - parts.offsets[0].as_py())
    words = flat.filter(pa.array(full)).dictionary_encode()
    codes, starts = words.indices.to_numpy(), starts_of(counts)
    doc = np.repeat(np.arange(len(texts)), counts)
    lengths = repeat_lengths(codes, doc)
    chars = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False)[codes]
    symbols = pc.utf8_length(pc.replace_substring_regex(words.dictionary, f"[^{SYMBOLS}]+", "")).to_numpy(zero_copy_only=False)[codes]

    line_counts = np.diff(lines.offsets.to_numpy())
    line = lines.flatten().dictionary_encode()
    blank = pc.match_substring_regex(line.dictionary, "^[ \t\x0b\x0c\r]*$").to_numpy(zero_copy_only=False)
    key = (np.repeat(np.arange(len(texts)), line_counts) << 32) | line.indices.to_numpy()
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    again &= ~blank[line.indices.to_numpy()]

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc, lengths)
    return {
        "n_words": counts, "word_chars": _sums(chars, starts), "n_symbols": _sums(symbols, starts),
        "n_dup_lines": _sums(again, starts_of(line_counts)), "n_repeat_words": _sums(covered(lengths, 3), starts),
        "n_covered": _sums(covered(lengths, LONG_REPEAT), starts), "longest_repeat": longest,
    }


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: word and repetition counts, whether the base rules fail, and whether it is kept.

    ``keep`` names further columns to carry along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = {k: pa.array(v, pa.int64()) for k, v in _measures(part.column(1)).items()}
                carried = {name: part.column(i) for i, name in enumerate(part.schema.names) if i != 1 or text_column in keep}
                yield pa.record_batch(carried | {f"__{k}": v for k, v in found.items()})

    chosen = docs.select(id_column, text_column, *(c for c in keep if c not in (id_column, text_column)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
    fields = [f for f in chosen.schema.fields if f.name != text_column or text_column in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"__{k} long" for k in names])
    failed = (F.col("__n_words") < MIN_WORDS) | (F.col("__n_repeat_words") > MAX_WINDOW_SHARE * F.col("__n_words"))
    fine = (F.col("__n_covered") <= MAX_COVERED_SHARE * F.col("__n_words")) & (F.col("__longest_repeat") <= MAX_LONGEST_SHARE * F.col("__n_words"))
    return chosen.mapInArrow(run, schema).withColumns({"__base_failed": failed, "__kept": ~failed & fine})


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    found = measure(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_covered", "longest_repeat"]
    return found.select("doc_id", *(F.col(f"__{k}").alias(k) for k in order))
