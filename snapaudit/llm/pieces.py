"""Whole texts to token ids through the distinct pieces that a tokenizer's pre-tokenizer cuts.

For a tokenizer whose pieces never hold or depend on white space, the ids of
a text are those of its words, one after the other. So each batch of texts is
cut into words, each distinct word into pieces, and only distinct pieces are
encoded; ids are then laid out with array indexing.

Words made of letters, digits and symbols below U+0250 are cut here, by the
pattern below. All other words, and those that may hold a special token, go
through the tokenizer's own normaliser and pre-tokenizer.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from snapaudit.llm.ragged import gather, starts_of, words_of

# The split pattern of the tokenizer file that the shortcut below reproduces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LIMIT = 0x250


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _plain_classes() -> tuple[str, str, str]:
    """Letters, numbers and symbols below U+0250 that lower-casing keeps below it, as pattern classes."""
    kinds: dict[str, str] = {"L": "", "N": "", "S": "", "P": ""}
    for c in map(chr, range(0x21, LIMIT)):
        kind = unicodedata.category(c)[0]
        if kind in kinds and len(c.lower()) == 1 and ord(c.lower()) < LIMIT:
            kinds[kind] += re.escape(c)
    return kinds["L"], kinds["N"], kinds["S"] + kinds["P"]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceEncoder:
    """Encodes Arrow arrays of whole texts.

    ``encode_pieces`` takes distinct pieces, as strings of byte characters, and
    returns (length of each, flat ids). The default is the tokenizers library's
    own model. Null texts are empty texts.
    """

    def __init__(self, path: str, encode_pieces: Callable | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark uses the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.encode_pieces = encode_pieces or _library_encoder(self.tokenizer)
        letters, numbers, symbols = _plain_classes()
        self._odd = re.compile(rf"[^{letters}{numbers}{symbols}]|<\|").search
        self._cut = re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[{symbols}]+").findall
        self._bytes = dict(enumerate(byte_characters()))
        if SPLIT.replace("\\", "\\\\") not in self.tokenizer.to_str():
            self._odd = lambda word: True
        self._special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None

    def pieces(self, word: str) -> list[str]:
        """Pieces of any string, cut by the tokenizer's own rules; special tokens stay whole."""
        out = []
        for part in self._special_parts(word) if self._special_parts else [word]:
            if part in self.special:
                out.append(part)
            elif part:
                out += [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))]
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(where each text's ids start, plus their number; all ids as uint32)."""
        counts, codes, distinct = words_of(texts)
        words = distinct.to_pylist()
        odd = [i for i, w in enumerate(words) if self._odd(w)]
        slow = [self.pieces(words[i]) for i in odd]
        for i in odd:
            words[i] = ""
        cut = pa.array(self._cut("\n".join(words).lower()) + ["\n"], pa.string()).dictionary_encode()
        piece, names = cut.indices.to_numpy(), cut.dictionary.to_pylist()
        ends = np.flatnonzero(piece == names.index("\n"))
        per_word = np.diff(ends, prepend=-1) - 1
        piece = np.delete(piece, ends)
        # Pieces of the odd words follow those of the others.
        names = [p if p.isascii() else p.encode().decode("latin-1").translate(self._bytes) for p in names]
        names[names.index("\n")] = ""
        extra = pa.array([p for x in slow for p in x], pa.string()).dictionary_encode()
        piece = np.concatenate([piece, extra.indices.to_numpy() + len(names)])
        names += extra.dictionary.to_pylist()
        per_word = np.concatenate([per_word, np.fromiter(map(len, slow), np.int64, len(slow))])
        where = np.arange(len(words))
        where[odd] = len(words) + np.arange(len(odd))

        lengths, ids = self._encode(names)
        ids = gather(ids, starts_of(lengths), piece)
        at = starts_of(lengths[piece])[starts_of(per_word)]
        codes = where[codes]
        return starts_of(np.diff(at)[codes])[starts_of(counts)], gather(ids, at, codes)

    def _encode(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = [i for i, p in enumerate(names) if p in self.special]
        if not special:
            return self.encode_pieces(names)
        ids = [self.special[names[i]] for i in special]
        lengths, flat = self.encode_pieces(["" if p in self.special else p for p in names])
        at = starts_of(lengths)[special]
        lengths[special] = 1
        return lengths, np.insert(flat, at, ids)


def _library_encoder(tokenizer) -> Callable:
    """Encode pieces with the library's model: many in one call, told apart by the mark at the end of each piece."""
    from tokenizers import Tokenizer, pre_tokenizers

    bare = Tokenizer(tokenizer.model)
    bare.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
    suffix = tokenizer.model.end_of_word_suffix
    final = np.zeros(tokenizer.get_vocab_size(), bool)
    final[[i for t, i in tokenizer.get_vocab(False).items() if t.endswith(suffix)]] = True

    def encode(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        full = np.fromiter(map(bool, names), bool, len(names))
        joined = [" ".join(names[k:k + 1000]) for k in range(0, len(names), 1000)]
        ids = [np.array(e.ids, np.uint32) for e in bare.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.empty(0, np.uint32)])
        lengths = np.zeros(len(names), np.int64)
        lengths[full] = np.diff(np.flatnonzero(final[ids]), prepend=-1)
        return lengths, ids

    return encode
