"""Encoding, stores, packing and counts against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from snapaudit.llm import bpe, packing, token_counts, token_store
from snapaudit.llm.pieces import tokenizer_path
from snapaudit.session import new_work_dir


@pytest.fixture(scope="module")
def expected(odd_docs):
    """Ids of each row, by (doc_id, text)."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {(r.doc_id, r.text): tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()}


def test_bpe_round_trip(odd_docs, empty_docs, expected):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = bpe.encode_decode(odd_docs, tokenizer_path()).collect()
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in rows)
    assert got == sorted((str(d), ids, tokenizer.decode(ids, skip_special_tokens=False)) for (d, t), ids in [*expected.items(), ((3, "one two three"), expected[3, "one two three"])])
    assert bpe.encode_decode(empty_docs, tokenizer_path()).count() == 0


def test_streamed_tokens_equal_whole_merges():
    merger = bpe.load_merger(tokenizer_path())
    rng = np.random.default_rng(0)
    for letters in ("ab", "than", "aeinorst"):
        symbols = list(rng.choice(list(letters), 6000))
        assert list(merger.stream(iter(symbols))) == merger.merge(symbols.copy())


def test_segments_give_any_id():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 300, np.uint32)
    segment = token_store.Segment(token_store.encode_segment(ids))
    assert segment.ids().tolist() == ids.tolist() == [segment[i] for i in range(len(segment))]
    assert len(token_store.Segment(token_store.encode_segment(ids[:0]))) == 0


def test_token_store_reads_back(spark, odd_docs, empty_docs, expected):
    path = new_work_dir(spark, "tokens")
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_store.write_token_store(docs, path, tokenizer_path())
    start, every = 0, []
    for row in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = np.array(next(v for (d, _), v in expected.items() if d == row.doc_id) + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
        every += ids.tolist()
    places = spark.createDataFrame([(i,) for i in [None, -1, start, 0, 0, *range(start)]], "position long")
    assert [tuple(r) for r in token_store.read_tokens(spark, path, places).orderBy("position").collect()] == list(enumerate(every))
    for name, part in (("odd", odd_docs), ("empty", empty_docs)):
        token_store.write_token_store(part, path + name, tokenizer_path())
        assert token_store.read_token_store(spark, path + name).count() == part.count()


@pytest.mark.parametrize("size,windows", [(64, 1), (4096, 8)])
def test_packing_places_every_id_once(odd_docs, empty_docs, expected, size, windows):
    rows = packing.pack(odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_path(), size=size, open_windows=windows).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        want = next(v for (d, _), v in expected.items() if d == doc) + [2]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == want and set(pieces.doc_tokens) == {len(want)}
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        total = window.length.sum()
        assert (window.length.cumsum() - window.length == window.offset).all() and (total == size or total & (total - 1) == 0)
    assert packing.pack(empty_docs, tokenizer_path()).count() == 0
    assert packing.pack(odd_docs, tokenizer_path()).agg(F.sum("length")).first()[0] == sum(len(v) + 1 for v in expected.values()) + len(expected[3, "one two three"]) + 1


def test_unigram_counts_follow_the_library(odd_docs, empty_docs):
    vocabulary = token_counts.unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    whole = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *vocabulary]
    # Few scores, so that many paths are equally good.
    tied = [(p, -float(len(p) > 3)) for p, _ in vocabulary]
    for scores in (vocabulary, tied):
        library = Tokenizer(models.Unigram([*whole[:257], *scores], 0, True))
        want = sorted((str(r.doc_id), len(library.encode("▁" + r.text.replace(" ", "▁")).ids) if r.text else 0) for r in odd_docs.collect())
        assert sorted((str(r.doc_id), r.n_tokens) for r in token_counts.count_tokens(odd_docs, scores).collect()) == want
    assert token_counts.count_tokens(empty_docs, vocabulary).count() == 0
