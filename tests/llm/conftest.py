import pytest

# Made-up texts: nothing, blanks, marks of the tokenizer, odd characters, repeats, and a very long one.
ODD_TEXTS = [
    None, "", " \n\t ", "one two three", "one two three", "It's <|endoftext|>a<|startoftext|> b", "İstanbul ΑΣ ß ﬁ ½² a\x1cb\x85c\xa0d",
    "日本語テキスト 123 👩‍👩‍👧", "!" * 3000 + "ab" * 2000, "word " * 30_000, "\r\nline\n\nline\nline  two\n",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, a repeated row, and columns named like those that operators add."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here", None, None), (3, "one two three", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept int").repartition(3)


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.limit(0)
