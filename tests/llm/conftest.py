"""Small documents for the corpus operators. All texts are made up for these tests."""

import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, source="host"):
        rows = [(i, t, None, source, len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t ", "a", "é 日本 😀", "word " * 3000, "no\nbreak" * 50, "same text", "same text", "x" * 5000, "<|endoftext|>  two  spaces "]


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
