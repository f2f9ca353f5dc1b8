"""Small tables with odd rows, made up for the tests of the text operators."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, size int"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text, lang, source) rows, with two columns of clashing names."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, lang, s, len(t) if t is not None else None, "extra", 1) for i, t, lang, s in rows], DOCS)

    return build


@pytest.fixture
def odd_documents(documents):
    """Nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    return documents([
        (1, "the cat sat on the mat", "en", "a"), (1, "the cat sat on the mat", "en", "a"),
        (2, "The cat sat on the mat", "en", "b"), (None, "the cat sat on the mat", None, None),
        (3, None, "en", "a"), (4, "", "de", "b"), (5, " \n\t ", None, None), (6, "word", "fr", "c"),
        (7, "WORD", "fr", None), (8, long_text, "en", "a"), (9, "### 123 ###", "en", "c"), (None, None, None, None),
        (10, "日本語 テキスト\u00a0x 😀", None, "a"), (10, "another text under the same id", "en", "a"),
    ])


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
