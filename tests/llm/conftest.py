"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "the red river runs past old mills and green fields while people sing about long summer days".split()


def prose(seed: int, words: int, per_line: int = 9) -> str:
    """Made-up text; different seeds share no long run of words."""
    picked = [f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(words)]
    return "\n".join(" ".join(picked[i : i + per_line]) for i in range(0, words, per_line))


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts, ids=None):
        """Documents with an extra column whose name an operator also uses."""
        rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "kept") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label string")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty and blank texts, single words, ties and a very long text."""
    return [None, "", " \n\t\n ", "word", "word", "a b c", "é ü 日本 \U0001f600 x", prose(1, 60), prose(1, 60), prose(2, 40_000), "x\r\ny\x0bz"]


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")
