"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Documents converted to Python objects at a time inside a task.
CHUNK = 256


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """(first row, UTF-8 texts) of a batch in chunks; a NULL text is empty."""
    values = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    for at in range(0, batch.num_rows, CHUNK):
        yield at, [x or b"" for x in values.slice(at, CHUNK).cast(kind).to_pylist()]


def split_words(text: Column, between: str) -> Column:
    """The text's words: what lies between matches of ``between``.

    Splitting is several times faster than extracting the words by a pattern of
    their own.  NULL has no words.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


#: Characters between words of ASCII digits, letters (lower-cased) and anything beyond ASCII.
PUNCTUATION = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Characters between words that white space ends.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
