"""Line deduplication by overlapping three-line windows.

Every three consecutive lines of a text are hashed together.  Windows found
more than once in the corpus keep their first occurrence, by document id and
position; the lines under all later occurrences are removed, overlapping
windows being merged into covered positions.  Since a removed line always has
an equal line earlier in the corpus, no line disappears altogether.

One line, or two consecutive ones, that hold as many words as a passage (40 by
default) are a window too, so long passages are found however few line breaks
they have.  Lines without a word are neither compared nor removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import let
from vaxatlas.sources.storage import saved

WINDOW = 3
LONG_LINE_WORDS = 40


def _lines(text: Column) -> Column:
    """The lines that hold a word, as structs of position and text."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    return F.filter(numbered, lambda x: x["line"].rlike("[^\\x20\\x09-\\x0D]"))


def _digest(*parts: Column) -> Column:
    """128 bits, so that chance collisions stay out of reach of any corpus."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(WINDOW), *parts).alias("b"))


def line_windows(documents: DataFrame, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """(doc_id, at, until, digest): each window with its first and last line."""

    def long(text: Column) -> Column:
        return text.rlike(f"^\\s*+(?:\\S++\\s++){{{long_line_words - 1}}}\\S")

    def runs(lines: Column, n: int) -> Column:
        """The windows of ``n`` lines; shorter ones than ``WINDOW`` only where they are long."""
        starts = F.when(F.size(lines) >= n, F.sequence(F.lit(0), F.size(lines) - n)).otherwise(F.array().cast("array<int>"))
        if n < WINDOW:
            starts = F.filter(starts, lambda i: long(F.concat_ws(" ", *[lines[i + k]["line"] for k in range(n)])))
        return F.transform(
            starts,
            lambda i: F.struct(
                lines[i]["at"].alias("at"),
                lines[i + (n - 1)]["at"].alias("until"),
                _digest(*[lines[i + k]["line"] for k in range(n)]).alias("digest"),
            ),
        )

    def windows(lines: Column) -> Column:
        return F.concat(*[runs(lines, n) for n in range(1, WINDOW + 1)])

    found = F.explode(F.flatten(F.transform(F.array(_lines(F.col("text"))), windows)))
    return documents.where(F.col("doc_id").isNotNull()).select("doc_id", found.alias("w")).select("doc_id", "w.*")


def repeated_lines(documents: DataFrame, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """(doc_id, removed): sorted positions of the lines that repeat earlier ones.

    Documents without such lines have no row.  An occurrence that overlaps the
    first one in its own text doesn't count as a repeat.
    """
    windows = saved(line_windows(documents, long_line_words), "line-windows")
    firsts = (
        windows.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "at", "until")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") > F.col("first.until"))
    return (
        windows.join(firsts, "digest")
        .where(later)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "until")).alias("spans"))
        .select("doc_id", F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["until"]))))).alias("removed"))
    )


def _without(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the sorted positions ``removed``.

    The positions become a string of one mark per line, so that long texts with
    many removed lines take linear time.
    """
    marks = F.array_join(
        F.transform(
            removed,
            lambda at, i: F.concat(F.repeat(F.lit("0"), at - F.when(i > 0, removed[i - 1]).otherwise(-1) - 1), F.lit("1")),
        ),
        "",
    )
    kept = F.zip_with(F.split(text, "\n"), F.split(marks, ""), lambda line, mark: F.when(F.coalesce(mark, F.lit("0")) != "1", line))
    return F.array_join(F.filter(kept, lambda line: line.isNotNull()), "\n")


def drop_repeated_lines(documents: DataFrame, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, and
    ``n_lines_removed`` as the last column.

    NULL and empty texts and rows without ``doc_id`` stay as they are.  Rows
    that share a ``doc_id`` must be equal; each of them is treated alike.  A
    text that only repeats earlier ones becomes empty.  Columns of the input
    named ``n_lines_removed`` are replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "n_lines_removed"]
    repeats = repeated_lines(documents.select("doc_id", "text"), long_line_words)
    repeats = repeats.select(F.col("doc_id").alias("__doc"), F.col("removed").alias("__removed"))
    rows = documents.select(*columns).join(repeats, F.col("doc_id") == F.col("__doc"), "left")
    removed = F.col("__removed")
    cut = F.when(removed.isNull(), F.col("text")).otherwise(let(removed, lambda r: _without(F.col("text"), r)))
    return rows.select(
        *[cut.alias(c) if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size(removed), F.lit(0)).alias("n_lines_removed"),
    )
