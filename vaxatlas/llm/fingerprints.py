"""Document fingerprints by I-Match with several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: frequent words say nothing about a text, and rare ones are often typing
errors.  A text's distinct lexicon terms are sorted and hashed, once for each of
several random subsets of the lexicon; an edit changes only the hashes of the
subsets that hold a changed term.

The lexicon is cut at random into 1, 2, 4, ... parts, the first ``SUBSETS`` of
which serve as subsets.  A text uses the two finest cuts that leave about
``TERMS_LEFT`` of its terms in a part, so short and long texts stand edits
equally well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import PUNCTUATION, let, lower_ascii, split_words
from vaxatlas.sources.storage import saved

#: Least and greatest share of the documents that hold a lexicon term.  The
#: least one bounds the lexicon: documents with w distinct words on average have
#: at most w / LEAST_SHARE words that frequent, however many documents there are.
LEAST_SHARE, MOST_SHARE = 0.002, 0.1
SUBSETS = 16
TERMS_LEFT = 1.5
#: Cells of the lexicon's table for each term.
CELLS = 3


def terms(text: Column) -> Column:
    """Hashes of the text's distinct words, A to Z lower-cased."""
    return F.transform(F.array_distinct(split_words(lower_ascii(text), PUNCTUATION)), lambda w: F.xxhash64(w))


@dataclass(frozen=True)
class Lexicon:
    """The chosen terms as a table of one row: an array of ``size`` cells."""

    cells: DataFrame
    size: int


def _places(term: int, cells: int) -> tuple[int, int]:
    """The two cells that may hold ``term``; ``cells`` is a power of 2."""
    return term & (cells - 1), (term >> 32) & (cells - 1)


def lexicon_table(terms: list[int]) -> list[int | None]:
    """Every term in one of its two cells; a term moves on when another takes its cell."""
    size = 1 << max(1, len(terms) * CELLS - 1).bit_length()
    while True:
        cells: list[int | None] = [None] * size
        for term in terms:
            at = _places(term, size)[0]
            for _ in range(100):
                term, cells[at] = cells[at], term
                if term is None:
                    break
                first, second = _places(term, size)
                at = second if at == first else first
            else:
                break
        else:
            return cells
        size *= 2


def fit_lexicon(documents: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Lexicon:
    """All terms whose share of the documents lies from ``least`` to ``most``.

    Document frequencies are counted over all of ``documents``.
    """
    rows = documents.count()
    counts = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2, least * rows), max(2, most * rows)))
    cells = lexicon_table(sorted(row.term for row in band.select("term").collect()))  # bounded by LEAST_SHARE
    return Lexicon(saved(documents.sparkSession.createDataFrame([(cells,)], "cells array<long>"), "lexicon"), len(cells))


def _short(chosen: Column) -> Column:
    """32 bits of the hash of sorted terms, or a dash for none."""
    return F.when(F.size(chosen) > 0, F.substring(F.lpad(F.hex(F.xxhash64(chosen)), 16, "0"), 9, 8)).otherwise("-")


def add_fingerprint(rows: DataFrame, text: Column, name: str, lexicon: Lexicon) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` as column ``name``: its density and two
    hashes per subset.

    Equal texts have equal fingerprints.  A text without lexicon terms is
    fingerprinted by all of its words.  Texts without words share one
    fingerprint, also with NULL.
    """

    def known(term: Column) -> Column:
        # The cells stand here once, so Spark never copies the table into rows.
        places = F.array(term, F.shiftright(term, 32))
        return F.exists(places, lambda at: F.coalesce(F.get(F.col("_cells"), F.pmod(at, F.lit(lexicon.size)).cast("int")) == term, F.lit(False)))

    def hashes(chosen: Column) -> Column:
        density = F.greatest(F.lit(0), F.floor(F.log2(F.size(chosen) / TERMS_LEFT))).cast("int")
        return let(density, lambda at: let(F.pow(F.lit(2), at).cast("long"), lambda parts: drawn(chosen, at, parts)))

    def drawn(chosen: Column, at: Column, parts: Column) -> Column:
        """Terms fall into ``parts`` random parts of the lexicon, the first of which are
        the subsets; half of each is its subset at the next density."""
        some = F.filter(chosen, lambda t: F.pmod(t, parts) < SUBSETS)
        numbers = F.sequence(F.lit(0).cast("long"), F.least(parts, F.lit(SUBSETS)) - 1)

        def subsets(terms_left: Column) -> Column:
            dense = F.transform(numbers, lambda i: F.filter(terms_left, lambda t: F.pmod(t, parts) == i))
            return let(dense, lambda d: F.concat_ws(",", at, F.transform(d, _short), F.transform(d, half)))

        def half(subset: Column, i: Column) -> Column:
            return _short(F.filter(subset, lambda t: F.pmod(t, parts * 2) == i))

        return let(some, subsets)

    def choose(all_terms: Column) -> Column:
        banded = F.filter(all_terms, known)
        return let(banded, lambda b: let(F.array_sort(F.when(F.size(b) > 0, b).otherwise(all_terms)), hashes))

    found = rows.withColumn("_cells", lexicon.cells.scalar()).withColumn(name, let(terms(text), choose))
    return found.drop("_cells")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among two fingerprints' common densities, 0 to 1.

    Subsets without terms on both sides don't count.
    """

    def compare(x: Column, y: Column) -> Column:
        half = lambda h: (F.size(h) - 1) / 2
        step = y[0].cast("int") - x[0].cast("int")
        near = F.abs(step) <= 1
        # The coarser cut's finer half meets the finer cut's coarser half.
        skip = lambda h, coarser: F.when(coarser, half(h)).otherwise(0).cast("int") + 2
        width = lambda h: F.when(near, F.when(step == 0, F.size(h) - 1).otherwise(half(h))).otherwise(0).cast("int")
        pairs = F.zip_with(
            F.slice(x, skip(x, step == 1), width(x)),
            F.slice(y, skip(y, step == -1), width(y)),
            lambda p, q: F.when(p.isNull() | q.isNull() | ((p == "-") & (q == "-")), None).otherwise(p == q),
        )
        told = F.filter(pairs, lambda same: same.isNotNull())
        return F.when(F.size(told) > 0, F.size(F.filter(told, lambda same: same)) / F.size(told)).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(let(F.split(a, ","), lambda x: let(F.split(b, ","), lambda y: compare(x, y))))
