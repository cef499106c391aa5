"""Spelling variants: words that differ by one character from a far more frequent one.

One error falls into one half of a word, so the other half is found as it stands.
A search therefore matches one half exactly in an FM-index of the vocabulary and
goes on across the other half, where it may insert, delete or replace one
character.  The second search does the same from the other end, in an index of the
reversed words.

Near words share their last or their first ``HALF`` characters.  These decide which
words meet in one index, and an ending that fills more than one is dealt out over
several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import lower_ascii, split_words
from vaxatlas.sources.storage import saved

#: Characters of the shorter half of the shortest word.
HALF = 3
LEAST_CHARS = 2 * HALF
LEAST_COUNT = 5
#: How many times as frequent as its variants a form is.
FACTOR = 5
#: Characters in one index, about.
INDEX = 400_000
#: States that a search extends at a time.
STATES = 1 << 20

#: Characters between words of Latin letters.
NOT_LATIN = "[^A-Za-z\\u00C0-\\u00FF]+"


def latin_words(text: Column) -> Column:
    """The text's runs of Latin letters, with only A to Z lower-cased."""
    return split_words(lower_ascii(text), NOT_LATIN)


def count_words(words: DataFrame, chars: int = LEAST_CHARS, count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words with at least ``chars`` characters and ``count`` rows."""
    counts = words.where(F.char_length("word") >= chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= count)


class Index:
    """An FM-index of distinct words, each between two delimiters.

    A match is an interval of the sorted suffixes.  ``extend`` puts a symbol in
    front of it.
    """

    def __init__(self, words: list[str], alphabet: np.ndarray) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        self.order = np.array(order)
        self.starts_with_delimiter = len(words) + 1
        letters = np.searchsorted(alphabet, _letters("".join([words[i] for i in order]))) + 1
        ends = np.cumsum([len(words[i]) for i in order])
        text = np.insert(letters, np.append(0, ends), 0)
        # In sorted order the delimiters are sorted by what follows them; the last one comes first.
        delimiters = np.flatnonzero(text == 0)
        rank = text + len(delimiters)
        rank[delimiters] = np.append(np.arange(1, len(delimiters)), 0)
        width = 1
        while True:
            keys = rank.astype(np.int64) * (len(text) + len(alphabet) + 2) + np.roll(rank, -width)
            suffixes = np.argsort(keys, kind="stable")
            new = np.append(0, np.cumsum(np.diff(keys[suffixes]) != 0))
            rank[suffixes] = new
            if new[-1] == len(text) - 1:
                break
            width *= 2
        self.size = len(text)
        self.before = np.sort(text[suffixes - 1].astype(np.int64) * (self.size + 1) + np.arange(self.size))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = symbols.astype(np.int64) * (self.size + 1)
        return np.searchsorted(self.before, at + low), np.searchsorted(self.before, at + high)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def search(index: Index, alphabet: np.ndarray, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of places in ``words`` and in the index: words one
    error apart whose last ``exact`` characters are the same."""
    lengths = np.array(list(map(len, words)))
    text = np.searchsorted(alphabet, _letters("".join(words))) + 1
    ends = np.cumsum(lengths)
    every = np.arange(1, len(alphabet) + 1)
    symbol = lambda q, i: np.where(i < lengths[q], text[np.maximum(ends[q] - 1 - i, 0)], 0)

    def alive(low: np.ndarray, high: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
        kept = low < high
        return [x[kept] for x in (*more, low, high)]

    # Without an error yet: query and interval, all with ``i`` characters matched.
    q = np.arange(len(words))
    low, high = np.zeros(len(q), np.int64), np.full(len(q), index.starts_with_delimiter)
    one = [np.zeros(0, np.int64)] * 4  # with one error: query, characters matched, interval
    found, i = [], 0
    while len(q) or len(one[0]):
        # With its error made, a query has to match to the delimiter in front.
        oq, oi, olow, ohigh = one
        nlow, nhigh = index.extend(symbol(oq, oi), olow, ohigh)
        over = (oi == lengths[oq]) & (nlow < nhigh)
        found.append((oq[over], index.order[nlow[over] - 1]))
        states = [alive(nlow, nhigh, oq, oi + 1)]
        states[0] = [x[states[0][1] <= lengths[states[0][0]]] for x in states[0]]

        errs = i >= exact[q]
        eq, elow, ehigh = q[errs], low[errs], high[errs]
        rq, symbols = np.repeat(eq, len(every)), np.tile(every, len(eq))
        rlow, rhigh = index.extend(symbols, np.repeat(elow, len(every)), np.repeat(ehigh, len(every)))
        rq, symbols, rlow, rhigh = alive(rlow, rhigh, rq, symbols)
        states.append([rq, np.full(len(rq), i), rlow, rhigh])  # inserted
        other = (symbols != symbol(rq, i)) & (i < lengths[rq])
        states.append([rq[other], np.full(other.sum(), i + 1), rlow[other], rhigh[other]])  # replaced
        inside = i < lengths[eq]
        states.append([eq[inside], np.full(inside.sum(), i + 1), elow[inside], ehigh[inside]])  # deleted
        one = [np.concatenate(x) for x in zip(*states, strict=True)]

        inside = i < lengths[q]
        q, low, high = q[inside], low[inside], high[inside]
        q, low, high = alive(*index.extend(symbol(q, i), low, high), q)
        i += 1
    pairs = np.unique(np.concatenate([a * (len(index.order) + 1) + b for a, b in found])) if found else np.zeros(0, np.int64)
    return pairs // (len(index.order) + 1), pairs % (len(index.order) + 1)


def _search_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) for the queries and the indexed words of one bucket."""
    indexed, asked = rows[rows["indexed"]], rows[~rows["indexed"]]
    words = lambda rows, at: pd.Series(rows["word"].to_numpy(object)[at], dtype=object)
    if indexed.empty or asked.empty:
        return pd.DataFrame({"word": words(asked, slice(0)), "near": words(asked, slice(0)), "near_n": np.zeros(0, np.int64)})
    alphabet = np.unique(_letters("".join(rows["spelt"])))
    index = Index(indexed["spelt"].tolist(), alphabet)
    lengths = asked["spelt"].str.len()
    exact = np.where(asked["reversed"], lengths // 2, lengths - lengths // 2)
    step, found = max(1, STATES // (len(alphabet) + 1)), []
    for at in range(0, len(asked), step):
        a, b = search(index, alphabet, asked["spelt"].iloc[at : at + step].tolist(), exact[at : at + step])
        found.append((a + at, b))
    a, b = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"word": words(asked, a), "near": words(indexed, b), "near_n": indexed["n"].to_numpy()[b]})


def near_words(vocabulary: DataFrame, size: int = INDEX) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that
    differ by exactly one inserted, deleted or replaced character, both ways.

    Words must be distinct and have at least ``LEAST_CHARS`` characters.  An index
    holds about ``size`` characters.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("reversed"), spelt.alias("spelt")) for side, spelt in ((False, F.col("word")), (True, F.reverse("word")))]))
    rows = vocabulary.select("word", "n", sides.alias("side")).select("word", "n", "side.*", F.substring("side.spelt", -HALF, HALF).alias("ending"))
    sizes = rows.groupBy("reversed", "ending").agg(F.sum(F.char_length("word") + 1).alias("chars"))
    sizes = saved(sizes, "endings")
    buckets = 1 + (sizes.agg(F.sum("chars")).first()[0] or 0) // size
    parts = F.ceil(F.col("chars") / size).cast("int")
    # Rare endings share a bucket; a frequent one has one for every two of its parts.
    rows = rows.join(sizes.select("reversed", "ending", parts.alias("parts")), ["reversed", "ending"])
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = rows.select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("indexed"))
    pair = [F.when(F.col("indexed"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own"))]
    shared = F.xxhash64("reversed", F.pmod(F.xxhash64("ending"), F.lit(buckets)))
    bucket = F.when(F.col("parts") == 1, shared).otherwise(F.xxhash64("reversed", "ending", *pair))
    rows = dealt.select(bucket.alias("bucket"), "word", "n", "spelt", "reversed", "indexed")
    pairs = rows.groupBy("bucket").applyInPandas(_search_bucket, "word string, near string, near_n long")
    return pairs.distinct()


def group_variants(vocabulary: DataFrame, factor: int = FACTOR, size: int = INDEX) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (word, n, ...).

    ``form`` is the most frequent of the words near it, the first in code-point
    order among ties, if it is at least ``factor`` times as frequent as the word;
    else NULL, like its frequency ``form_n``.  ``root`` is where following forms
    ends, the word itself if it has none.  ``n_near`` counts the near words.

    Shorter words than ``LEAST_CHARS`` and NULL are left out.  Of repeated words
    the counts are added; other columns are ignored.
    """
    words = vocabulary.where(F.char_length("word") >= LEAST_CHARS).groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words, size).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.rank") >= factor * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    forms = saved(forms, "forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").head(1):
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
