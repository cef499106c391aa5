"""Licence scan with a positional index of rare words.

Licence notices are known by templates: a phrase with a label.  Each template
is indexed by its words of highest inverse document frequency in the corpus,
with their positions.  A text's words are looked up in the index; where all rare
words of a template stand at their relative positions, the template's words are
verified one by one at that place.

Full licence texts are found the same way, but with names, years and the like
changed.  Their rare words and key phrases need only agree on where the text begins
to within ``SHIFT`` words, and all key phrases must be there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.license_texts import LICENSE_TEXTS, LicenseText
from vaxatlas.llm.shared import PUNCTUATION, let, lower_ascii, split_words

#: The phrases every scan reports the places of, with their labels.
BASE = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Further notices: phrase and label.
NOTICES = (
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("apache license version 2 0", "apache-2.0"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("cc by sa", "cc-by-sa"),
    ("creative commons attribution", "cc-by"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("free and unencumbered software released into the public domain", "unlicense"),
)

RARE_WORDS = 2  # indexed per template
TEXT_WORDS = 6  # indexed per full text, of which one in each pair may be missing
SHIFT = 16


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A to Z lower-cased."""
    return split_words(lower_ascii(text), PUNCTUATION)


def inverse_frequencies(documents: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary``, over all of
    ``documents``; the result is as small as the vocabulary."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = documents.select(F.explode(F.array_intersect(words(F.col("text")), known)).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: -math.log1p(counts.get(w, 0)) for w in vocabulary}


def _posting(text_words: Column, hits: Column, word: str) -> Column:
    return F.filter(hits, lambda i: text_words[i] == word)


def _shifted(places: Column, by: int) -> Column:
    return F.transform(places, lambda i: i - by)


def _places(text_words: Column, hits: Column, phrase: Sequence[str], rare: Sequence[int]) -> Column:
    """Starts of ``phrase``: postings of its rare words, shifted to the start,
    intersected, and verified word by word."""
    postings = [_shifted(_posting(text_words, hits, phrase[at]), at) for at in rare]
    starts = F.filter(reduce(F.array_intersect, postings), lambda s: (s >= 0) & (s + len(phrase) <= F.size(text_words)))
    rest = [k for k in range(len(phrase)) if k not in rare]
    return F.filter(starts, lambda s: reduce(lambda a, k: a & (text_words[s + k] == phrase[k]), rest, F.lit(True)))


def template_words(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def _rarest(phrase: Sequence[str], idf: dict[str, float], count: int) -> list[int]:
    """Places of the phrase's rarest words, each word once, the longer first among ties."""
    first = {w: phrase.index(w) for w in phrase}
    return [first[w] for w in sorted(first, key=lambda w: (-idf[w], -len(w), first[w]))[:count]]


def _text_labels(text_words: Column, texts: Sequence[LicenseText], idf: dict[str, float]) -> Column:
    """Labels of the full texts that ``text_words`` hold, NULL for the others."""
    templates = [template_words(t.text) for t in texts]
    rare = [_rarest(t, idf, TEXT_WORDS) for t in templates]
    phrases = [[p.split() for p in t.key_phrases] for t in texts]
    anchors = [[_rarest(p, idf, RARE_WORDS) for p in ps] for ps in phrases]
    index = {t[k] for t, at in zip(templates, rare, strict=True) for k in at}
    index |= {p[k] for ps, all_at in zip(phrases, anchors, strict=True) for p, at in zip(ps, all_at, strict=True) for k in at}

    def begins(starts: Column) -> Column:
        """Where the text may begin, in steps of ``SHIFT`` words; neighbours count as equal."""
        return F.flatten(F.transform(starts, lambda s: F.array(F.floor(s / SHIFT), F.floor(s / SHIFT) + 1)))

    def found(hits: Column) -> Column:
        labels = []
        for text, template, at, ps, all_at in zip(texts, templates, rare, phrases, anchors, strict=True):
            words_at = [_shifted(_posting(text_words, hits, template[k]), k) for k in at]
            single = [F.concat(*words_at[i : i + 2]) for i in range(0, len(words_at), 2)]
            for p, near in zip(ps, all_at, strict=True):
                offset = next(i for i in range(len(template)) if template[i : i + len(p)] == p)
                single.append(_shifted(_places(text_words, hits, p, near), offset))
            labels.append(F.when(F.size(reduce(F.array_intersect, map(begins, single))) > 0, F.lit(text.label)))
        return F.array(*labels)

    hits = F.filter(F.transform(text_words, lambda w, i: F.when(w.isin(sorted(index)), i)), lambda i: i.isNotNull())
    return let(hits, lambda h: F.when(F.size(h) > 0, found(h)))


def scan_licenses(
    documents: DataFrame,
    base: Sequence[tuple[str, str]] = BASE,
    notices: Sequence[tuple[str, str]] = NOTICES,
    texts: Sequence[LicenseText] = LICENSE_TEXTS,
) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts all places of the ``base`` phrases; ``first_word`` and
    ``last_word`` are their smallest and largest start, in words from 0, or NULL.
    ``labels`` also names the other ``notices`` and the full ``texts`` found.  ``score`` is the share of
    a text's indexed rare words that stand in a verified phrase.  A NULL text is
    an empty one.  Repeated rows are scanned each; other columns are ignored.
    """
    templates = [(phrase.split(), label) for phrase, label in (*base, *notices)]
    vocabulary = sorted({w for phrase, _ in templates for w in phrase} | {w for t in texts for w in template_words(t.text)})
    idf = inverse_frequencies(documents, vocabulary)
    rare = [sorted(range(len(p)), key=lambda k: (-idf[p[k]], k))[:RARE_WORDS] for p, _ in templates]
    index = sorted({phrase[k] for (phrase, _), at in zip(templates, rare, strict=True) for k in at})

    def scan(text_words: Column) -> Column:
        hits = F.filter(
            F.transform(text_words, lambda w, i: F.when(w.isin(index), i)), lambda i: i.isNotNull()
        )

        def report(found: Column) -> Column:
            places = [_places(text_words, found, phrase, at) for (phrase, _), at in zip(templates, rare, strict=True)]
            return F.struct(
                F.size(text_words).cast("long").alias("n_words"), F.size(found).alias("n_rare"), F.array(*places).alias("places"),
                _text_labels(text_words, texts, idf).alias("texts"),
            )

        return let(hits, report)

    rows = documents.select("doc_id", let(words(F.col("text")), scan).alias("r")).select("doc_id", "r.*")
    starts = F.flatten(F.slice("places", 1, len(base)))

    def labels(upto: int, more: Column) -> Column:
        named = F.array(*[F.when(F.size(F.col("places")[i]) > 0, F.lit(templates[i][1])) for i in range(upto)])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.concat(named, more)))), ",")

    none = F.array().cast("array<string>")

    def stood_in(i: int) -> Column:
        return F.flatten(F.transform(F.col("places")[i], lambda s: F.array(*[s + k for k in rare[i]])))

    verified = F.array_distinct(F.flatten(F.array(*map(stood_in, range(len(rare))))))
    return rows.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(len(base), none).alias("base_labels"),
        labels(len(templates), F.coalesce("texts", none)).alias("labels"),
        F.when(F.col("n_rare") > 0, F.size(verified) / F.col("n_rare")).otherwise(0.0).alias("score"),
    )
