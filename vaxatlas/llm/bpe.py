"""Byte-pair encoding and decoding with forced-boundary splitting.

Two neighbouring bytes that never stand side by side inside any vocabulary
token can't be merged, whatever surrounds them, so a text may be cut between
them.  White space and the ends of pre-tokens are such cuts; inside words the
vocabulary itself gives more.  The short fragments repeat all over a corpus:
each is encoded once per worker, and a text's ids are its fragments' ids in
order.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing BPE model with a
word-end suffix.  It is read once on the driver and broadcast.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxatlas.llm.shared import text_chunks
from vaxatlas.sources.storage import saved

#: Words, and fragments of new words, that a worker remembers at most, about 300 bytes each.
WORDS, FRAGMENTS = 400_000, 100_000
#: Seconds after which a worker forgets an encoder that it no longer uses.
REST = 5
#: Characters from which a fragment's pairs are kept in a heap.
LONG = 200


def byte_letters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the
    next free character from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Cache(dict):
    """Computes missing values; starts again when full, so memory is bounded."""

    def __init__(self, compute, limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


@dataclass
class Vocabulary:
    """Ids, merge ranks and forced boundaries of one vocabulary file."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    special: dict[str, int]
    pattern: str
    suffix: str
    joined: set[tuple[str, str]] = field(default_factory=set)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read the file at ``path``, from any file system Spark can read."""
        text = spark.read.text(path, wholetext=True).first()[0]
        spec = json.loads(text)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        suffix = model["end_of_word_suffix"]
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        tokens = (t.removesuffix(suffix) for t in model["vocab"])
        return cls(
            ids=model["vocab"],
            ranks={pair: rank for rank, pair in enumerate(merges)},
            special={t["content"]: t["id"] for t in spec["added_tokens"]},
            pattern=split["pattern"]["Regex"],
            suffix=suffix,
            joined={pair for t in tokens for pair in zip(t, t[1:], strict=False)},
        )


class Encoder:
    """Encodes texts with one vocabulary; lives as long as its Python worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.v = vocabulary
        self.letters = byte_letters()
        self.words = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.fragments = Cache(self._merge, FRAGMENTS)
        self.known = Cache(self._word, WORDS)

    def _merge(self, fragment: tuple[str, bool]) -> tuple[int, ...]:
        """Join the lowest-ranked pair of neighbours, leftmost first, until none is left."""
        text, ends_word = fragment
        parts = list(text)
        if ends_word:
            parts[-1] += self.v.suffix
        if len(parts) > LONG:
            return tuple([self.v.ids[p] for p in self._merge_long(parts) if p in self.v.ids])
        rank, never = self.v.ranks.get, len(self.v.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return tuple([self.v.ids[p] for p in parts if p in self.v.ids])

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same with the pairs in a heap, for fragments that scanning is too slow for."""
        rank, end = self.v.ranks.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(end - 1) if (r := rank((parts[i], parts[i + 1]))) is not None]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two has been joined to another part since
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := rank((parts[a], parts[b]))) is not None:
                    heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p]

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-token: those of the fragments between its cuts."""
        text = "".join([self.letters[b] for b in word.encode()])
        cuts = [i for i, pair in enumerate(zip(text, text[1:], strict=False), 1) if pair not in self.v.joined]
        if not cuts:
            return self._merge((text, True))
        starts = [0, *cuts]
        ids = [self.fragments[text[a:b], False] for a, b in zip(starts, cuts, strict=False)]
        return tuple(chain(*ids, self.fragments[text[starts[-1] :], True]))

    def _plain(self, text: str) -> Iterator[tuple[int, ...]]:
        if not text.isascii():
            # Lower-casing goes by single characters, so a sigma never takes its final form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return map(self.known.__getitem__, self.words.findall(text.lower()))

    def encode(self, text: str) -> np.ndarray:
        parts = self.special.split(text) if "<|" in text else [text]
        ids = chain.from_iterable(
            [(self.v.special[part],)] if i % 2 else self._plain(part) for i, part in enumerate(parts)
        )
        return np.fromiter(chain.from_iterable(ids), np.int32)


#: The encoder that this Python worker used last, and what will drop it.
_LATEST: list[Encoder] = []
_DROPS: list[Timer] = []


def _drop_later() -> None:
    """Workers also serve other jobs, so an encoder that rests gives its memory back."""
    drop = Timer(REST, _LATEST.clear)
    drop.daemon = True
    drop.start()
    _DROPS.append(drop)


def _encoder(vocabulary: Vocabulary) -> Encoder:
    while _DROPS:
        _DROPS.pop().cancel()
    if not _LATEST or _LATEST[0].v is not vocabulary:
        _LATEST.clear()  # before the next one takes up memory
        _LATEST.append(Encoder(vocabulary))
    return _LATEST[0]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text, ...).

    Strings of special tokens in a text become those tokens.  A NULL or empty
    text has no ids.  Repeated rows are encoded each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at, texts in text_chunks(batch):
                ids = [encoder.encode(x.decode()) for x in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(ids)), lists], ["doc_id", "ids"])
        _drop_later()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, decoded): the tokens' strings joined by single spaces, as a
    vocabulary without a decoder of its own defines it.  Ids outside the
    vocabulary are left out; NULL or no ids give an empty string.

    Spark looks the strings up itself: a second Python step would double the
    workers that each executor keeps, and each of them comes to hold an encoder.
    """
    strings = {i: token for token, i in (vocabulary.ids | vocabulary.special).items()}
    table = [strings.get(i) or None for i in range(max(strings, default=-1) + 1)]
    # As JSON, since Spark starts Python workers to convert a local list.
    listed = F.from_json(F.lit(json.dumps(table)), "array<string>").alias("tokens")
    tokens = saved(encoded.sparkSession.range(1).select(listed), "tokens")
    rows = encoded.select("doc_id", "ids", tokens.scalar().alias("_tokens"))
    texts = F.array_join(F.transform("ids", lambda i: F.get("_tokens", i)), " ")
    return rows.select("doc_id", "ids", F.coalesce(texts, F.lit("")).alias("decoded"))
