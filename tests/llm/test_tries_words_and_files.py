"""Conversation tries, spelling variants and token files on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaxatlas.llm import list_ranking, prefix_trie, queries, range_coder, spelling, token_files
from vaxatlas.sources.storage import new_folder

TURNS = "conv_id long, turn long, role string, text string, depth string"


def test_long_lists_are_ranked_in_rounds(spark):
    items = list(range(3000))
    random.Random(1).shuffle(items)
    links = spark.createDataFrame(list(zip(items, [None, *items[:-1]], strict=True)), "item long, before long")
    ranked = {r["item"]: r["position"] for r in list_ranking.rank_list(links, short=100).collect()}
    assert ranked == {item: i for i, item in enumerate(items)}
    assert list_ranking.rank_list(links.limit(0)).count() == 0


def expected_trie(turns, more=()):
    """(conv_id, depth, parent, n_convs, n_children, n_leaves, saved) by recursion."""
    talks = {c: [] for c in more}
    for c, turn, role, text, _ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    out = set()

    def visit(members, depth, parent, last):
        parts = {}
        for c in members:
            if len(talks[c]) > depth:
                parts.setdefault(talks[c][depth], []).append(c)
        below = [visit(m, depth + 1, min(members), key[1]) for key, m in parts.items()]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members) - 1) * len(last)
        out.add((min(members), depth, parent, len(members), len(parts), leaves, saved))
        return leaves, saved

    if talks:
        visit(list(talks), 0, None, "")
    return out


@pytest.mark.parametrize("short", [10, 10_000])
def test_trie_matches_recursion(spark, short):
    draw = random.Random(2)
    turns = [(c, t, draw.choice(["user", None]), draw.choice(["yes", "no", "", None, "é" * 9]), "x") for c in range(80) for t in range(c % 7)]
    turns += [(200, None, "user", "first", "x"), (200, 0, "user", "yes", "x"), (200, 0, "user", "yes", "x"), (None, 0, "user", "lost", "x")]
    turns += [(300 + i, 0, "user", "hot", "x") for i in range(60)]  # one opening for a third of all
    conversations = [(c,) for c in {t[0] for t in turns} | {0, 7, 900}]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(conversations, "conv_id long"), short)
    got = {tuple(r) for r in nodes.drop("node").collect()}
    assert got == expected_trie(turns, [0, 7, 900])
    depth = {r.node: r.depth for r in nodes.collect()}
    assert {r.conv_id: depth[r.node] for r in ends.collect()} == {c: sum(t[0] == c for t in turns) for (c,) in conversations if c is not None}


def test_trie_of_one_long_conversation_and_of_none(spark):
    turns = spark.range(5000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("again").alias("text"))
    nodes, _ = prefix_trie.prefix_trie(turns, short=1000)
    assert nodes.agg(F.count("*"), F.max("depth"), F.max("n_leaves"), F.sum("saved_chars")).first()[:] == (5001, 5000, 1, 0)
    assert prefix_trie.prefix_trie(turns.limit(0))[0].count() == 0


def apart_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("size", [300, 100_000])
def test_near_words_match_brute_force(spark, monkeypatch, size):
    """Few letters make many near words; small indexes deal frequent endings out."""
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(500)} | {"x" * 3000, "x" * 2999, "日本語日本語", "日本語日本誤"})
    vocabulary = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    got = {(r.word, r.near) for r in spelling.near_words(vocabulary, size).collect()}
    bucket = pd.DataFrame([(w, 1, w, False, i) for w in words for i in (True, False)], columns=["word", "n", "spelt", "reversed", "indexed"])
    every = spelling._search_bucket(bucket)
    monkeypatch.setattr(spelling, "STATES", 100)
    assert set(map(tuple, spelling._search_bucket(bucket).values)) == set(map(tuple, every.values))  # few queries at a time
    assert got == {(a, b) for a in words for b in words if apart_by_one(a, b)}


def test_variants_follow_their_forms(spark):
    """Made-up misspellings of misspellings, ties, short words and repeated rows."""
    rows = [("station", 900), ("statiom", 100), ("statinm", 20), ("stations", 100), ("stat", 1), (None, 5), ("lonely word", 3), ("garden", 50), ("barden", 50), ("harden", 4), ("harden", 5)]
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found["statinm"] == ("statiom", "station", 20, 1, 100)
    assert found["statiom"] == ("station", "station", 100, 2, 900)
    assert found["station"] == (None, "station", 900, 2, None)
    assert found["harden"] == ("barden", "barden", 9, 2, 50)
    assert found["garden"] == (None, "garden", 50, 2, None)
    assert len(found) == 8
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 130, 40_000])
@pytest.mark.parametrize("kinds", [1, 3, 49_000])
def test_range_coder_round_trip(n, kinds):
    ids = np.random.default_rng(n).zipf(1.2, n) % kinds
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded, n, int(ids.max(initial=0)) + 1) == ids).all()
    if n > 1000 and kinds == 3:
        assert len(coded) < n / 2


@pytest.mark.parametrize("block", [7, 100, 1 << 20])
def test_documents_span_blocks(block):
    draw = np.random.default_rng(block)
    documents = [(i if i % 5 else None, draw.integers(0, 300, n)) for i, n in enumerate([1, 700, 1, 7, 7, 14, 0, 99, 1])]
    runs = list(token_files.pack_blocks(iter(documents), block, run=200))
    found = [d for r in runs for d in token_files._documents(memoryview(r + b"\n"))]
    assert [d[0] for d in found] == [d[0] for d in documents]
    assert all((a[1] == b[1]).all() and len(a[1]) == len(b[1]) for a, b in zip(found, documents, strict=True))
    damaged = bytearray(runs[0] + b"\n")
    damaged[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.unpack_blocks(memoryview(bytes(damaged))))


def test_token_files_equal_the_tokenizers_library(spark, make_documents, odd_texts):
    texts = [*odd_texts, "a <|endoftext|> b", "<|ENDOFTEXT|>.", "Don't I'LL stop?!", "Ünï,code. İI ſt ß", "same", "same"]
    ids = [3 * i for i in range(len(texts) - 1)] + [0]  # one id twice
    library = Tokenizer.from_file(queries.tokenizer_file())
    want, start = [], 0
    for i, text in sorted(zip(ids, texts, strict=True), key=lambda r: r[0]):
        want.append((i, np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
    folder = new_folder(spark, "token-files")
    token_files.write_tokens(make_documents(texts, ids), folder, queries.tokenizer_file())
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id, bytes(r.ids)) for r in rows) == sorted(want)
    assert [r.doc_id for r in rows] == sorted(ids)
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    empty = new_folder(spark, "token-files")
    token_files.write_tokens(make_documents([]), empty, queries.tokenizer_file())
    assert token_files.read_tokens(spark, empty).count() == 0


def test_token_query_has_lengths_and_checksums(spark, small):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = set(), 0
    for r in spark.read.parquet(str(Path(small, "documents.parquet"))).orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.add((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in queries.token_archive(spark, small).collect()} == want
