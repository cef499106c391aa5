"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its distinct word shingles, and every document carries
its minwise tokens: for each of ``TOKENS`` random orders, the first of its
shingles.  Several independent trees branch all documents by these tokens, one
more token per level, until a node is small.  Similar documents choose the same
path with a probability that their similarity sets, so enough trees bring
nearly every similar pair together in some small node.  The deeper the trees get,
the more of them that takes: documents in deep nodes get further trees, with
fresh tokens, until ``RECALL`` is met or comparing them all costs no more.

Small nodes are compared exhaustively by their tokens.  Documents that this
joins form a candidate group, and all links inside it are confirmed on the full
shingle sets.  Groups too large for one task are branched again, and confirmed
node by node.  Where a few long documents are too large for one task, Spark
counts the shingles that each two of them share.

Documents with equal sets are one from the start, so copies cost nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.components import connected
from vaxatlas.llm.shared import text_chunks
from vaxatlas.sources.storage import saved

SHINGLE = 5
SIMILARITY = 80  # percent
TOKENS = 64
TREES = 16  # in each round
#: Least chance that two documents just similar enough meet in some node.
RECALL = 0.95
FIRST_LEVEL = 2  # tokens of the shortest path
#: Largest node that is compared by tokens, in documents.
NODE = 1024
#: Largest group or node that is confirmed in one task: shingles, and ``EACH`` more for every document.
CELL, EACH = 2_000_000, 500
#: Nodes of so few documents are never split, however long the texts.
FEW = 8
#: Share of equal tokens from which a pair is a candidate: four standard errors below the similarity.
CANDIDATE = 0.6

_RANDOM = np.random.default_rng(20)
_draw = lambda n: _RANDOM.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
LETTERS, PLACES, ORDERS, (BASE, MIX) = _draw(256), _draw(64), _draw(TOKENS), _draw(2)
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STEP = 1 << 14


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over its characters, taken from
    running sums over the whole text."""
    letters = np.frombuffer(text.lower(), np.uint8)
    white = WHITE[letters]
    starts = np.flatnonzero(~white & np.append(True, white[:-1])) if len(letters) else np.zeros(0, int)
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(letters))
    first = np.zeros(len(letters), np.int64)
    first[starts] = starts
    place = np.where(white, 0, at - np.maximum.accumulate(first))
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE))
    return _mixed(np.add.reduceat(np.where(white, np.uint64(0), LETTERS[letters] * powers[place]), starts))


def shingle_set(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter
    text is one run, and a text without words has none."""
    words = _word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    runs = sum(words[i : i + count] * PLACES[i] for i in range(size)) + np.uint64(size)
    return np.unique(_mixed(runs))


def minwise_tokens(shingles: np.ndarray, orders: np.ndarray = ORDERS) -> np.ndarray:
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), STEP):
        least = np.minimum(least, (shingles[at : at + STEP] * orders[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def describe(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, tokens) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch):
                sets = [shingle_set(x, size) for x in texts]
                columns = [
                    batch.column("doc_id").slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([minwise_tokens(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, tokens binary")


def _place(tree, level: int):
    """Which token a tree branches by at a level: each tree uses all of them, in
    an order of its own."""
    return (tree + TREES * level + 5 * (level // (TOKENS // TREES))) % TOKENS


def _token(tree: Column, level: int) -> Column:
    return F.substring("tokens", _place(tree, level) * 4 + 1, F.lit(4))


@cache
def _missed() -> list[float]:
    """By depth: the share of pairs just similar enough that part earlier in all
    trees of a round, from simulated tokens."""
    same = np.random.default_rng(21).random((10_000, TOKENS)) < SIMILARITY / 100
    paths = [same[:, [_place(tree, i) for i in range(TOKENS)]] for tree in range(TREES)]
    longest = np.max([np.logical_and.accumulate(p, axis=1).sum(axis=1) for p in paths], axis=0)
    return [float(np.mean(longest < depth)) for depth in range(TOKENS + 1)]


def branch(documents: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """(node, doc_id, size) of the smallest trees whose leaves weigh up to
    ``limit`` or hold a few documents, ``size`` being the leaf's weight; and a
    row (doc_id) for every level that a document went beyond the first one.

    ``documents`` has doc_id, tokens, weight and part.  Nodes within one part are
    left out: their documents are joined already.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = documents.select("doc_id", "tokens", "weight", "part", trees)
    path = F.xxhash64("tree", *[_token(F.col("tree"), i) for i in range(FIRST_LEVEL)])
    rows, leaves, deep = rows.select("doc_id", "weight", "part", "tree", path.alias("node")), None, None
    for level in range(FIRST_LEVEL, TOKENS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.sum("weight").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"))
        sizes = saved(sizes.where("low < high").drop("low", "high"), "nodes")
        done = (F.col("size") <= limit) | (F.col("n") <= FEW)
        found = rows.join(sizes.where(done), "node").select("node", "doc_id", "size")
        leaves = found if leaves is None else leaves.unionByName(found)
        if level == TOKENS or not sizes.where(~done).head(1):
            break
        deeper = rows.join(sizes.where(~done).select("node"), "node").join(documents.select("doc_id", "tokens"), "doc_id")
        node = F.xxhash64("node", _token(F.col("tree"), level)).alias("node")
        rows = saved(deeper.select("doc_id", "weight", "part", "tree", node), "branches")
        deep = rows.select("doc_id") if deep is None else deep.unionByName(rows.select("doc_id"))
    return leaves, deep


def _all_pairs(documents: DataFrame, blocks: int) -> DataFrame:
    """Nodes like those of ``branch`` in which every two documents meet."""
    own, other = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)), F.col("other")
    rows = documents.select("doc_id", "weight", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    rows = rows.select("doc_id", "weight", F.xxhash64(F.least(own, other), F.greatest(own, other)).alias("node"))
    return rows.join(rows.groupBy("node").agg(F.sum("weight").alias("size")), "node").select("node", "doc_id", "size")


def _joined(documents: DataFrame, limit: int, link: Callable, fresh: Callable) -> DataFrame:
    """The links (a, b) that ``link`` finds in nodes where similar documents meet.

    ``documents`` has doc_id, tokens, weight and part, and documents with equal tokens
    are of one part; ``fresh`` gives them new tokens for every further round of trees.
    """
    rows, links = documents.withColumn("missed", F.lit(1.0)), None
    tied = documents.where("doc_id != part").select(F.col("doc_id").alias("a"), F.col("part").alias("b"))
    for trees in count(TREES, TREES):
        leaves, deep = branch(rows, limit)
        found = saved(link(leaves), "found-links")
        links = found if links is None else links.unionByName(found)
        if deep is None:
            return links
        depth = F.ceil(FIRST_LEVEL + F.col("count") / TREES).cast("int")
        missed = F.col("missed") * F.array(*map(F.lit, _missed()))[depth]
        left = rows.join(deep.groupBy("doc_id").count(), "doc_id").select("doc_id", "weight", missed.alias("missed"))
        left = saved(left.where(F.col("missed") > 1 - RECALL), "unmet")
        blocks = math.ceil(4 * (left.agg(F.sum("weight")).first()[0] or 0) / limit)
        if blocks <= trees:  # each document would be in as many nodes as the trees had
            return links.unionByName(link(_all_pairs(left, blocks))) if blocks else links
        parts = connected(links.unionByName(tied)).withColumnRenamed("member", "doc_id")
        rows = fresh(left.select("doc_id"), trees).join(left, "doc_id").join(parts, "doc_id", "left")
        rows = saved(rows.withColumn("part", F.coalesce("component", "doc_id")).drop("component"), "fresh-tokens")


def _stars(linked: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each component of a symmetric matrix of links, as links to its first id."""
    left = np.ones(len(ids), bool)
    for i in range(len(ids)):
        if left[i]:
            left[i], edge = False, np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[edge] = False
                yield from ((int(ids[j]), int(ids[i])) for j in edge)


def _alike_tokens(members: list[dict]) -> np.ndarray:
    tokens = np.array([np.frombuffer(m["data"], np.uint32) for m in members])
    same = np.zeros((len(members),) * 2, np.uint8)
    for column in tokens.T:
        same += column[:, None] == column
    return same >= CANDIDATE * TOKENS


def _alike_sets(members: list[dict]) -> np.ndarray:
    """Exact: counts the common shingles of each member with all others."""
    sets = [np.frombuffer(m["data"], np.uint64) for m in members]
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    ends, owners = np.cumsum(counts), owner[order]
    linked = np.zeros((len(sets),) * 2, bool)
    for i, mine in enumerate(np.split(which, np.cumsum(sizes)[:-1])):
        shared = mine[counts[mine] > 1]
        both = np.zeros(len(sets), np.int64)
        if len(shared):
            width = counts[shared]
            at = np.repeat(ends[shared] - np.cumsum(width), width) + np.arange(width.sum())
            both = np.bincount(owners[at], minlength=len(sets))
        linked[i] = 100 * both >= SIMILARITY * (sizes[i] + sizes - both)
    return linked


def _linked(groups: DataFrame, alike) -> DataFrame:
    """(a, b) links that join the similar members of each row's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column("members"):
                members = sorted(group.as_py(), key=lambda m: m["doc_id"])
                links += _stars(alike(members), np.array([m["doc_id"] for m in members]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.select("members").mapInArrow(run, "a long, b long")


def _candidates(heads: DataFrame, fresh: Callable) -> DataFrame:
    """(member, component) of the groups that token comparisons join."""

    def link(leaves: DataFrame) -> DataFrame:
        # Trees often gather the same documents; equal nodes are compared once.
        nodes = leaves.groupBy("node").agg(F.array_sort(F.collect_list("doc_id")).alias("ids")).groupBy("ids").agg(F.min("node").alias("node"))
        members = nodes.select("node", F.explode("ids").alias("doc_id")).join(heads.select("doc_id", F.col("tokens").alias("data")), "doc_id")
        return _linked(members.groupBy("node").agg(F.collect_list(F.struct("doc_id", "data")).alias("members")), _alike_tokens)

    return connected(_joined(heads.select("doc_id", "tokens", F.lit(1).alias("weight"), F.col("doc_id").alias("part")), NODE, link, fresh))


def _cell(kind: int, key: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key")).alias("cell")


def _cells(groups: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(doc_id, cell, size): the documents to confirm together, and their weight;
    and the documents of larger groups, which have to be branched.

    ``groups`` (doc_id, head, component, tokens, weight) fit one cell each; in
    larger ones, documents with equal tokens meet their head.  They are branched
    with it, too, as others may be linked to them alone.  Where they outweigh a
    quarter of a cell, they count only that much, so that their nodes still get
    small, and are marked as ``many``.
    """
    sizes = groups.groupBy("component").agg(F.sum("weight").alias("size"), F.count("*").alias("n"))
    sized = saved(groups.join(sizes, "component"), "groups")
    whole = (F.col("size") <= CELL) | (F.col("n") <= FEW)
    small = sized.where(whole).select("doc_id", _cell(0, "component"), "size")
    large = sized.where(~whole)
    if not large.head(1):
        return small, None
    # Texts with equal tokens are about equally long.
    pairs = large.where("doc_id != head").select(F.explode(F.array("doc_id", "head")).alias("id"), _cell(2, "doc_id"), (2 * F.col("weight")).alias("size"))
    twins = large.groupBy("head").agg(F.sum("weight").alias("all"))
    much = F.col("all") > CELL / 4
    counted = F.when(much, F.ceil(F.col("weight") * (CELL / 4) / F.col("all"))).otherwise(F.col("weight"))
    branched = large.join(twins, "head").select(
        "doc_id", "tokens", counted.alias("weight"), F.col("head").alias("part"), F.when(much & (F.col("doc_id") != F.col("head")), F.col("weight")).alias("many")
    )
    return small.unionByName(pairs.withColumnRenamed("id", "doc_id")), saved(branched, "branched")


def _sliced(leaves: DataFrame, many: DataFrame) -> DataFrame:
    """``leaves`` in which documents marked as ``many`` (doc_id, many) are dealt out over
    nodes of their own, each with all the others.

    Those with equal tokens need not meet, being linked to their head already.
    """
    rows = leaves.join(many, "doc_id", "left")
    slices = rows.groupBy("node").agg(F.ceil(2 * F.sum("many") / CELL).alias("slices")).where("slices > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices"))
    every = F.when(F.col("many").isNull(), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).otherwise(F.array(own))
    dealt = rows.join(slices, "node", "left").select("node", "doc_id", "size", F.explode(F.coalesce(every, F.array(F.lit(0).cast("long")))).alias("slice"))
    return dealt.select(F.xxhash64("node", "slice").alias("node"), "doc_id", "size")


def _sets(rows: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch):
                sets = pa.array([shingle_set(x, size).tobytes() for x in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), sets], ["doc_id", "data"])

    return rows.select("doc_id", "text").mapInArrow(run, "doc_id long, data binary")


def _long_links(texts: DataFrame, cells: DataFrame, weights: DataFrame, size: int) -> DataFrame:
    """(a, b) links between the documents of each of ``cells``, exact like those
    within one task; no task holds two documents' sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk in text_chunks(batch):
                for i, text in enumerate(chunk, at):
                    found = shingle_set(text, size).view(np.int64)
                    for k in range(0, len(found), STEP):
                        part = found[k : k + STEP]
                        ends = [pa.array(np.full(len(part), batch.column(c)[i].as_py())) for c in ("a", "b", "doc_id")]
                        yield pa.RecordBatch.from_arrays([*ends, pa.array(part)], ["a", "b", "doc_id", "shingle"])

    members = cells.join(weights.select("doc_id", (F.col("weight") - EACH).alias("n")), "doc_id")
    first, second = (members.select("cell", F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    near = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    pairs = saved(first.join(second, "cell").where((F.col("a") < F.col("b")) & near).drop("cell").distinct(), "long-pairs")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    shingles = texts.join(ends, "doc_id").select("a", "b", "doc_id", "text").mapInArrow(run, "a long, b long, doc_id long, shingle long")
    shared = shingles.groupBy("a", "b", "shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    both = shared.groupBy("a", "b").agg(F.count("*").alias("both"))
    return pairs.join(both, ["a", "b"]).where(100 * F.col("both") >= SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def near_duplicates(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked if their sets of ``size``-word shingles (white space
    between words, A to Z lower-cased) have a Jaccard similarity of at least 0.8.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    marks that document.  Texts without words, and NULL, are linked with
    nothing.  ``doc_id`` must be a whole number; rows that share one are the same
    document.  Other columns are ignored.
    """
    known = saved(describe(documents, size), "shingle-sets")
    classes = known.where("n_shingles > 0").groupBy("set_id", "tokens", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = saved(classes, "set-classes")
    tied = classes.groupBy("tokens").agg(F.min("first").alias("head"))
    firsts = saved(classes.join(tied, "tokens").select(F.col("first").alias("doc_id"), "head", "tokens", (F.col("n_shingles") + EACH).alias("weight")), "firsts")

    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def fresh(ids: DataFrame, seed: int) -> DataFrame:
        orders = np.random.default_rng([20, seed]).integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, chunk in text_chunks(batch):
                    tokens = pa.array([minwise_tokens(shingle_set(x, size), orders).tobytes() for x in chunk], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(chunk)), tokens], ["doc_id", "tokens"])

        return texts.join(ids, "doc_id").select("doc_id", "text").mapInArrow(run, "doc_id long, tokens binary").dropDuplicates(["doc_id"])

    def confirmed(cells: DataFrame) -> DataFrame:
        cells = saved(cells, "cells")
        fitting, long = cells.where(F.col("size") <= CELL), cells.where(F.col("size") > CELL)
        wanted = fitting.select("doc_id").distinct().hint("shuffle_hash")
        members = _sets(texts.join(wanted, "doc_id"), size).join(fitting.drop("size"), "doc_id")
        full = members.groupBy("cell").agg(F.collect_list(F.struct("doc_id", "data")).alias("members"))
        links = _linked(full, _alike_sets)
        return links.unionByName(_long_links(texts, long, firsts, size)) if long.head(1) else links

    heads = firsts.where("doc_id = head").select("doc_id", "tokens")
    joined = _candidates(heads, fresh).select(F.col("member").alias("head"), "component")
    groups = firsts.join(joined, "head", "left").withColumn("component", F.coalesce("component", "head"))
    shared = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    cells, large = _cells(groups.join(shared, "component"))
    links = confirmed(cells)
    if large is not None:
        many = large.where("many IS NOT NULL").select("doc_id", "many")
        link = lambda leaves: confirmed(_sliced(leaves, many).select("doc_id", _cell(1, "node"), "size"))
        links = links.unionByName(_joined(large.drop("many"), CELL, link, fresh))
    links = connected(links)

    classes = classes.select("set_id", "first").join(links.withColumnRenamed("member", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return known.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
