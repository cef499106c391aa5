"""A trie of the beginnings that conversations share.

Each distinct sequence of first turns is a node.  Figures of whole subtrees, such
as the text that storing each turn once would save, come from an Euler tour: a
walk around the trie that enters and leaves each node once.  The tour is a linked
list of enter and exit arcs, ranked in parallel.  What a subtree adds up to is the
difference of the running totals where the tour leaves and enters its top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.list_ranking import SHORT, rank_list
from vaxatlas.llm.running import MAX, SUM, XOR, earlier, in_blocks
from vaxatlas.sources.storage import saved

#: Blocks that the tour is cut into for its running totals.
TOUR_BLOCKS = 1024


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn with its depth, the hash (a, b) of all
    turns up to it and that of those before it.

    The hash is the exclusive or of hashes of each turn with its depth, so it is a
    running total like others.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        *[F.xxhash64(F.lit(i), role, text).alias(c) for i, c in enumerate("ab")],
        F.char_length(text).cast("long").alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["turn", "a", "b", "row"]
    rows = earlier(in_blocks(rows, "conv_id", *order), ["conv_id"], order, depth=(SUM, F.lit(1)))
    rows = rows.withColumn("depth", F.col("depth") + 1)
    rows = saved(rows.withColumns({c: F.xxhash64("depth", c) for c in "ab"}), "turn-hashes")
    rows = earlier(rows, ["conv_id"], ["depth"], above_a=(XOR, F.col("a")), above_b=(XOR, F.col("b")))
    rows = rows.withColumns({c: F.col(c).bitwiseXOR(F.col(f"above_{c}")) for c in "ab"})
    return saved(rows.select("conv_id", "depth", "a", "b", "above_a", "above_b", "chars"), "paths")


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tour's links (item, before), an arc being twice the node's number or one
    more where it leaves; and (node, parent_conv_id)."""
    none = F.lit(None).cast("long")
    children = nodes.where("depth > 0").select(F.col("above_a").alias("a"), F.col("above_b").alias("b"), "node", none.alias("parent"), none.alias("parent_conv_id"))
    parents = nodes.select("a", "b", none.alias("node"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent comes before its children, as NULL comes first.
    rows = in_blocks(children.unionByName(parents), "a", "b", "node")
    columns = {"sibling": F.col("node"), "of": F.col("parent"), "of_conv_id": F.col("parent_conv_id")}
    rows = earlier(rows, ["a", "b"], [F.asc_nulls_first("node")], **{name: (MAX, c) for name, c in columns.items()})
    family = saved(rows.where("node IS NOT NULL").select("a", "b", "node", "sibling", "of", F.col("of_conv_id").alias("parent_conv_id")), "family")
    enters = family.select((2 * F.col("node")).alias("item"), F.coalesce(2 * F.col("sibling") + 1, 2 * F.col("of")).alias("before"))
    top = nodes.where("depth = 0").select((2 * F.col("node")).alias("item"), none.alias("before"))
    exits = nodes.select((2 * F.col("node") + 1).alias("item"), F.coalesce(2 * F.col("last_child") + 1, 2 * F.col("node")).alias("before"))
    return enters.unionByName(top).unionByName(exits), family.select("node", "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text, ...) as nodes and endings.

    Nodes: node, conv_id (its smallest member), depth, parent_conv_id, n_convs
    (conversations that begin so), n_children, n_leaves and saved_chars: summed
    over the subtree, the characters of each node's last text times its further
    conversations.  Endings: (conv_id, node), the node at which each conversation
    ends.

    Turns stand in the order of ``turn``, NULL first; of equal ones the order is
    arbitrary, but the same wherever they recur.  A NULL role or text is an empty
    one, and rows without a conversation are left out.  ``conversations``
    (conv_id) may add some without turns, which end at the root.  Without any
    conversation there is no node.  Repeated turns count each; other columns are
    ignored.  ``short`` is the length of list that one task may rank.
    """
    paths = _paths(turns)
    known = paths.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    known = known.distinct()
    figures = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = paths.groupBy("a", "b").agg(*figures, *[F.max(c).alias(c) for c in ("depth", "above_a", "above_b", "chars")])
    zero = F.lit(0).cast("long")
    root = known.agg(*figures).where("n_convs > 0").select(zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", *[zero.alias(c) for c in ("depth", "above_a", "above_b", "chars")])
    nodes = inner.unionByName(root)
    children = inner.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["a", "b"], "left").withColumn("node", F.monotonically_increasing_id()), "nodes")
    last = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.max("node").alias("last_child"))
    nodes = saved(nodes.join(last, ["a", "b"], "left"), "nodes")

    links, parents = _tour(nodes)
    positions = rank_list(links, short)
    arcs = positions.select("position", F.floor(F.col("item") / 2).alias("node"), (F.col("item") % 2).alias("leaves"))
    own = nodes.select("node", F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    width = max(1, -(-positions.count() // TOUR_BLOCKS))
    tour = arcs.join(own, "node").withColumn("block", F.floor(F.col("position") / width))
    entered = lambda c: (SUM, F.when(F.col("leaves") == 0, F.col(c)).otherwise(0))
    totals = earlier(saved(tour, "tour"), [], ["position"], n_leaves=entered("leaf"), saved_chars=entered("saved"))
    between = lambda c: F.sum(F.when(F.col("leaves") == 1, F.col(c)).otherwise(-F.col(c))).alias(c)
    subtrees = totals.groupBy("node").agg(between("n_leaves"), between("saved_chars"))

    found = nodes.join(subtrees, "node").join(parents, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_chars"
    )
    ends = paths.groupBy("conv_id").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    ends = known.join(ends, "conv_id", "left").select("conv_id", *[F.coalesce(c, zero).alias(c) for c in "ab"])
    return found, ends.join(nodes.select("a", "b", "node"), ["a", "b"]).select("conv_id", "node")
