"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come), and normalised.  The exponent is
bisected until the mix meets a target entropy, or until no source has to be
repeated more often than a limit allows.  The weights are then realised as
whole passes over each source and one partial pass, which takes the source's
blocks in a random order until its token budget is used up.

Unless a token budget is given, it is the smallest one with which every
document is used at least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxatlas.llm.shared import WHITE_SPACE, split_words
from vaxatlas.sources.storage import saved

#: How often the mix reads its most repeated source.  Text read twice teaches a model nearly
#: as much as new text does, while further repeats mainly make the corpus longer.
MAX_REPEATS = 2.0
BLOCKS = 1024  # per source
STEPS_AT_ONCE = 4  # halvings of the exponent's range that one pass over the sources settles


def count_tokens(text: Column) -> Column:
    """Words between white space, and one more for the end of the text."""
    return F.size(split_words(text, WHITE_SPACE)).cast("long") + 1


def _repeats(share: Column, exponent: float | Column, total: float | Column, budget: float | None, largest: float) -> Column:
    """How often a source is read: its weight times the budget over its size."""
    if budget is None:
        return F.pow(F.lit(largest) / share, 1 - F.lit(exponent))
    return F.pow(share, F.lit(exponent) - 1) / F.lit(total) * budget


def temperature(
    sources: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS, budget: float | None = None
) -> float:
    """The exponent for ``sources`` (share): the one whose weights have the
    target ``entropy`` (in nats) or, without a target, the smallest one that
    reads no source more than ``max_repeats`` times.

    ``budget`` is a multiple of the corpus.  A target out of reach gives the
    nearest end of 0..1.
    """
    largest = sources.agg(F.max("share")).first()[0]
    low, high = 0.0, 1.0
    if largest is None:
        return high
    while high - low > 1e-6:
        tries = [low + (high - low) * i / 2**STEPS_AT_ONCE for i in range(1, 2**STEPS_AT_ONCE)]
        total = [F.sum(F.pow("share", F.lit(a))) for a in tries]
        if entropy is not None:
            spread = [F.log(z) - a * F.sum(F.pow("share", F.lit(a)) * F.log("share")) / z for a, z in zip(tries, total, strict=True)]
            too_even = [h > entropy for h in spread]
        else:
            share = F.min("share")  # the smallest source is repeated most
            too_even = [_repeats(share, a, z, budget, largest) > max_repeats for a, z in zip(tries, total, strict=True)]
        even = sum(sources.agg(*[x.alias(f"x{i}") for i, x in enumerate(too_even)]).first())
        low, high = [low, *tries, high][even : even + 2]
    return high


def _places(documents: DataFrame, seed: int) -> DataFrame:
    """``documents`` with each row's place in its source's random order."""
    order = F.xxhash64("doc_id", F.lit(seed))
    return documents.withColumns({"__order": order, "__block": F.xxhash64(F.pmod(order, F.lit(BLOCKS)), F.lit(seed))})


def mixing_plan(
    documents: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    budget_tokens: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per source: its ``weight`` in the mix, how often the mix
    ``repeats`` it on average, and where its partial pass ends."""
    tokens = count_tokens(F.col("text")).alias("tokens")
    units = saved(_places(documents.select("doc_id", "source", tokens), seed), "mix-units")
    blocks = saved(units.groupBy("source", "__block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    corpus = sources.agg(F.sum("size")).first()[0] or 1
    sources = saved(sources.withColumn("share", F.col("size") / corpus), "mix-sources")
    budget = None if budget_tokens is None else budget_tokens / corpus
    exponent = temperature(sources, entropy, max_repeats, budget)
    total, largest = sources.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    repeats = _repeats(F.col("share"), exponent, total, budget, largest)
    weights = sources.select(
        F.col("source").alias("__of"),
        (F.pow("share", F.lit(exponent)) / total).alias("weight"),
        F.round(repeats, 9).alias("repeats"),
        "size",
    ).withColumn("part", F.col("size") * (F.col("repeats") - F.floor("repeats")))
    same_source = F.col("source").eqNullSafe(F.col("__of"))

    # The partial pass takes whole blocks, then documents of the block that the budget ends in.
    before = Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(weights, same_source)
        .where("before < part")
        .groupBy("__of")
        .agg(F.max(F.struct("__block", (F.col("part") - F.col("before")).alias("left"))).alias("last"))
    )
    upto = Window.partitionBy("source").orderBy("__order").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        units.join(last, same_source & (F.col("__block") == F.col("last.__block")))
        .withColumn("upto", F.sum("tokens").over(upto))
        .where(F.col("upto") <= F.col("last.left"))
        .groupBy("__of")
        .agg(F.max("__order").alias("cut"))
    )
    for part in (last.select("__of", F.col("last.__block").alias("last_block")), cut):
        part = part.withColumnRenamed("__of", "__part")
        weights = weights.join(part, F.col("__of").eqNullSafe(F.col("__part")), "left").drop("__part")
    return saved(weights.select("__of", "weight", "repeats", "last_block", "cut"), "mix-plan")


def _with_plan(documents: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds the source's plan, and ``__uses``: how often a row is read."""
    block, last = F.col("__block"), F.col("last_block")
    again = (block < last) | ((block == last) & (F.col("__order") <= F.col("cut")))
    uses = F.floor("repeats") + F.coalesce(again, F.lit(False)).cast("int")
    return _places(documents, seed).join(plan, F.col("source").eqNullSafe(F.col("__of"))).withColumn("__uses", uses.cast("int"))


def mix_sources(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """(doc_id, source, weight, repeats, uses) for every row of ``documents``.

    ``weight`` is the source's share of the mix, ``repeats`` how often the mix
    reads the source on average, ``uses`` how often it reads this row: 0 only
    under a token budget that is too small for the whole corpus.  Takes the
    options of ``mixing_plan``.  Rows with a NULL source are one source; a NULL
    text counts as an empty one; other columns are ignored.
    """
    rows = documents.select("doc_id", "source", "text")
    mixed = _with_plan(rows.drop("text"), mixing_plan(rows, seed=seed, **options), seed)
    return mixed.select("doc_id", "source", "weight", "repeats", F.col("__uses").alias("uses"))


def mixed_documents(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``documents`` as the mix reads them: each row as often as it is used."""
    names = [f"__c{i}" for i in range(len(documents.columns))]
    own = {c.lower(): F.col(n) for c, n in zip(documents.columns, names, strict=True)}
    rows = documents.toDF(*names).withColumns({"doc_id": own["doc_id"], "source": own["source"]})
    mixed = _with_plan(rows, mixing_plan(documents.select("doc_id", "source", "text"), seed=seed, **options), seed)
    repeated = mixed.where("__uses > 0").withColumn("__use", F.explode(F.sequence(F.lit(1), F.col("__uses"))))
    return repeated.select(*names).toDF(*documents.columns)
