"""Positions in a linked list that is spread over the cluster.

Items are taken out of the list, round by round, until one task can walk what is
left; then they are put back in reverse.  Each round takes out the items whose
random number exceeds those of both neighbours, about a third of all.  Two
neighbours are never taken out together, so each knows its place from one that
stays.  The rounds shrink, so all of them together move a few times the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.sources.storage import saved

#: Items of a list that one task walks.
SHORT = 20_000


def _walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({c: [] for c in ("item", "before", "after", "step")}), *parts])
    after = dict(zip(rows["item"], rows["after"].fillna(-1).astype("int64"), strict=True))
    step = dict(zip(rows["item"], rows["step"], strict=True))
    items, positions, at = [], [], 0
    item = next(iter(rows.loc[rows["before"].isna(), "item"]), -1)
    while item != -1:
        at += step[item]
        items.append(item)
        positions.append(at)
        item = after[item]
    yield pd.DataFrame({"item": items, "position": positions})


def rank_list(links: DataFrame, short: int = SHORT) -> DataFrame:
    """(item, position) of every item of one list, counted from 0.

    ``links`` (item, before) names each item's predecessor, NULL for the first.
    Items are unique numbers from 0 on.  An empty list has no positions.
    """
    nothing = F.lit(None).cast("long")
    first = links.select("item", "before", nothing.alias("after"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("step"))
    second = links.where("before IS NOT NULL").select(F.col("before").alias("item"), nothing.alias("before"), F.col("item").alias("after"), F.lit(0).cast("long").alias("step"))
    both = first.unionByName(second).groupBy("item")
    rows = saved(both.agg(F.max("before").alias("before"), F.max("after").alias("after"), F.sum("step").alias("step")), "list")

    rounds = []
    while rows.count() > short:
        number = lambda item, turn=len(rounds): F.xxhash64(F.lit(turn), item)
        out: Column = F.coalesce((number("item") > number("before")) & (number("item") > number("after")), F.lit(False))
        out = out & F.col("before").isNotNull() & F.col("after").isNotNull()
        gone = rows.where(out)
        rounds.append(gone)
        told = [
            rows.where(~out).select("item", "before", "after", "step", nothing.alias("new_before"), nothing.alias("new_after")),
            gone.select(F.col("after").alias("item"), nothing.alias("before"), nothing.alias("after"), "step", F.col("before").alias("new_before"), nothing.alias("new_after")),
            gone.select(F.col("before").alias("item"), nothing.alias("before"), nothing.alias("after"), F.lit(0).cast("long").alias("step"), nothing.alias("new_before"), F.col("after").alias("new_after")),
        ]
        merged = told[0].unionByName(told[1]).unionByName(told[2]).groupBy("item")
        latest = lambda column: F.coalesce(F.max(f"new_{column}"), F.max(column)).alias(column)
        rows = saved(merged.agg(latest("before"), latest("after"), F.sum("step").alias("step")), "list")

    positions = saved(rows.coalesce(1).mapInPandas(_walk, "item long, position long"), "positions")
    for gone in reversed(rounds):
        known = positions.select(F.col("item").alias("before"), "position")
        back = gone.join(known, "before").select("item", (F.col("position") + F.col("step")).alias("position"))
        positions = saved(positions.unionByName(back), "positions")
    return positions
