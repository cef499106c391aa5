"""Running totals over sorted tables, none of which has to fit one task.

A table is first laid out in blocks that follow one another in order.  What a
row's predecessors add up to is then the total of the earlier blocks plus that of
the earlier rows in its own block.  A key that holds most of the rows just spans
more blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxatlas.sources.storage import saved

#: How totals are made, and how two of them are put together.
SUM = (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
MAX = (F.max, F.greatest)
XOR = (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0))))


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a column ``block``, whose numbers ascend in ``order``; NULL comes first."""
    return saved(rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "blocks")


def earlier(rows: DataFrame, key: list[str], order: list[str], **totals: tuple[tuple, Column]) -> DataFrame:
    """``rows`` with, for each name in ``totals``, the total over the earlier rows of the same ``key``.

    ``rows`` has a column ``block`` that ascends in the order of ``key`` and
    ``order``.  A total is one of the kinds above and the column it runs over.
    """
    values = {name: value.alias(f"_{name}") for name, (_, value) in totals.items()}
    rows = rows.select("*", *values.values())
    parts = rows.groupBy(*key, "block").agg(*[kind[0](f"_{name}").alias(f"_{name}") for name, (kind, _) in totals.items()])
    blocks = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *[F.col(k).alias(f"_key_{k}") for k in [*key, "block"]],
        *[kind[0](f"_{name}").over(blocks).alias(f"_carried_{name}") for name, (kind, _) in totals.items()],
        F.count("*").over(blocks).alias("_blocks"),
    ).where("_blocks > 0")
    inside = Window.partitionBy(*key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.select("*", *[kind[0](f"_{name}").over(inside).alias(f"_inside_{name}") for name, (kind, _) in totals.items()])
    same = [F.col(k) == F.col(f"_key_{k}") for k in [*key, "block"]]
    joined = summed.join(carried, same, "left")
    kept = [c for c in rows.columns if c not in {f"_{name}" for name in totals}]
    return joined.select(*kept, *[kind[1](F.col(f"_carried_{name}"), F.col(f"_inside_{name}")).alias(name) for name, (kind, _) in totals.items()])
