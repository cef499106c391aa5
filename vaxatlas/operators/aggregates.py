"""Grouped aggregations.

All of them are plain ``groupBy().agg()`` plans, so Spark runs a partial
aggregation in every map task before the shuffle: a hot key (one state can
hold a large share of the feed) reaches the reducers as one partial row per
map task, never as its raw rows.  Sums, minima and maxima skip NULL terms and
are NULL only when every term is NULL.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.constants import CUTOFF
from vaxatlas.functions.scalar import difference, safe_ratio
from vaxatlas.operators.filters import filter_after_date


def grouped_min_max(
    df: DataFrame, key: str, measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """One row per ``key`` value with the minimum and maximum of each measure.

    ``measures`` maps an input column to the (minimum, maximum) output names.
    """
    aggs = []
    for src, (low, high) in measures.items():
        aggs += [F.min(src).alias(low), F.max(src).alias(high)]
    return df.groupBy(key).agg(*aggs)


def matched_rollup(
    left: DataFrame,
    right: DataFrame,
    on: str,
    group: str,
    weight: str,
    rates: Mapping[str, str],
    weight_name: str = "weight",
) -> DataFrame:
    """Sums over every matching pair of an inner join, without forming pairs.

    For each value of ``left[group]`` it returns ``weight_name``, the sum of
    ``left[weight]`` over all pairs of ``left`` and ``right`` rows with equal,
    non-NULL ``on``, and for each ``rates`` entry ``name: column`` the sum of
    ``right[column] * left[weight]`` over the same pairs, NULL terms skipped.

    Both sides are reduced to one row per key before the join:
    ``sum over pairs of w*r = (sum of w) * (sum of r)`` within a key, and the
    weight of a left row counts once per matching right row.  A key repeated
    many times on both sides (one key may hold a large share of the rows)
    therefore costs one row per side instead of the product of its copies.
    """
    names = list(rates)
    left_keys = left.groupBy(on, group).agg(F.sum(weight).alias("_weight"))
    right_keys = right.groupBy(on).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.sum(rates[n]).alias(f"_rate_{i}") for i, n in enumerate(names)],
    )
    pairs = left_keys.join(right_keys, on, "inner")
    return pairs.groupBy(group).agg(
        F.sum(F.col("_weight") * F.col("_copies")).alias(weight_name),
        *[
            F.sum(F.col("_weight") * F.col(f"_rate_{i}")).alias(n)
            for i, n in enumerate(names)
        ],
    )


def weighted_rate(left: DataFrame, right: DataFrame, on: str, group: str, weight: str, rate: str) -> DataFrame:
    """``right[rate]`` per value of ``left[group]``, weighted by ``left[weight]``
    over all matching pairs, as ``rate``.

    A NULL rate still adds its weight to the divisor, which lowers the group's
    rate; the result is NULL when the divisor is 0 or NULL or when every product
    is NULL.  Values are neither clipped nor rounded.
    """
    sums = matched_rollup(left, right, on, group, weight, {"_rated": rate}, weight_name="_weight")
    return sums.select(group, safe_ratio("_rated", "_weight").alias("rate"))


def counter_growth(
    feed: DataFrame,
    key: str = "state_name",
    counters: Sequence[tuple[str, str]] = (
        ("tot_cases", "cases_growth"),
        ("tot_death", "deaths_growth"),
    ),
    date_column: str = "submission_date",
    after: datetime.date = CUTOFF,
) -> DataFrame:
    """Growth of cumulative counters after ``after``: maximum minus minimum.

    Every submission counts, revisions and repeats included, so a downward
    revision never makes growth negative and a single row gives 0.  This is
    deliberately not "last minus first".
    """
    rows = filter_after_date(feed, date_column, after)
    ranged = rows.groupBy(key).agg(
        *[F.max(src).alias(f"_max_{i}") for i, (src, _) in enumerate(counters)],
        *[F.min(src).alias(f"_min_{i}") for i, (src, _) in enumerate(counters)],
    )
    return ranged.select(
        F.col(key).alias("state"),
        *[
            difference(f"_max_{i}", f"_min_{i}").alias(name)
            for i, (_, name) in enumerate(counters)
        ],
    )
