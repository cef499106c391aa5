"""How sure the findings are: intervals from resampling counties and states.

A resample draws as many units as there are, with replacement, and gives the figure
anew.  The middle 95 % of the results is the figure's interval.  Units are sorted
before they are drawn and each figure has random numbers of its own, so the same
seed gives the same intervals, whatever order or partition the rows come in.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 20_000
#: Share of the results on either side of an interval.
OUTSIDE = 0.025
#: Drawn units that a task holds at a time.
DRAWN = 1 << 22

INTERVALS = "figure string, state string, estimate double, low double, high double"


def _ratio(units: np.ndarray) -> np.ndarray:
    """Sum of the first column over that of the second, along the last axis but one; NULL as NaN."""
    there = ~np.isnan(units)
    sums = np.where(there.any(axis=-2), np.where(there, units, 0).sum(axis=-2), np.nan)
    count, people = sums[..., 0], sums[..., 1]
    return np.divide(count, people, out=np.full(count.shape, np.nan), where=~np.isnan(people) & (people != 0))


def _correlation(units: np.ndarray) -> np.ndarray:
    """Pearson correlation of both columns; NaN if one of them does not vary."""
    varies = (units != units[..., :1, :]).any(axis=-2).all(axis=-1)
    apart = units - units.mean(axis=-2, keepdims=True)
    x, y = apart[..., 0], apart[..., 1]
    spread = np.sqrt((x * x).sum(axis=-1) * (y * y).sum(axis=-1))
    return np.divide((x * y).sum(axis=-1), spread, out=np.full(spread.shape, np.nan), where=varies & (spread > 0))


def interval(units: np.ndarray, figure: Callable, seed: int, resamples: int = RESAMPLES) -> tuple[float, float, float]:
    """The figure of ``units``, and where the middle of its resamples begins and ends."""
    estimate = float(figure(units)) if len(units) else np.nan
    if np.isnan(estimate):
        return np.nan, np.nan, np.nan
    units = units[np.lexsort(units.T)]
    random, results = np.random.default_rng(seed), []
    step = max(1, DRAWN // len(units))
    for at in range(0, resamples, step):
        results.append(figure(units[random.integers(len(units), size=(min(step, resamples - at), len(units)))]))
    found = np.concatenate(results)
    low, high = np.quantile(found[~np.isnan(found)], [OUTSIDE, 1 - OUTSIDE], method="inverted_cdf")
    return estimate, float(low), float(high)


def finding_intervals(county_hesitancy: DataFrame, outcomes: DataFrame, seed: int = 1, resamples: int = RESAMPLES) -> DataFrame:
    """(figure, state, estimate, low, high) of the rates and of their correlations.

    ``unsure`` and ``strong`` are each state's hesitancy rates, from its counties in
    ``county_hesitancy``.  The other figures have no state: the correlations of both
    rates with cases and deaths per 100,000 over the states in ``outcomes`` that have
    both.  Resamples without a result don't count; an undefined figure has no interval.
    """

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        name, state = rows["figure"].iloc[0], rows["state"].iloc[0]
        units = rows[["a", "b"]].to_numpy(np.float64)
        own = zlib.crc32(f"{name}:{state}".encode())
        found = interval(units, _correlation if "_" in name else _ratio, [seed, own], resamples)
        return pd.DataFrame([(name, state, *found)], columns=["figure", "state", "estimate", "low", "high"])

    def units(figure: str, state: str | None, rows: DataFrame, a: str, b: str) -> DataFrame:
        of = F.col(state) if state else F.lit(None).cast("string")
        return rows.select(F.lit(figure).alias("figure"), of.alias("state"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))

    every = units("unsure", "state", county_hesitancy, "hesitant_unsure", "population_size")
    every = every.unionByName(units("strong", "state", county_hesitancy, "strong_hesitant", "population_size"))
    for rate, column in (("unsure", "percent_hesitant_unsure"), ("strong", "percent_strong_hesitant")):
        for outcome in ("cases", "deaths"):
            every = every.unionByName(units(f"{rate}_{outcome}", None, outcomes.dropna(subset=[column, f"{outcome}_per_100000"]), column, f"{outcome}_per_100000"))
    found = every.groupBy("figure", "state").applyInPandas(estimate, INTERVALS)
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return found.select("figure", "state", number("estimate"), number("low"), number("high"))
