"""The shape of each state's epidemic: its phases, and states that had alike ones.

The feed is first reduced to exact medians per state and week or month, which single
typing errors hardly move.  What is left has a few hundred rows per state, however
many submissions there are, and each state's series is worked on in one piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHASES, LEAST_LEVELS = 10, 3
GROUPS = 5
#: Attempts at grouping, each from other first means.
STARTS = 300


def _levels(feed: DataFrame, unit: str) -> DataFrame:
    """(state, period, level): the median total cases per state name and calendar ``unit``."""
    rows = feed.where("state_name IS NOT NULL AND submission_date IS NOT NULL AND tot_cases IS NOT NULL")
    period = F.trunc("submission_date", unit)
    return rows.groupBy(F.col("state_name").alias("state"), period.alias("period")).agg(F.median("tot_cases").alias("level"))


def line_errors(at: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
    """Squared error of the best straight line through every ``size`` consecutive levels."""
    x, y = (np.lib.stride_tricks.sliding_window_view(v, size) for v in (at, levels))
    x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
    spread = (x * x).sum(axis=1)
    along = (x * y).sum(axis=1) / np.where(spread > 0, spread, 1)
    return ((y - along[:, None] * x) ** 2).sum(axis=1)


def cut_phases(at: np.ndarray, levels: np.ndarray, phases: int = PHASES, least: int = LEAST_LEVELS) -> list[int]:
    """Where each phase begins: the cut with the least sum of line errors.

    With the best cuts of every beginning into k phases known, those into k + 1
    follow from trying each length of the last one.
    """
    n = len(levels)
    phases = max(1, min(phases, n // least))
    if phases == 1:
        return [0]
    errors = np.full((n + 1, n + 1), np.inf)  # of the levels from the first index to before the second
    for size in range(least, n + 1):
        starts = np.arange(n - size + 1)
        errors[starts, starts + size] = line_errors(at, levels, size)
    best, begins = errors[0], []
    for _ in range(phases - 1):
        sums = best[:, None] + errors
        begins.append(sums.argmin(axis=0))
        best = sums.min(axis=0)
    cuts = [n]
    for begin in reversed(begins):
        cuts.append(int(begin[cuts[-1]]))
    return [0, *reversed(cuts[1:])]


def epidemic_phases(feed: DataFrame) -> DataFrame:
    """(state, phase, first_week, last_week, cases_per_week, total_error): each state's
    weekly levels cut into phases of steady growth.

    A level is the median total of a week's submissions; weeks run from Monday to
    Sunday, and those without submissions have none.  Phases are consecutive,
    ``PHASES`` of at least ``LEAST_LEVELS`` levels where there are enough, and fit
    straight lines as closely as any cut can.  ``cases_per_week`` is the line's slope,
    NULL for a single level; ``total_error`` is the state's sum of squared errors.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        at, levels = rows["week"].to_numpy(np.float64), rows["level"].to_numpy(np.float64)
        begins = cut_phases(at, levels)
        parts = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(at)], strict=True)]
        slopes = [float(np.polyfit(at[p] - at[p][0], levels[p], 1)[0]) if len(at[p]) > 1 else None for p in parts]
        return pd.DataFrame({
            "state": rows["state"].iloc[0],
            "phase": range(1, len(parts) + 1),
            "first_week": [int(at[p][0]) for p in parts],
            "last_week": [int(at[p][-1]) for p in parts],
            "cases_per_week": pd.Series(slopes, dtype="float64"),
            "total_error": sum(float(line_errors(at[p], levels[p], len(at[p]))[0]) for p in parts),
        })

    # 1970-01-05 was a Monday.
    weeks = _levels(feed, "week").select("state", F.floor((F.unix_date("period") - 4) / 7).alias("week"), "level")
    phases = weeks.groupBy("state").applyInPandas(cut, "state string, phase int, first_week long, last_week long, cases_per_week double, total_error double")
    monday = lambda week: F.date_from_unix_date((F.col(week) * 7 + 4).cast("int")).alias(week)
    return phases.select("state", "phase", monday("first_week"), monday("last_week"), F.when(~F.isnan("cases_per_week"), F.col("cases_per_week")).alias("cases_per_week"), "total_error")


def group_curves(curves: np.ndarray, groups: int = GROUPS, starts: int = STARTS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Each curve's group from 0 on and its distance to the group's mean.

    Of many attempts, the one with the least sum of squared distances counts.  Each
    picks far apart curves as first means, then moves curves to the nearest mean and
    means to the middle of their curves until nothing changes.
    """
    random = np.random.default_rng(seed)
    groups = min(groups, len(np.unique(curves, axis=0)))
    apart = lambda means: ((curves[:, None] - means) ** 2).sum(axis=2)
    best = None
    for _ in range(starts):
        means = curves[[random.integers(len(curves))]]
        while len(means) < groups:
            chance = apart(means).min(axis=1)
            means = np.append(means, curves[[random.choice(len(curves), p=chance / chance.sum())]], axis=0)
        member = None
        while True:
            nearest = apart(means).argmin(axis=1)
            if member is not None and (nearest == member).all():
                break
            member = nearest
            means = np.array([curves[member == g].mean(axis=0) if (member == g).any() else means[g] for g in range(groups)])
        squares = apart(means)[np.arange(len(curves)), member]
        if best is None or squares.sum() < best[0]:
            best = squares.sum(), member, np.sqrt(squares)
    return best[1], best[2]


def similar_epidemics(feed: DataFrame, population: DataFrame) -> DataFrame:
    """(state, group_id, distance): states grouped by the course of their epidemic.

    A state's curve is its median total cases per calendar month as a share of its
    greatest one; a month without submissions repeats the one before, and is 0 at
    the start.  ``distance`` is that to the mean curve of the state's group, than
    which no other group's is nearer.  Only the states of ``population`` take part,
    and none whose curve is always 0.

    The curves, one for each known state, are grouped in one piece.
    """

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        curves = rows.pivot(index="state", columns="month", values="level")
        curves = curves.reindex(columns=range(rows["month"].min(), rows["month"].max() + 1)).sort_index().ffill(axis=1).fillna(0)
        curves = curves[curves.max(axis=1) > 0]
        if curves.empty:
            return pd.DataFrame({"state": pd.Series([], dtype=object), "group_id": np.zeros(0, int), "distance": np.zeros(0)})
        member, distance = group_curves(curves.div(curves.max(axis=1), axis=0).to_numpy())
        return pd.DataFrame({"state": curves.index, "group_id": member + 1, "distance": distance})

    known = population.select(F.col("stname").alias("state_name")).distinct()
    months = _levels(feed.join(known, "state_name", "left_semi"), "month")
    months = months.select("state", (F.year("period") * 12 + F.month("period")).alias("month"), "level")
    return months.groupBy().applyInPandas(group, "state string, group_id int, distance double")
