"""Phases, groups of states, intervals, matched names and delivery previews."""

from __future__ import annotations

import datetime
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaxatlas.plans import epidemics, jobs, preview, uncertainty
from vaxatlas.plans.datasets import Model


def squared_error(at, levels) -> float:
    return float(((levels - np.polyval(np.polyfit(at - at[0], levels, 1), at - at[0])) ** 2).sum()) if len(at) > 1 else 0.0


@pytest.mark.parametrize("n", [3, 5, 6, 9, 14])
def test_phases_equal_exhaustive_search(n):
    random = np.random.default_rng(n)
    at, levels = np.cumsum(random.integers(1, 4, n)).astype(float), random.integers(0, 10**7, n) / 2
    phases = max(1, min(4, n // 3))
    cuts = [[0, *c] for c in combinations(range(3, n - 2), phases - 1)] if phases > 1 else [[0]]
    cuts = [c for c in cuts if all(b - a >= 3 for a, b in zip(c, [*c[1:], n], strict=True))]
    total = lambda c: sum(squared_error(at[a:b], levels[a:b]) for a, b in zip(c, [*c[1:], n], strict=True))
    found = epidemics.cut_phases(at, levels, 4)
    assert found in cuts
    assert total(found) <= min(map(total, cuts)) * (1 + 1e-9) + 1e-3


def test_phases_cover_each_states_weeks(spark, small):
    states = defaultdict(list)
    for r in jobs.epidemic_phases(spark, small).collect():
        states[r.state].append(r)
    assert states
    for rows in states.values():
        rows.sort(key=lambda r: r.phase)
        assert [r.phase for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(r.first_week.weekday() == r.last_week.weekday() == 0 for r in rows)
        assert all(a.last_week < b.first_week for a, b in zip(rows, rows[1:]))
        assert len({r.total_error for r in rows}) == 1


def test_planted_groups_are_found(spark):
    """Made-up states with three courses, two of them on different scales."""
    courses = {"early": [9, 10, 10, 10, 10, 10], "late": [0, 0, 0, 0, 9, 10], "steady": [1, 3, 5, 7, 9, 10], "flat": [5, 5, 5, 5, 5, 5], "middle": [0, 0, 9, 10, 10, 10]}
    rows = [(f"{name} {i}", datetime.date(2021, month + 1, 5), level * (i + 1)) for name, levels in courses.items() for i in range(6) for month, level in enumerate(levels)]
    rows += [("nowhere", datetime.date(2021, 1, 5), 5), ("zero", datetime.date(2021, 1, 5), 0)]
    population = spark.createDataFrame([(r[0],) for r in rows if r[0] != "nowhere"], "stname string")
    schema = "state_name string, submission_date date, tot_cases int"
    found = [{r.state: r.group_id for r in epidemics.similar_epidemics(spark.createDataFrame(some, schema), population).collect()} for some in (rows, rows[::-1])]
    groups = defaultdict(set)
    for state, group in found[0].items():
        groups[group].add(state.split()[0])
    assert found[0] == found[1] and len(found[0]) == 30
    assert sorted(map(len, groups.values())) == [1] * 5


def test_groups_stand_further_attempts(spark, data_root):
    """No state is nearer to another group's mean, and many more attempts gain little."""
    random = np.random.default_rng(4)
    curves = np.maximum.accumulate(random.random((56, 40)), axis=1)
    member, distance = epidemics.group_curves(curves)
    means = np.array([curves[member == g].mean(axis=0) for g in range(5)])
    every = np.sqrt(((curves[:, None] - means) ** 2).sum(axis=2))
    assert np.allclose(every.min(axis=1), distance)
    assert (distance**2).sum() <= 1.02 * (epidemics.group_curves(curves, starts=3000, seed=9)[1] ** 2).sum()


def test_intervals_hold_the_middle_of_all_resamples(spark, small):
    found = {(r.figure, r.state): r for r in jobs.finding_intervals(spark, small).collect()}
    again = {(r.figure, r.state): r for r in jobs.finding_intervals(spark, small).collect()}
    assert found == again
    rates = {r.state: r for r in jobs.state_rates(spark, small).collect()}
    assert len(found) == 2 * len(rates) + 4
    counties = defaultdict(list)
    for r in jobs.county_hesitancy(spark, small).collect():
        counties[r.state].append([np.nan if v is None else float(v) for v in (r.hesitant_unsure, r.population_size)])
    random = np.random.default_rng(77)
    for state in [s for s in rates if rates[s].percent_hesitant_unsure is not None][:12]:
        row, units = found["unsure", state], np.array(counties[state])
        assert row.estimate == pytest.approx(rates[state].percent_hesitant_unsure)
        results = uncertainty._ratio(units[random.integers(len(units), size=(20_000, len(units)))])
        results = results[~np.isnan(results)]
        assert (results < row.low - 1e-12).mean() <= 0.035 and (results <= row.low + 1e-12).mean() >= 0.015
        assert (results > row.high + 1e-12).mean() <= 0.035 and (results >= row.high - 1e-12).mean() >= 0.015


def test_correlation_of_constant_values_has_no_interval():
    units = np.array([[1.0, 2.0], [1.0, 3.0], [1.0, 5.0]])
    assert np.isnan(uncertainty.interval(units, uncertainty._correlation, 1)).all()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matched_counties_equal_brute_force(spark, data_root, dataset):
    folder = str(data_root / dataset)
    fold = lambda s: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFD", s).casefold()).split())
    population = [r for r in spark.read.parquet(f"{folder}/county_pop.parquet").collect()]
    survey = [r for r in spark.read.parquet(f"{folder}/vaccine_hesitancy.parquet").collect()]
    keys, surveyed = {r.state + r.county for r in population}, {r.fips for r in survey}
    counties, unknown = defaultdict(set), defaultdict(set)
    for r in population:
        if r.county != "000" and r.state + r.county not in surveyed and r.stname is not None and r.ctyname is not None:
            counties[r.state + r.county].add((fold(r.stname), fold(r.ctyname)))
    for r in survey:
        if r.fips not in keys and r.state_name is not None and r.county_name is not None:
            unknown[r.fips].add((fold(r.state_name), fold(r.county_name)))
    apart = {}
    for a, names in unknown.items():
        for b, others in counties.items():
            found = [distance(x[1], y[1]) for x in names for y in others if x[0] == y[0]]
            if found:
                apart[a, b] = min(found)
    nearest = lambda i, key: [p for p in apart if p[i] == key and apart[p] == min(d for q, d in apart.items() if q[i] == key)]
    want = {(a, b, d) for (a, b), d in apart.items() if d <= 2 and nearest(0, a) == nearest(1, b) == [(a, b)]}
    assert {tuple(r) for r in jobs.match_county_names(spark, folder).collect()} == want
    assert want


def test_preview_of_the_same_inputs_and_of_swapped_ones(spark, small):
    current = jobs.model(spark, small)
    assert {r.status for r in preview.preview_delivery(current, current).select("status").distinct().collect()} == {"same"}
    fewer = Model(current.population.where(F.col("county") != "001"), current.survey, current.feed)
    count = lambda *models: Counter(r.status for r in preview.preview_delivery(*models).collect())
    there, back = count(current, fewer), count(fewer, current)
    assert there["lost"] == back["gained"] > 0 and there["gained"] == back["lost"]
