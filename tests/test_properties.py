"""Properties on generated rows: the pair-free rollup equals a pairwise sum,
weighted rates lie between the county extremes, growth is never negative,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxatlas.operators.aggregates import counter_growth, matched_rollup, weighted_rate
from vaxatlas.plans.datasets import state_counter_range
from vaxatlas.schemas import FEED

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

KEYS = st.sampled_from(["01001", "01003", "02001", None])
STATES = st.sampled_from(["Alder", "Birch", None])
WEIGHTS = st.one_of(st.none(), st.integers(min_value=0, max_value=5000))
FRACTIONS = st.integers(min_value=0, max_value=1024).map(lambda n: n / 1024)
RATES = st.one_of(st.none(), FRACTIONS)


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def pairwise(left, right):
    """Brute force: sum weight and rate*weight over every matching pair."""
    weight, rated, seen_w, seen_r = defaultdict(int), defaultdict(float), set(), set()
    groups = set()
    for key, group, w in left:
        for rkey, r in right:
            if key is None or key != rkey:
                continue
            groups.add(group)
            if w is not None:
                weight[group] += w
                seen_w.add(group)
            if w is not None and r is not None:
                rated[group] += w * r
                seen_r.add(group)
    return {
        g: (weight[g] if g in seen_w else None, rated[g] if g in seen_r else None) for g in groups
    }


@SETTINGS
@given(
    st.lists(st.tuples(KEYS, STATES, WEIGHTS), max_size=25),
    st.lists(st.tuples(KEYS, RATES), max_size=25),
)
def test_matched_rollup_equals_pairwise_sums(spark, left, right):
    ldf = spark.createDataFrame(left, "fips string, stname string, pop int")
    rdf = spark.createDataFrame(right, "fips string, rate double")
    got = {
        r.stname: (r.weight, r.rated)
        for r in matched_rollup(ldf, rdf, "fips", "stname", "pop", {"rated": "rate"}).collect()
    }
    want = pairwise(left, right)
    assert set(got) == set(want)
    for g in want:
        assert got[g][0] == want[g][0]
        assert close(got[g][1], want[g][1])


@SETTINGS
@given(st.lists(st.tuples(STATES, st.integers(1, 10_000), FRACTIONS), min_size=1, max_size=30))
def test_weighted_rate_lies_between_extremes(spark, rows):
    numbered = [(i, *row) for i, row in enumerate(rows)]
    people = spark.createDataFrame([(i, s, w) for i, s, w, _ in numbered], "id int, state string, w int")
    rates = spark.createDataFrame([(i, r) for i, _, _, r in numbered], "id int, r double")
    for row in weighted_rate(people, rates, "id", "state", "w", "r").collect():
        own = [r for s, _, r in rows if s == row.state]
        assert min(own) - 1e-12 <= row.rate <= max(own) + 1e-12


DAYS = st.one_of(st.none(), st.integers(0, 40).map(lambda d: datetime.date(2021, 5, 20) + datetime.timedelta(days=d)))
COUNTS = st.one_of(st.none(), st.integers(0, 10**6))


@SETTINGS
@given(st.lists(st.tuples(DAYS, STATES, COUNTS, COUNTS), max_size=40))
def test_growth_is_never_negative(spark, rows):
    feed = spark.createDataFrame(
        [(d, s, c, None, x, None, None) for d, s, c, x in rows], FEED
    )
    for row in counter_growth(feed).collect():
        assert row.cases_growth is None or row.cases_growth >= 0
        assert row.deaths_growth is None or row.deaths_growth >= 0


def test_results_do_not_depend_on_partitioning(spark, small):
    feed = spark.read.parquet(f"{small}/state_deaths_cases.parquet")
    one = state_counter_range(feed.coalesce(1))
    many = state_counter_range(feed.repartition(7, F.rand(3)))

    def by_state(row):
        return repr(row.state)

    assert sorted(one.collect(), key=by_state) == sorted(many.collect(), key=by_state)
