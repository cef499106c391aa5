"""Gaps, medians and per-file ranges of the feed.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vaxatlas.plans import  jobs

DAY = datetime.date(2022, 3, 1)


def day(n: int) -> datetime.date:
    return DAY + datetime.timedelta(n)


@pytest.mark.parametrize("parts", [1, 4])
def test_monthly_medians_keep_their_bound(spark, data_root, parts):
    folder = str(data_root / "sf0.01")
    found = jobs.monthly_medians(spark, folder, parts).collect()
    groups = defaultdict(lambda: [0, [], []])
    for r in jobs.load_case_series(spark, folder).select("state_name", F.trunc("submission_date", "month").alias("month"), "tot_cases", "tot_death").collect():
        if r.state_name is not None and r.month is not None:
            group = groups[r.state_name, r.month]
            group[0] += 1
            for values, value in zip(group[1:], (r.tot_cases, r.tot_death), strict=True):
                values += [] if value is None else [value]
    assert {(r.state, r.month): r.submissions for r in found} == {k: g[0] for k, g in groups.items()}
    for r in found:
        for values, median in zip(groups[r.state, r.month][1:], (r.median_cases, r.median_deaths), strict=True):
            values.sort()
            assert (median is None) == (not values)
            if values:
                assert bisect_left(values, median) <= 0.51 * len(values)
                assert len(values) - bisect_right(values, median) <= 0.51 * len(values)


def line(state: str, cases: int, deaths: int, n: int = 0) -> str:
    return f"{day(n)},{state},{cases},,{deaths},,{day(n + 1)}"
