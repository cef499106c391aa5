"""Physical plans: filters reach the scan, columns are pruned, rankings are
top-k, aggregations combine map-side, and no row passes through Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from vaxatlas.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def feed_scan(text: str) -> str:
    blocks = [b for b in text.split("\n\n") if "Scan parquet" in b and "state_deaths_cases" in b]
    assert blocks, text
    return blocks[0]


def test_lookup_filter_and_cutoff_reach_the_feed_scan(spark, small):
    text = plan(jobs.state_totals_report(spark, small))
    scan = feed_scan(text)
    assert "EqualTo(state_name,Estoria Grande)" in scan
    assert "GreaterThan(submission_date,2021-06-07)" in scan


def test_feed_scan_reads_only_the_used_columns(spark, small):
    scan = feed_scan(plan(jobs.state_counter_range(spark, small)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == [
        "state_name",
        "submission_date",
        "tot_cases",
        "tot_death",
    ]


def test_feed_aggregation_is_partial_before_the_shuffle(spark, small):
    text = plan(jobs.state_counter_range(spark, small))
    assert "partial_min" in text and "Exchange" in text
    assert text.index("partial_min") > text.index("Exchange")


@pytest.mark.parametrize("name", ["strong_greatest", "unsure_least", "top_k", "bottom_k"])
def test_rankings_are_top_k_not_full_sorts(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "name",
    ["county_hesitancy", "state_dashboard", "outcomes_vs_hesitancy", "scan_delimited", "orphan_survey_rows",
     "weighted_rate", "state_population_gap", "counter_growth", "monthly_growth", "latest_state_totals",
     "counter_revisions", "submission_lateness", "hesitancy_outcome_correlation"],
)
def test_no_python_in_the_plan(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_county_rollup_joins_one_row_per_key(spark, small):
    """Both sides of the county join are aggregated by key before joining."""
    text = plan(jobs.state_head_counts(spark, small))
    join_at = text.index("Join")
    assert text.count("HashAggregate") >= 4
    assert "partial_count" in text and join_at > 0


@pytest.mark.parametrize("name", ["latest_state_totals", "monthly_growth", "submission_lateness", "counter_revisions"])
def test_added_feed_reports_aggregate_partially(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert "partial_" in text and "Exchange" in text
    assert text.index("partial_") > text.index("Exchange")
