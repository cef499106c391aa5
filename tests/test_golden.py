"""The datasets and reports on a small invented dataset with known answers.

Six invented states, each covering edge cases: a row on the cutoff day and an
unparseable date (Alder), a downward revision and a 12.5 that rounds to 13
(Birch), a NULL survey rate kept in the weight (Cedar), a zero population
(Dune), no feed row after the cutoff (Ember) and no total row (Fjord).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaxatlas.operators.aggregates import counter_growth
from vaxatlas.plans import jobs, reports
from vaxatlas.plans.datasets import Model
from vaxatlas.schemas import FEED, POPULATION, SURVEY
from vaxatlas.sources.delimited import scan_delimited

POPULATION_LINES = """\
01,000,Alder,Alder,5000
01,001,Alder,Ash County,1000
01,003,Alder,Bay County,3000
01,005,Alder,Cove County,1000
02,000,Birch,Birch,8000
02,001,Birch,Dale County,8000
03,000,Cedar,Cedar,2000
03,001,Cedar,Elm County,1000
03,003,Cedar,Fen County,1000
04,000,Dune,Dune,0
04,001,Dune,Gap County,0
05,000,Ember,Ember,400
05,001,Ember,Holt County,400
06,001,Fjord,Isle County,100"""

SURVEY_LINES = """\
01001,Ash County,Alder,0.25,0.125,0.5,0.1,0.1,0.2,0.6,AD
01003,Bay County,Alder,0.125,0.0625,0.5,0.1,0.1,0.2,0.6,AD
1005,Cove County,Alder,0.875,0.75,0.5,0.1,0.1,0.2,0.6,AD
02001,Dale County,Birch,0.15625,0.09375,0.5,0.1,0.1,0.2,0.6,BI
03001,Elm County,Cedar,0.5,0.25,0.5,0.1,0.1,0.2,0.6,CE
03003,Fen County,Cedar,\\N,\\N,0.5,0.1,0.1,0.2,0.6,CE
04001,Gap County,Dune,0.5,0.25,0.5,0.1,0.1,0.2,0.6,DU
05001,Holt County,Ember,0.375,0.1875,0.5,0.1,0.1,0.2,0.6,EM
06001,Isle County,Fjord,0.75,0.5,0.5,0.1,0.1,0.2,0.6,FJ"""

FEED_LINES = """\
2021-06-07,Alder,900,\\N,9,\\N,2021-06-08
2021-06-08,Alder,1000,\\N,10,\\N,2021-06-09
2021-11-01,Alder,1500,\\N,25,\\N,2021-11-02
11/02/2021,Alder,9999,\\N,999,\\N,2021-11-03
2021-06-08,Birch,2000,\\N,40,\\N,2021-06-09
2021-08-01,Birch,2600,\\N,41,\\N,2021-08-02
2021-11-01,Birch,2400,\\N,41,\\N,2021-11-02
2021-07-01,Cedar,300,\\N,3,\\N,2021-07-02
2021-06-08,Dune,1,\\N,0,\\N,2021-06-09
2021-11-01,Dune,2,\\N,0,\\N,2021-11-02
2021-06-01,Ember,50,\\N,1,\\N,2021-06-02
2021-06-08,Fjord,5,\\N,0,\\N,2021-06-09
2022-01-15,Fjord,9,\\N,1,\\N,2022-01-16"""


def typed(spark, text, schema):
    lines = spark.createDataFrame(
        [("golden.csv", i + 1, line) for i, line in enumerate(text.splitlines())],
        "file_name string, line_no bigint, line string",
    )
    return scan_delimited(lines, schema, keep=())


@pytest.fixture(scope="module")
def model(spark):
    return Model(
        typed(spark, POPULATION_LINES, POPULATION),
        typed(spark, SURVEY_LINES, SURVEY),
        typed(spark, FEED_LINES, FEED),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ordered(df):
    return [tuple(r) for r in df.collect()]


def test_keyed_counties_keeps_every_row(model):
    assert model.keyed_counties.count() == 14
    keys = {r.fips for r in model.keyed_counties.collect()}
    assert "01000" in keys and "06001" in keys


def test_county_hesitancy(model):
    assert rows(model.county_hesitancy) == sorted(
        [
            ("01001", "Alder", "Ash County", 1000, 0.25, 0.125, 250.0, 125.0),
            ("01003", "Alder", "Bay County", 3000, 0.125, 0.0625, 375.0, 187.5),
            ("02001", "Birch", "Dale County", 8000, 0.15625, 0.09375, 1250.0, 750.0),
            ("03001", "Cedar", "Elm County", 1000, 0.5, 0.25, 500.0, 250.0),
            ("03003", "Cedar", "Fen County", 1000, None, None, None, None),
            ("04001", "Dune", "Gap County", 0, 0.5, 0.25, 0.0, 0.0),
            ("05001", "Ember", "Holt County", 400, 0.375, 0.1875, 150.0, 75.0),
            ("06001", "Fjord", "Isle County", 100, 0.75, 0.5, 75.0, 50.0),
        ],
        key=repr,
    )


def test_state_head_counts_keep_null_rates_in_the_weight(model):
    assert rows(model.state_head_counts) == sorted(
        [
            ("Alder", 4000, 625.0, 312.5),
            ("Birch", 8000, 1250.0, 750.0),
            ("Cedar", 2000, 500.0, 250.0),
            ("Dune", 0, 0.0, 0.0),
            ("Ember", 400, 150.0, 75.0),
            ("Fjord", 100, 75.0, 50.0),
        ],
        key=repr,
    )


def test_counter_range_is_strictly_after_the_cutoff(model):
    assert rows(model.state_counter_range) == sorted(
        [
            ("Alder", 10, 25, 1000, 1500),
            ("Birch", 40, 41, 2000, 2600),
            ("Cedar", 3, 3, 300, 300),
            ("Dune", 0, 0, 1, 2),
            ("Fjord", 0, 1, 5, 9),
        ],
        key=repr,
    )


def test_state_population_from_total_rows(model):
    assert rows(model.state_population) == sorted(
        [("Alder", 5000), ("Birch", 8000), ("Cedar", 2000), ("Dune", 0), ("Ember", 400)], key=repr
    )


def test_growth_and_per_capita(model):
    assert rows(model.state_growth) == sorted(
        [("Alder", 15, 500, 5000), ("Birch", 1, 600, 8000), ("Cedar", 0, 0, 2000), ("Dune", 0, 1, 0)],
        key=repr,
    )
    assert rows(model.state_per_100k) == sorted(
        [
            ("Alder", 300.0, 10000.0),
            ("Birch", 12.5, 7500.0),
            ("Cedar", 0.0, 0.0),
            ("Dune", None, None),
        ],
        key=repr,
    )


def test_outcomes_round_half_away_from_zero(model):
    assert rows(model.outcomes_vs_hesitancy) == sorted(
        [
            ("Alder", 15.6, 7.8, 10000.0, 300.0),
            ("Birch", 15.6, 9.4, 7500.0, 13.0),
            ("Cedar", 25.0, 12.5, 0.0, 0.0),
            ("Dune", None, None, None, None),
        ],
        key=repr,
    )


def test_state_profile_rounds_strong_to_whole(model):
    assert rows(model.state_profile) == sorted(
        [
            ("Alder", 5000, 15.6, 8.0),
            ("Birch", 8000, 15.6, 9.0),
            ("Cedar", 2000, 25.0, 13.0),
            ("Dune", 0, None, None),
            ("Ember", 400, 37.5, 19.0),
        ],
        key=repr,
    )


def test_county_report(model):
    assert ordered(reports.county_report(model.county_hesitancy, "01001")) == [
        ("Alder", "Ash County", 1000, 25.0, 13.0)
    ]
    for key in ("01005", "1005", "01000", "x' OR '1'='1"):
        assert reports.county_report(model.county_hesitancy, key).count() == 0


def test_state_report(model):
    assert ordered(reports.state_report(model.state_profile, "Cedar")) == [("Cedar", 2000, 25.0, 13.0)]
    for key in ("cedar", "Fjord", "x' OR '1'='1"):
        assert reports.state_report(model.state_profile, key).count() == 0


def test_state_totals_report(model):
    assert ordered(reports.state_totals_report(model.state_counter_range, "Birch")) == [
        ("Birch", 2600, 41)
    ]
    assert reports.state_totals_report(model.state_counter_range, "Ember").count() == 0


def names(df):
    return [r.state for r in df.collect()]


def test_rankings_order_ties_and_nulls(model):
    out = model.outcomes_vs_hesitancy
    assert names(reports.hesitancy_ranking(out, "strong", "greatest")) == ["Cedar", "Birch", "Alder", "Dune"]
    assert names(reports.hesitancy_ranking(out, "strong", "least")) == ["Dune", "Alder", "Birch", "Cedar"]
    assert names(reports.hesitancy_ranking(out, "unsure", "greatest")) == ["Cedar", "Alder", "Birch", "Dune"]
    assert names(reports.hesitancy_ranking(out, "unsure", "least")) == ["Dune", "Alder", "Birch", "Cedar"]
    assert names(reports.hesitancy_ranking(out, "unsure", "greatest", k=2)) == ["Cedar", "Alder"]
    assert names(reports.unsure_export_rows(out)) == ["Cedar", "Alder", "Birch", "Dune"]


def test_unknown_direction_is_rejected(model):
    with pytest.raises(ValueError):
        reports.hesitancy_ranking(model.outcomes_vs_hesitancy, "strong", "sideways")


def test_repeated_survey_key_counts_twice(spark):
    survey = typed(spark, SURVEY_LINES + "\n" + SURVEY_LINES.splitlines()[0], SURVEY)
    m = Model(typed(spark, POPULATION_LINES, POPULATION), survey, typed(spark, FEED_LINES, FEED))
    alder = m.state_head_counts.where(F.col("state") == "Alder").collect()
    assert [tuple(r) for r in alder] == [("Alder", 5000, 875.0, 437.5)]
    assert m.county_hesitancy.where(F.col("fips") == "01001").count() == 2


def test_reports_print_with_show(model, capsys):
    reports.state_report(model.state_profile, "Cedar").show()
    printed = capsys.readouterr().out
    assert "state_population_estimate" in printed and "Cedar" in printed and "13.0" in printed


def test_correlation_matches_numpy(model):
    import numpy as np

    row = reports.hesitancy_outcome_correlation(model.state_per_100k, model.state_rates).collect()[0]
    # Alder, Birch and Cedar have every measure; Dune's are NULL.
    unsure = np.array([0.15625, 0.15625, 0.25])
    strong = np.array([0.078125, 0.09375, 0.125])
    cases = np.array([10000.0, 7500.0, 0.0])
    deaths = np.array([300.0, 12.5, 0.0])
    assert row.states == 3
    assert row.unsure_cases == pytest.approx(np.corrcoef(unsure, cases)[0, 1])
    assert row.unsure_deaths == pytest.approx(np.corrcoef(unsure, deaths)[0, 1])
    assert row.strong_cases == pytest.approx(np.corrcoef(strong, cases)[0, 1])
    assert row.strong_deaths == pytest.approx(np.corrcoef(strong, deaths)[0, 1])


def test_latest_totals_differ_from_maxima_after_a_downward_revision(spark):
    import datetime

    feed = typed(spark, FEED_LINES, FEED)
    got = {r.state: tuple(r)[1:] for r in reports.latest_state_totals(feed).collect()}
    d = datetime.date
    assert got["Birch"] == (d(2021, 11, 1), 2400, 41, 2600, 41)
    assert got["Alder"] == (d(2021, 11, 1), 1500, 25, 1500, 25)
    assert got["Ember"] == (d(2021, 6, 1), 50, 1, None, None)
    assert got["Fjord"] == (d(2022, 1, 15), 9, 1, 9, 1)


def test_project_rename_ignores_case_even_in_case_sensitive_sessions(spark, model):
    from vaxatlas.operators.filters import project_rename

    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        renamed = project_rename(model.population, {"STNAME": "state_name", "popestimate2020": "population"})
        assert renamed.columns == ["state_name", "population"]
        assert renamed.count() == 14
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_months_add_up_to_the_growth_of_the_period(spark):
    feed = typed(spark, FEED_LINES, FEED)
    months = {(r.state, r.month.isoformat()): (r.cases_growth, r.deaths_growth) for r in reports.monthly_growth(feed).collect()}
    # Birch's November revision to 2400 is no growth.
    assert {m: g for (s, m), g in months.items() if s == "Birch"} == {"2021-06-01": (0, 0), "2021-08-01": (600, 1), "2021-11-01": (0, 0)}
    assert months["Alder", "2021-11-01"] == (500, 15)
    for r in counter_growth(feed).collect():
        assert sum(g[0] for (s, _), g in months.items() if s == r.state) == r.cases_growth


def test_correlation_of_a_constant_measure_is_null(spark, data_root):
    outcomes = [("a", 1.0, 5.0), ("b", 2.0, 5.0), ("b", 3.0, 5.0), ("c", 4.0, 5.0)]
    per_100k = spark.createDataFrame(outcomes, "state string, cases_per_100000 double, deaths_per_100000 double")
    rates = spark.createDataFrame([("a", 0.1, 0.2), ("b", 0.2, 0.1), ("c", 0.4, 0.4)], "state string, percent_hesitant_unsure double, percent_strong_hesitant double")
    row = reports.hesitancy_outcome_correlation(per_100k, rates).collect()[0]
    assert (row.states, row.unsure_deaths, row.strong_deaths) == (3, None, None)
    assert jobs.hesitancy_outcome_correlation(spark, str(data_root / "odd")).collect()[0].states == 49
