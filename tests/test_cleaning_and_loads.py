"""Cleaned inputs, named databases and published reports.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import uuid

from vaxatlas.plans import cleaning, quality, reports
from vaxatlas.plans.datasets import Model
from vaxatlas.schemas import FEED, POPULATION, SURVEY
from vaxatlas.sources.catalog import create_database, replace_table
from vaxatlas.sources.storage import new_folder
from vaxatlas.sources.tables import read_feed, read_population, read_survey

D = datetime.date


def as_set(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def feed_row(day, state, cases, deaths, created=None):
    return (day, state, cases, None, deaths, None, created)


def test_state_names_are_repaired_only_when_one_name_fits(spark):
    population = spark.createDataFrame(
        [("1", "5", "Peña Alta", "x", 1), ("01", "000", "Elm", "x", 1), ("02", "000", "ELM", "x", 1), ("x", None, None, None, None)],
        POPULATION,
    )
    names = ["PEÑA  alta ", "Peña Alta", "elm", "Oak", None]
    feed = spark.createDataFrame([feed_row(D(2022, 1, 1), n, 1, 1) for n in names for _ in range(2)], FEED)
    repairs = cleaning.name_repairs(feed, population)
    assert as_set(repairs) == [(names[0], "Peña Alta", 2)]
    repaired = cleaning.repair_feed(feed, repairs)
    assert repaired.columns == feed.columns and repaired.count() == 10
    assert repaired.where("state_name = 'Peña Alta'").count() == 4
    assert cleaning.name_repairs(repaired, population).count() == 0
    codes = cleaning.repair_population(population).select("state", "county")
    assert as_set(codes) == sorted([("01", "005"), ("01", "000"), ("02", "000"), ("x", None)], key=repr)


def test_outliers_are_set_aside_by_their_months_median(spark):
    day = D(2021, 7, 1)
    rows = [feed_row(day, "Elm", c, d) for c, d in [(100, 10), (110, 10), (120, None), (5000, 10), (None, 1), (21, 10)]]
    rows += [feed_row(D(2021, 6, 7), "Elm", 9, 9), feed_row(day, None, 1, 1), feed_row(day, None, 99, 99), feed_row(None, "Elm", 1, 1)]
    screened = cleaning.screen_feed(spark.createDataFrame(rows, FEED))
    assert screened.count() == len(rows)
    far = screened.where("outlier").select("tot_cases", "tot_death", "median_cases", "median_deaths")
    assert as_set(far) == sorted([(5000, 10, 110.0, 10.0), (21, 10, 110.0, 10.0), (None, 1, 110.0, 10.0)], key=repr)


def test_repeated_county_rows_change_no_cleaned_outcome(spark, small):
    inputs = read_population(spark, small), read_survey(spark, small), read_feed(spark, small)
    once = Model(*cleaning.clean_inputs(*inputs)).outcomes_vs_hesitancy
    population, survey, feed = inputs
    more = population.unionAll(population.where("county > '050'")), survey.unionAll(survey.where("fips > '3'")), feed
    again = Model(*cleaning.clean_inputs(*more)).outcomes_vs_hesitancy
    assert once.count() > 0 and as_set(once) == as_set(again)


def test_rates_given_as_percentages_become_fractions(spark):
    survey = spark.createDataFrame([("01001", "x", "x", 25.0, 0.5, 60.0, *[0.1] * 4, "x"), ("1", *[None] * 10)], SURVEY)
    rates = cleaning.rates_as_fractions(survey).select("percent_hesitant", "percent_strong_hesitant", "percent_vax")
    assert as_set(rates) == [(0.25, 0.5, 60.0), (None, None, None)]


def _database(spark):
    root = new_folder(spark, "database")
    return create_database(spark, f"test_{uuid.uuid4().hex}", f"{root}/db"), root


def test_lateness_and_revisions_of_known_submissions(spark):
    day = D(2021, 7, 1)
    feed = spark.createDataFrame(
        [
            feed_row(day, "Elm", 100, 10, day),
            feed_row(day, "Elm", 130, 10, D(2021, 7, 2)),
            feed_row(day, "Elm", 120, 7, D(2021, 7, 11)),
            feed_row(D(2021, 7, 2), "Elm", 150, 11, D(2021, 7, 1)),
            feed_row(None, "Elm", 1, 1, day),
        ],
        FEED,
    )
    assert as_set(quality.submission_lateness(feed)) == [("Elm", 5, 4, 1, 1, 1, 1, 10)]
    assert as_set(quality.counter_revisions(feed)) == [("Elm", 2, 1, 30, 3)]


def test_daily_incidence_of_a_corrected_series(spark):
    def line(file, no, day, cases, deaths=0):
        return (file, no, *feed_row(day, "Elm", cases, deaths))

    rows = [
        line("a", 1, D(2022, 1, 1), 10),
        line("a", 2, D(2022, 1, 1), 12),
        line("b", 1, D(2022, 1, 5), 40),
        line("b", 2, D(2022, 1, 9), 36),
        line("a", 9, D(2022, 1, 9), 99),
        line("c", 1, D(2022, 1, 12), 75),
        line("c", 2, D(2022, 1, 13), None),
    ]
    names = ["file_name string", "line_no bigint", *[f"{f.name} {f.dataType.simpleString()}" for f in FEED]]
    got = reports.daily_incidence(spark.createDataFrame(rows, ", ".join(names)))
    assert as_set(got.select("day", "tot_cases", "new_cases", "cases_per_day")) == [
        (D(2022, 1, 1), 12, None, None),
        (D(2022, 1, 12), 75, 39, 5.0),
        (D(2022, 1, 5), 40, 28, None),
        (D(2022, 1, 9), 36, -4, 3.0),
    ]
