"""Cleaning the inputs: repaired keys, rates as fractions, screened counters.

The datasets match names and keys exactly, so a lost zero or a stray space drops
rows from every report, and one mistyped counter decides a state's maximum.
These steps repair what has one clear repair and set aside what hasn't.
"""

from __future__ import annotations

import datetime
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxatlas.constants import CUTOFF, OUTLIER_FACTOR
from vaxatlas.sources.storage import saved


def padded(code: str, width: int) -> Column:
    """A code of fewer than ``width`` digits with its leading zeros; others stay."""
    short = F.col(code).rlike(f"^[0-9]{{1,{width - 1}}}\\z")
    return F.when(short, F.lpad(code, width, "0")).otherwise(F.col(code))


def repair_population(population: DataFrame) -> DataFrame:
    """Population rows with state codes of 2 digits and county codes of 3."""
    return population.withColumns({"state": padded("state", 2), "county": padded("county", 3)})


def repair_survey(survey: DataFrame) -> DataFrame:
    """Survey rows with county keys of 5 digits."""
    return survey.withColumn("fips", padded("fips", 5))


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names without differences in case, white space or the form of accents."""

    def fold(name: str) -> str:
        return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFD", name).casefold()).split())

    return names.map(fold, na_action="ignore")


def name_repairs(feed: DataFrame, population: DataFrame) -> DataFrame:
    """(state_name, repaired, rows): feed names that stand for one known state.

    A name is repaired if no population row has it, but just one state name
    equals it once both are ``folded``.  Names are counted before they are
    folded or joined, so the work there is one row per distinct name.
    """
    known = population.select(F.col("stname").alias("repaired")).dropna().distinct()
    targets = known.select("repaired", folded("repaired").alias("folded"))
    targets = targets.groupBy("folded").agg(F.min("repaired").alias("repaired"), F.count("*").alias("n")).where("n = 1")
    given = feed.where("state_name IS NOT NULL").groupBy("state_name").agg(F.count("*").alias("rows"))
    unknown = given.join(known, F.col("state_name") == F.col("repaired"), "left_anti")
    pairs = unknown.withColumn("folded", folded("state_name")).join(targets, "folded")
    return saved(pairs.select("state_name", "repaired", "rows"), "name-repairs")


def repair_feed(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Feed rows with state names replaced as ``name_repairs`` found."""
    repaired = feed.join(names.select("state_name", "repaired"), "state_name", "left")
    name = F.coalesce("repaired", "state_name").alias("state_name")
    return repaired.select(*[name if c == "state_name" else c for c in feed.columns])


def key_repairs(population: DataFrame, survey: DataFrame, names: DataFrame) -> DataFrame:
    """(source, given, repaired, rows): every repaired key and how many rows had it.

    A population row's key is its state code followed by its county code.
    """

    def changed(source: str, table: DataFrame, given: Column, repaired: Column) -> DataFrame:
        keys = table.select(F.lit(source).alias("source"), given.alias("given"), repaired.alias("repaired"))
        return keys.where("given != repaired").groupBy("source", "given", "repaired").agg(F.count("*").alias("rows"))

    counties = changed("county_pop", population, F.concat("state", "county"), F.concat(padded("state", 2), padded("county", 3)))
    surveyed = changed("vaccine_hesitancy", survey, F.col("fips"), padded("fips", 5))
    states = names.select(F.lit("state_deaths_cases").alias("source"), F.col("state_name").alias("given"), "repaired", "rows")
    return counties.unionByName(surveyed).unionByName(states)


def rates_as_fractions(survey: DataFrame) -> DataFrame:
    """Survey rows whose hesitancy rates above 1, given as percentages, are fractions."""
    rates = ("percent_hesitant", "percent_strong_hesitant")
    return survey.withColumns({r: F.when(F.col(r) > 1, F.col(r) / 100).otherwise(F.col(r)) for r in rates})


def screen_feed(feed: DataFrame, after: datetime.date = CUTOFF, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """``feed`` with ``median_cases``, ``median_deaths`` and ``outlier``.

    The medians are exact, over all submissions that one state name has for days
    of the same month after ``after``.  An outlier's cases or deaths are more than
    ``factor`` times their median, or less than that part of it.  A NULL counter
    never decides; rows without a state name and older ones are never outliers.

    Medians come from counted values, so a repeated counter costs one entry.
    There is one row per state and month, which the feed's rows look up where
    they are.
    """
    month = F.when(F.col("submission_date") > F.lit(after), F.trunc("submission_date", "month"))
    medians = (
        feed.groupBy(F.col("state_name").alias("_name"), month.alias("_month"))
        .agg(F.median("tot_cases").alias("median_cases"), F.median("tot_death").alias("median_deaths"))
        .dropna(subset=["_name", "_month"])
    )
    medians = saved(medians, "month-medians")

    def far(counter: str, median: str) -> Column:
        value = F.col(counter).cast("double")
        return (value > F.col(median) * factor) | (value * factor < F.col(median))

    outlier = far("tot_cases", "median_cases") | far("tot_death", "median_deaths")
    rows = feed.join(medians, (F.col("state_name") == F.col("_name")) & (month == F.col("_month")), "left")
    return rows.select(*feed.columns, "median_cases", "median_deaths", F.coalesce(outlier, F.lit(False)).alias("outlier"))


def clean_inputs(population: DataFrame, survey: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs with repaired keys, rates as fractions, each county row
    once, and without outlying submissions."""
    screened = screen_feed(repair_feed(feed, name_repairs(feed, population)))
    return (
        repair_population(population).distinct(),
        rates_as_fractions(repair_survey(survey)).distinct(),
        screened.where("NOT outlier").select(*feed.columns),
    )
