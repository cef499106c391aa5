"""Survey keys that match no county, matched by the spelling of the names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxatlas.constants import TOTAL_ROW_COUNTY
from vaxatlas.functions.scalar import concat_key
from vaxatlas.plans.cleaning import folded

#: Characters by which the names of a matched pair may differ.
TYPING_ERRORS = 2


def match_counties(population: DataFrame, survey: DataFrame, errors: int = TYPING_ERRORS) -> DataFrame:
    """(survey_fips, county_fips, distance) of survey keys and county keys that
    belong together though they differ.

    Only keys that match nothing as they are take part.  Two keys are as far apart
    as their most similar county names within one state, both ``folded``: the
    fewest characters to insert, delete or replace.  A pair counts if that is at
    most ``errors`` and each is the other's only nearest key; ambiguous keys stay
    unmatched.

    Names meet within their state alone, and only those of unmatched keys.
    """
    counties = population.where(F.col("county") != TOTAL_ROW_COUNTY).select(
        concat_key("state", "county").alias("county_fips"), F.col("stname").alias("state_name"), F.col("ctyname").alias("name")
    )
    surveyed = survey.select(F.col("fips").alias("survey_fips"), "state_name", F.col("county_name").alias("name"))
    every = population.select(concat_key("state", "county").alias("county_fips")).dropna()
    unknown = surveyed.join(every, F.col("survey_fips") == F.col("county_fips"), "left_anti")
    missing = counties.join(surveyed.select("survey_fips"), F.col("survey_fips") == F.col("county_fips"), "left_anti")

    def names(rows: DataFrame, key: str) -> DataFrame:
        spelt = rows.dropna().distinct().select(key, folded("state_name").alias("state"), folded("name").alias(f"{key}_name"))
        return spelt.distinct()

    apart = F.levenshtein("survey_fips_name", "county_fips_name", errors)  # -1 beyond
    pairs = names(unknown, "survey_fips").join(names(missing, "county_fips"), "state").select("survey_fips", "county_fips", apart.alias("distance"))
    pairs = pairs.where("distance >= 0").groupBy("survey_fips", "county_fips").agg(F.min("distance").alias("distance"))

    def only_nearest(key: str) -> list:
        nearest = Window.partitionBy(key)
        return [F.min("distance").over(nearest).alias(f"{key}_least"), F.count("*").over(Window.partitionBy(key, "distance")).alias(f"{key}_ties")]

    ranked = pairs.select("*", *only_nearest("survey_fips"), *only_nearest("county_fips"))
    mutual = "distance = survey_fips_least AND distance = county_fips_least AND survey_fips_ties = 1 AND county_fips_ties = 1"
    return ranked.where(mutual).select("survey_fips", "county_fips", "distance")


def repair_matched(survey: DataFrame, matches: DataFrame) -> DataFrame:
    """``survey`` with every matched key replaced by its county's."""
    key = F.coalesce("county_fips", "fips").alias("fips")
    joined = survey.join(matches, F.col("fips") == F.col("survey_fips"), "left")
    return joined.select(*[key if c == "fips" else c for c in survey.columns])
