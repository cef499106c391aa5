"""Data-quality reports: rows the datasets silently drop or double.

The reports follow the datasets' own matching rules (exact text keys), so each
row here explains a difference a reader would otherwise have to guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.functions.scalar import difference


def state_population_gap(head_counts: DataFrame, state_pop: DataFrame) -> DataFrame:
    """Total-row population beside the population of surveyed, matched counties.

    The gap shows counties lost to missing survey rows or unmatched keys.
    """
    joined = head_counts.join(state_pop, "state", "inner")
    return joined.select(
        "state",
        F.col("population_size").alias("surveyed_population"),
        "population_estimate",
        difference(F.col("population_estimate").cast("bigint"), "population_size").alias("gap"),
    )


def orphan_survey_rows(survey: DataFrame, keyed: DataFrame) -> DataFrame:
    """Survey rows whose key matches no population row (or is NULL).

    A left anti join: the population side contributes only its distinct keys.
    """
    keys = keyed.select("fips").where(F.col("fips").isNotNull()).distinct()
    return survey.join(keys, "fips", "left_anti").select(*survey.columns)


def orphan_series_states(feed: DataFrame, state_pop: DataFrame) -> DataFrame:
    """Feed state names with no total row of the same name, with row counts.

    The feed is counted per name first (partial counts in every map task), so
    only one row per name meets the anti join.
    """
    per_name = (
        feed.where(F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = state_pop.select(F.col("state").alias("state_name")).distinct()
    return per_name.join(names, "state_name", "left_anti")


def repeated_county_keys(keyed: DataFrame) -> DataFrame:
    """County keys on two or more population rows, with their number of rows."""
    return (
        keyed.where(F.col("fips").isNotNull())
        .groupBy("fips")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def submission_lateness(feed: DataFrame) -> DataFrame:
    """How late each reported state name's submissions arrive.

    The lag of a submission is ``created_at - submission_date`` in days.
    Per name: all submissions, those with both dates, those that arrived the
    same day, the next day or later, those dated before the day they describe
    (a data error), and the longest lag.
    """
    lag = F.datediff("created_at", "submission_date")
    return feed.groupBy(F.col("state_name").alias("state")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(lag).alias("dated"),
        F.count(F.when(lag == 0, 1)).alias("same_day"),
        F.count(F.when(lag == 1, 1)).alias("next_day"),
        F.count(F.when(lag > 1, 1)).alias("later"),
        F.count(F.when(lag < 0, 1)).alias("early"),
        F.max(lag).alias("max_lag_days"),
    )


def counter_revisions(feed: DataFrame) -> DataFrame:
    """How far re-sent submissions revise the counters of the same day.

    A state-day is every submission of one reported name for one dated day.
    Its spread is the highest minus the lowest reported counter.  Per name:
    dated days, days whose case or death counters were revised (spread above
    0), and the largest case and death spreads.  Two partial aggregations;
    neither gathers a state's rows in one place.
    """
    days = (
        feed.where(F.col("submission_date").isNotNull())
        .groupBy("state_name", "submission_date")
        .agg(
            difference(F.max("tot_cases"), F.min("tot_cases")).alias("case_spread"),
            difference(F.max("tot_death"), F.min("tot_death")).alias("death_spread"),
        )
    )
    revised = (F.col("case_spread") > 0) | (F.col("death_spread") > 0)
    return days.groupBy(F.col("state_name").alias("state")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(revised, 1)).alias("revised_days"),
        F.max("case_spread").alias("max_case_revision"),
        F.max("death_spread").alias("max_death_revision"),
    )
