"""The ten derived datasets, as functions from DataFrames to a DataFrame.

Lineage::

    population -> keyed_counties -> county_hesitancy
    keyed_counties + survey -> state_head_counts -> state_rates
    feed -> state_counter_range ----------------+
    population -> state_population -> state_growth -> state_per_100k
    state_per_100k + state_rates -> outcomes_vs_hesitancy
    state_rates + state_population -> state_profile

Two state populations exist on purpose: hesitancy rates divide by the sum over
surveyed, matched counties, while per-capita outcomes and the profile use the
state's total row.  All joins are inner equi-joins on exact text; unmatched
names vanish.  Every state-level join happens after aggregation, so both of its
sides hold about one row per state and the planner broadcasts them (its size
check admits them; with adaptive execution the check runs again on the real
sizes).  Only a dataset's final consumer sorts; the datasets themselves are
unordered.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.constants import CUTOFF, PER_CAPITA_BASE, TOTAL_ROW_COUNTY
from vaxatlas.functions.scalar import (
    concat_key,
    difference,
    per_capita,
    rate_to_count,
    round_whole,
    safe_ratio,
    to_percent,
    to_whole_percent,
)
from vaxatlas.operators.aggregates import grouped_min_max, matched_rollup
from vaxatlas.operators.filters import filter_after_date, filter_total_rows

SURVEY_RATES = ("percent_hesitant", "percent_strong_hesitant")


def keyed_counties(population: DataFrame) -> DataFrame:
    """Every population row with its county key ``fips``, totals included."""
    return population.select(
        concat_key("state", "county").alias("fips"),
        "stname",
        "ctyname",
        "popestimate2020",
    )


def join_county_survey(keyed: DataFrame, survey: DataFrame) -> DataFrame:
    """Keyed population rows paired with survey rows of an equal ``fips``.

    Exact text equality, no padding: '1005' does not match '01005'.  A key
    repeated on both sides gives every pair, as an inner join defines.
    """
    rates = survey.select("fips", *SURVEY_RATES)
    return keyed.join(rates, "fips", "inner").select(
        "fips", "stname", "ctyname", "popestimate2020", *SURVEY_RATES
    )


def county_hesitancy(keyed: DataFrame, survey: DataFrame) -> DataFrame:
    """Matched counties with their survey fractions and fractional head counts."""
    pairs = join_county_survey(keyed, survey)
    return pairs.select(
        "fips",
        F.col("stname").alias("state"),
        F.col("ctyname").alias("county"),
        F.col("popestimate2020").alias("population_size"),
        F.col("percent_hesitant").alias("percent_hesitant_unsure"),
        F.col("percent_strong_hesitant"),
        rate_to_count("percent_hesitant", "popestimate2020").alias("hesitant_unsure"),
        rate_to_count("percent_strong_hesitant", "popestimate2020").alias(
            "strong_hesitant"
        ),
    )


def state_head_counts(keyed: DataFrame, survey: DataFrame) -> DataFrame:
    """Per state: matched county population and summed fractional head counts.

    Equal to grouping ``county_hesitancy`` by state and summing, but each side
    is first reduced to one row per county key (see ``matched_rollup``), so
    repeated keys never multiply rows.  A county whose rate is NULL still
    adds its population, which lowers its state's rate later.
    """
    return matched_rollup(
        keyed,
        survey,
        on="fips",
        group="stname",
        weight="popestimate2020",
        rates={
            "hesitant_unsure": "percent_hesitant",
            "strong_hesitant": "percent_strong_hesitant",
        },
        weight_name="population_size",
    ).select(
        F.col("stname").alias("state"), "population_size", "hesitant_unsure", "strong_hesitant"
    )


def state_rates(head_counts: DataFrame) -> DataFrame:
    """Population-weighted hesitant and strongly hesitant fractions per state."""
    return head_counts.select(
        "state",
        safe_ratio("hesitant_unsure", "population_size").alias("percent_hesitant_unsure"),
        safe_ratio("strong_hesitant", "population_size").alias("percent_strong_hesitant"),
    )


def state_counter_range(feed: DataFrame, after: datetime.date = CUTOFF) -> DataFrame:
    """Lowest and highest cumulative deaths and cases per state name after a day.

    Groups by the reported name exactly: case, spaces and accent forms make
    separate groups and NULL is one group.  ``created_at`` plays no part.
    """
    rows = filter_after_date(feed, "submission_date", after)
    return grouped_min_max(
        rows,
        "state_name",
        {"tot_death": ("deaths_min", "deaths_max"), "tot_cases": ("cases_min", "cases_max")},
    ).withColumnRenamed("state_name", "state")


def state_population(population: DataFrame, total: str = TOTAL_ROW_COUNTY) -> DataFrame:
    """Each state's population from its total row; repeated totals stay."""
    return filter_total_rows(population, "county", total).select(
        F.col("stname").alias("state"), F.col("popestimate2020").alias("population_estimate")
    )


def join_range_population(counter_range: DataFrame, state_pop: DataFrame) -> DataFrame:
    """Counter ranges beside the total-row population of the same state name."""
    return counter_range.join(state_pop, "state", "inner").select(
        "state", "deaths_min", "deaths_max", "cases_min", "cases_max", "population_estimate"
    )


def state_growth(
    counter_range: DataFrame, state_pop: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Growth after the cutoff (maximum minus minimum) beside the population.

    ``carry`` names range columns to pass through unchanged.
    """
    return join_range_population(counter_range, state_pop).select(
        "state",
        difference("deaths_max", "deaths_min").alias("deaths_since"),
        difference("cases_max", "cases_min").alias("cases_since"),
        "population_estimate",
        *carry,
    )


def state_per_100k(
    growth: DataFrame, base: int = PER_CAPITA_BASE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Growth per ``base`` residents, unrounded; NULL for a 0 or NULL population."""
    return growth.select(
        "state",
        per_capita("deaths_since", "population_estimate", base).alias("deaths_per_100000"),
        per_capita("cases_since", "population_estimate", base).alias("cases_per_100000"),
        *carry,
    )


def join_outcomes_rates(
    per_100k: DataFrame, rates: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per-capita outcomes beside the state's hesitancy fractions, unrounded."""
    return per_100k.join(rates, "state", "inner").select(
        "state",
        "deaths_per_100000",
        "cases_per_100000",
        "percent_hesitant_unsure",
        "percent_strong_hesitant",
        *carry,
    )


def outcomes_vs_hesitancy(
    per_100k: DataFrame, rates: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Hesitancy percentages (1 decimal) beside outcomes per 100,000 (whole).

    Rounding happens only here, after every aggregation.
    """
    return join_outcomes_rates(per_100k, rates, carry).select(
        "state",
        to_percent("percent_hesitant_unsure").alias("percent_hesitant_unsure"),
        to_percent("percent_strong_hesitant").alias("percent_strong_hesitant"),
        round_whole("cases_per_100000").alias("cases_per_100000"),
        round_whole("deaths_per_100000").alias("deaths_per_100000"),
        *carry,
    )


def join_rates_population(rates: DataFrame, state_pop: DataFrame) -> DataFrame:
    """State hesitancy fractions beside the state's total-row population."""
    return rates.join(state_pop, "state", "inner").select(
        "state", "percent_hesitant_unsure", "percent_strong_hesitant", "population_estimate"
    )


def state_profile(rates: DataFrame, state_pop: DataFrame) -> DataFrame:
    """Total population, hesitant percentage (1 decimal), strong (whole)."""
    return join_rates_population(rates, state_pop).select(
        "state",
        F.col("population_estimate").alias("state_population_estimate"),
        to_percent("percent_hesitant_unsure").alias("percent_hesitant_unsure"),
        to_whole_percent("percent_strong_hesitant").alias("percent_strong_hesitant"),
    )


class Model:
    """The ten datasets over one set of inputs, each built on first use.

    Each attribute is a DataFrame built once and shared, so a report that
    reads the feed through two branches uses one plan fragment for it (Spark
    reuses the identical exchange).  Datasets a caller never touches are never
    planned.
    """

    NAMES = (
        "keyed_counties",
        "county_hesitancy",
        "state_head_counts",
        "state_rates",
        "state_counter_range",
        "state_population",
        "state_growth",
        "state_per_100k",
        "outcomes_vs_hesitancy",
        "state_profile",
    )

    def __init__(
        self,
        population: DataFrame,
        survey: DataFrame,
        feed: DataFrame,
        after: datetime.date = CUTOFF,
    ) -> None:
        self.population = population
        self.survey = survey
        self.feed = feed
        self.after = after

    @cached_property
    def keyed_counties(self) -> DataFrame:
        return keyed_counties(self.population)

    @cached_property
    def county_hesitancy(self) -> DataFrame:
        return county_hesitancy(self.keyed_counties, self.survey)

    @cached_property
    def state_head_counts(self) -> DataFrame:
        return state_head_counts(self.keyed_counties, self.survey)

    @cached_property
    def state_rates(self) -> DataFrame:
        return state_rates(self.state_head_counts)

    @cached_property
    def state_counter_range(self) -> DataFrame:
        return state_counter_range(self.feed, self.after)

    @cached_property
    def state_population(self) -> DataFrame:
        return state_population(self.population)

    @cached_property
    def state_growth(self) -> DataFrame:
        return state_growth(self.state_counter_range, self.state_population)

    @cached_property
    def state_per_100k(self) -> DataFrame:
        return state_per_100k(self.state_growth)

    @cached_property
    def outcomes_vs_hesitancy(self) -> DataFrame:
        return outcomes_vs_hesitancy(self.state_per_100k, self.state_rates)

    @cached_property
    def state_profile(self) -> DataFrame:
        return state_profile(self.state_rates, self.state_population)
