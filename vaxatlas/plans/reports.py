"""Reports: lookups, rankings, report-wide tables, and growth and outcome summaries.

A report is a lazy DataFrame.  Showing it and exporting it are actions of the
caller; ``export_csv`` writes the same rows that a ``show`` or ``collect``
returns, because rankings order on a full set of tie-breakers.

Lookup values are bound as literals, never spliced into SQL text.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxatlas.constants import AVERAGE_DAYS, CUTOFF, EXPORT_K, REPORT_K
from vaxatlas.functions.scalar import difference, round_whole, safe_ratio, to_percent, to_whole_percent
from vaxatlas.operators.aggregates import matched_rollup, weighted_rate
from vaxatlas.operators.filters import filter_after_date, filter_by_key
from vaxatlas.operators.ordering import ranked
from vaxatlas.plans import datasets
from vaxatlas.plans.history import COUNTERS, last_submissions, present
from vaxatlas.sources.storage import saved

# The two hesitancy measures a ranking can order by, with their report column.
RANK_MEASURES = {
    "strong": "percent_strong_hesitant",
    "unsure": "percent_hesitant_unsure",
}


def all_county_reports(county_hesitancy: DataFrame) -> DataFrame:
    """The county report for every matched county: percentages rounded.

    Hesitant-or-unsure to 1 decimal, strongly hesitant to a whole percent;
    NULL stays NULL and repeated keys stay repeated.
    """
    return county_hesitancy.select(
        "fips",
        "state",
        "county",
        "population_size",
        to_percent("percent_hesitant_unsure").alias("percent_hesitant_unsure"),
        to_whole_percent("percent_strong_hesitant").alias("percent_strong_hesitant"),
    )


def county_report(county_hesitancy: DataFrame, fips: str) -> DataFrame:
    """Hesitancy figures of one county chosen by its exact 5-character key."""
    rows = filter_by_key(all_county_reports(county_hesitancy), "fips", fips)
    return rows.drop("fips")


def state_report(state_profile: DataFrame, state: str) -> DataFrame:
    """The profile row(s) of one state chosen by exact, case-sensitive name."""
    return filter_by_key(state_profile, "state", state)


def state_totals_report(counter_range: DataFrame, state: str) -> DataFrame:
    """Highest cumulative cases and deaths of one state after the cutoff.

    These are maxima over all submissions after the cutoff, not the values of
    the latest submission.  The filter on the grouping key is pushed below the
    aggregation, so only the chosen state's feed rows are aggregated.
    """
    return filter_by_key(counter_range, "state", state).select(
        "state",
        F.col("cases_max").alias("total_cases"),
        F.col("deaths_max").alias("total_deaths"),
    )


def hesitancy_ranking(
    outcomes: DataFrame, measure: str, direction: str, k: int = REPORT_K
) -> DataFrame:
    """States ranked by a rounded hesitancy percentage, with their outcomes.

    ``measure`` is ``strong`` or ``unsure``; ``direction`` is ``greatest``
    (descending, NULLs last) or ``least`` (ascending, NULLs first).
    """
    if measure not in RANK_MEASURES:
        raise ValueError(f"measure must be one of {tuple(RANK_MEASURES)}, got {measure!r}")
    column = RANK_MEASURES[measure]
    rows = outcomes.select("state", column, "cases_per_100000", "deaths_per_100000")
    return ranked(rows, column, direction, k)


def unsure_export_rows(
    outcomes: DataFrame, direction: str = "greatest", k: int = EXPORT_K
) -> DataFrame:
    """The hesitant-or-unsure ranking as exported: 50 rows where 10 are shown."""
    return hesitancy_ranking(outcomes, "unsure", direction, k)


def state_dashboard(counter_range: DataFrame, state_pop: DataFrame, rates: DataFrame) -> DataFrame:
    """Every figure the state reports show, one row per matching state pair.

    The outcomes report joined to the counter range on state.  The range is
    unique per state, so that join only adds the highest totals; they are
    carried through the outcomes plan instead, which reads the feed once.
    """
    totals = ("cases_max", "deaths_max")
    growth = datasets.state_growth(counter_range, state_pop, carry=totals)
    per_100k = datasets.state_per_100k(growth, carry=totals)
    outcomes = datasets.outcomes_vs_hesitancy(per_100k, rates, carry=totals)
    return outcomes.select(
        "state",
        "percent_hesitant_unsure",
        "percent_strong_hesitant",
        "cases_per_100000",
        "deaths_per_100000",
        F.col("cases_max").alias("total_cases"),
        F.col("deaths_max").alias("total_deaths"),
    )


def monthly_growth(feed: DataFrame, after: datetime.date = CUTOFF) -> DataFrame:
    """In which months cases and deaths rose, per reported state name.

    Over submissions after ``after``, by the month of the day they describe:
    how far the month raised the state's highest counter so far.  Revisions
    downward never count as growth.  The first month starts from the lowest
    counter of the whole period, so a state's months add up to its growth over
    that period.
    """
    rows = filter_after_date(feed, "submission_date", after)
    counters = {"cases_growth": "tot_cases", "deaths_growth": "tot_death"}
    months = rows.groupBy(F.col("state_name").alias("state"), F.trunc("submission_date", "month").alias("month")).agg(
        *[f(c).alias(f"_{name}_{c}") for c in counters.values() for name, f in (("max", F.max), ("min", F.min))],
        F.count(F.lit(1)).alias("submissions"),
    )
    state = Window.partitionBy("state")
    so_far = state.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    before = state.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def rise(counter: str) -> Column:
        start = F.coalesce(F.max(f"_max_{counter}").over(before), F.min(f"_min_{counter}").over(state))
        return difference(F.max(f"_max_{counter}").over(so_far), start)

    return months.select("state", "month", *[rise(c).alias(name) for name, c in counters.items()], "submissions")


def hesitancy_outcome_correlation(per_100k: DataFrame, rates: DataFrame) -> DataFrame:
    """Across states, the Pearson correlation of hesitancy with outcomes.

    One row: the number of states with every measure present, and the
    correlation of the unrounded hesitant-or-unsure and strongly hesitant
    fractions with cases and deaths per 100,000 since the cutoff.  A state
    missing any measure is left out of every correlation, so all four use
    the same states.  A state with several total rows counts once, with the
    highest value of each measure.  NULL when fewer than two states remain or
    a measure does not vary.
    """
    measures = ["percent_hesitant_unsure", "percent_strong_hesitant", "cases_per_100000", "deaths_per_100000"]
    joined = datasets.join_outcomes_rates(per_100k, rates).dropna(subset=measures)
    states = joined.groupBy("state").agg(*[F.max(m).alias(m) for m in measures])

    def correlation(x: str, y: str) -> Column:
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    return states.agg(
        F.count(F.lit(1)).alias("states"),
        correlation("percent_hesitant_unsure", "cases_per_100000").alias("unsure_cases"),
        correlation("percent_hesitant_unsure", "deaths_per_100000").alias("unsure_deaths"),
        correlation("percent_strong_hesitant", "cases_per_100000").alias("strong_cases"),
        correlation("percent_strong_hesitant", "deaths_per_100000").alias("strong_deaths"),
    )


def latest_state_totals(feed: DataFrame, after: datetime.date = CUTOFF) -> DataFrame:
    """Per reported state name: the latest reported counters beside the maxima.

    The latest counters are those of the most recent day any submission
    describes, as reported by the last submission to arrive for that day
    (``created_at``; among submissions of the same arrival day the higher
    counters).  The totals report shows maxima after ``after`` instead; the
    two differ where a later submission revised the counters downward.

    The first pass finds each state's latest day, the second one reads only
    that day's submissions.
    """
    recent = F.col("submission_date") > F.lit(after)
    days = feed.groupBy(F.col("state_name").alias("state")).agg(
        F.max("submission_date").alias("latest_day"),
        F.max(F.when(recent, F.col("tot_cases"))).alias("total_cases"),
        F.max(F.when(recent, F.col("tot_death"))).alias("total_deaths"),
    )
    days = saved(days.where("latest_day IS NOT NULL"), "latest-days")
    same_day = F.col("state").eqNullSafe(F.col("state_name")) & (F.col("submission_date") == F.col("latest_day"))
    totals = ["state", "latest_day", "total_cases", "total_deaths"]
    last = F.max(F.struct("created_at", "tot_cases", "tot_death")).alias("last")
    return feed.join(days, same_day).groupBy(*totals).agg(last).select(
        "state",
        "latest_day",
        F.col("last.tot_cases").alias("latest_cases"),
        F.col("last.tot_death").alias("latest_deaths"),
        "total_cases",
        "total_deaths",
    )


def vaccination_vs_outcomes(keyed: DataFrame, survey: DataFrame, per_100k: DataFrame) -> DataFrame:
    """States by their fully vaccinated share, with their outcomes.

    The share is weighted by county population; a county without a rate still
    adds its population.  It is a percentage with 1 decimal, the outcomes are
    whole numbers per 100,000 residents.  Highest share first, NULL last.
    """
    shares = weighted_rate(keyed, survey, "fips", "stname", "popestimate2020", "percent_vax").withColumnRenamed("stname", "state")
    rows = shares.join(per_100k, "state").select(
        "state",
        to_percent("rate").alias("percent_vaccinated"),
        round_whole("cases_per_100000").alias("cases_per_100000"),
        round_whole("deaths_per_100000").alias("deaths_per_100000"),
    )
    return rows.orderBy(F.desc_nulls_last("percent_vaccinated"), "state")


#: Population groups and the survey column with their share of a county's residents.
GROUPS = {g: f"percent_{g}" for g in ("hispanic", "asian", "black", "white")}


def hesitancy_by_group(keyed: DataFrame, survey: DataFrame) -> DataFrame:
    """Per state and population group, the hesitancy of its members' counties.

    Each county's rates count by the number of group members who live there.
    Four rows per state.  A county without a rate still adds its members; a
    group without members has no rates.
    """
    columns = {}
    for group, share in GROUPS.items():
        columns |= {f"{group}_members": F.col(share)}
        columns |= {f"{group}_{r}": F.col(share) * F.col(f"percent_{r}") for r in ("hesitant", "strong_hesitant")}
    rates = survey.select("fips", *[c.alias(name) for name, c in columns.items()])
    states = matched_rollup(keyed, rates, on="fips", group="stname", weight="popestimate2020", rates={c: c for c in columns})
    groups = [
        F.struct(
            F.lit(group).alias("population_group"),
            F.col(f"{group}_members").alias("members"),
            safe_ratio(f"{group}_hesitant", f"{group}_members").alias("percent_hesitant_unsure"),
            safe_ratio(f"{group}_strong_hesitant", f"{group}_members").alias("percent_strong_hesitant"),
        )
        for group in GROUPS
    ]
    return states.select(F.col("stname").alias("state"), F.inline(F.array(*groups)))


def county_priorities(county_hesitancy: DataFrame) -> DataFrame:
    """Each state's counties by their number of strongly hesitant residents.

    ``priority`` is 1 for the most; ties share it, and the next ones are skipped.
    ``share`` is the county's part of the state's sum, ``running_share`` that of
    all counties up to its priority; both are NULL if the sum is 0.  Counties
    without a number are left out.

    Repeated rows are counted before they are ranked and repeated afterwards, so
    a state's window holds its distinct counties only.
    """
    columns = ["fips", "state", "county", "strong_hesitant"]
    counties = county_hesitancy.where("strong_hesitant IS NOT NULL").groupBy(*columns).agg(F.count("*").alias("copies"))
    state = Window.partitionBy("state")
    down = state.orderBy(F.desc("strong_hesitant"))
    people = F.col("copies") * F.col("strong_hesitant")
    tied = F.sum("copies").over(Window.partitionBy("state", "strong_hesitant"))
    ranked_counties = counties.select(
        *columns,
        (F.sum("copies").over(down) - tied + 1).alias("priority"),
        safe_ratio("strong_hesitant", F.sum(people).over(state)).alias("share"),
        safe_ratio(F.sum(people).over(down), F.sum(people).over(state)).alias("running_share"),
        "copies",
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return ranked_counties.withColumn("copies", copies).drop("copies")


def daily_incidence(submissions: DataFrame, days: int = AVERAGE_DAYS) -> DataFrame:
    """One series per state from the re-sent counters: totals, changes, averages.

    ``submissions`` are parsed feed lines with their file and line.  The last one
    to arrive for a state and day counts: that of the last file by name, then of
    the last line.  Those without a name, a day or either total are ignored.
    """
    complete = present("submission_date", "state_name", *COUNTERS)
    return incidence(last_submissions(submissions, complete), days)


def incidence(series: DataFrame, days: int = AVERAGE_DAYS) -> DataFrame:
    """Changes and averages of ``series`` (state, day, tot_cases, tot_death), one row per state and day.

    ``new_cases`` and ``new_deaths`` are the change since the state's previous
    day that has a row, negative after a correction.  The averages per day go back
    to the latest row at least ``days`` days earlier.
    """
    series = series.select("state", "day", *COUNTERS, F.unix_date("day").alias("at"))
    by_day = Window.partitionBy("state").orderBy("at")
    earlier = by_day.rangeBetween(Window.unboundedPreceding, -days)

    def new(counter: str) -> Column:
        return F.col(counter).cast("long") - F.lag(counter).over(by_day)

    def per_day(counter: str) -> Column:
        return (F.col(counter).cast("long") - F.last(counter).over(earlier)) / (F.col("at") - F.last("at").over(earlier))

    return series.select(
        "state",
        "day",
        *COUNTERS,
        new("tot_cases").alias("new_cases"),
        new("tot_death").alias("new_deaths"),
        per_day("tot_cases").alias("cases_per_day"),
        per_day("tot_death").alias("deaths_per_day"),
    )
