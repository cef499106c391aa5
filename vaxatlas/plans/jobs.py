"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables from ``folder`` (see ``vaxatlas.sources.tables``)
and returns a lazy DataFrame; nothing runs until the caller acts on it.  Jobs
that write (tables, exports) put their output in a fresh folder under the
session's shared folder unless the caller names one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxatlas.constants import CUTOFF, EXPORT_K, REPORT_K
from vaxatlas.functions import scalar as fx
from vaxatlas.operators import aggregates, filters, ordering
from vaxatlas.plans import cleaning, datasets, epidemics, history, matching, medians, preview, quality, refresh, reports, uncertainty
from vaxatlas.plans.datasets import Model
from vaxatlas.plans.views import define_views
from vaxatlas.schemas import FEED
from vaxatlas.sources import catalog, delimited, feed_files, loads
from vaxatlas.sources.export import export_csv as write_csv
from vaxatlas.sources.export import read_export
from vaxatlas.sources.storage import new_folder
from vaxatlas.sources.tables import read_feed, read_lines, read_population, read_survey, read_table


def model(spark: SparkSession, folder: str, after: datetime.date = CUTOFF) -> Model:
    """The ten datasets over the stored input tables in ``folder``."""
    return Model(
        read_population(spark, folder),
        read_survey(spark, folder),
        read_feed(spark, folder),
        after,
    )


def _maybe_export(spark: SparkSession, rows: DataFrame, export_to: str | None) -> DataFrame:
    if export_to is not None:
        write_csv(spark, rows, export_to)
    return rows


# The ten datasets -----------------------------------------------------------


def keyed_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Every population row with its county key, state total rows included."""
    return model(spark, folder).keyed_counties


def county_hesitancy(spark: SparkSession, folder: str) -> DataFrame:
    """Matched counties with survey fractions and head counts, by county key."""
    return ordering.sort_by_key(model(spark, folder).county_hesitancy, "fips")


def state_head_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched county population and head counts summed per state."""
    return model(spark, folder).state_head_counts


def state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted hesitancy fractions per state, by strong fraction ascending."""
    return ordering.sort_by_rate(model(spark, folder).state_rates)


def state_counter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest counters per reported state name after the cutoff."""
    return model(spark, folder).state_counter_range


def state_population(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's population from its total row."""
    return model(spark, folder).state_population


def state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth after the cutoff beside the state's total population."""
    return model(spark, folder).state_growth


def state_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Growth after the cutoff per 100,000 residents, unrounded."""
    return model(spark, folder).state_per_100k


def outcomes_vs_hesitancy(spark: SparkSession, folder: str) -> DataFrame:
    """Hesitancy percentages beside outcomes per 100,000, rounded."""
    return model(spark, folder).outcomes_vs_hesitancy


def state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Total population beside rounded hesitancy percentages per state."""
    return model(spark, folder).state_profile


# Reports --------------------------------------------------------------------


def county_report(
    spark: SparkSession, folder: str, fips: str = "06001", export_to: str | None = None
) -> DataFrame:
    """One county's hesitancy figures; optionally exported as CSV.

    ``fips`` defaults to an example key; callers pass the county they want.
    """
    rows = reports.county_report(model(spark, folder).county_hesitancy, fips)
    return _maybe_export(spark, rows, export_to)


def state_report(
    spark: SparkSession,
    folder: str,
    state: str = "Estoria Grande",
    export_to: str | None = None,
) -> DataFrame:
    """One state's population and rounded hesitancy; optionally exported.

    ``state`` defaults to an example name; callers pass the state they want.
    """
    rows = reports.state_report(model(spark, folder).state_profile, state)
    return _maybe_export(spark, rows, export_to)


def state_totals_report(
    spark: SparkSession,
    folder: str,
    state: str = "Estoria Grande",
    export_to: str | None = None,
) -> DataFrame:
    """One state's highest cases and deaths after the cutoff; optionally exported.

    ``state`` defaults to an example name; callers pass the state they want.
    """
    rows = reports.state_totals_report(model(spark, folder).state_counter_range, state)
    return _maybe_export(spark, rows, export_to)


def _ranking(
    spark: SparkSession,
    folder: str,
    measure: str,
    direction: str,
    k: int,
    export_to: str | None,
) -> DataFrame:
    outcomes = model(spark, folder).outcomes_vs_hesitancy
    rows = reports.hesitancy_ranking(outcomes, measure, direction, k)
    return _maybe_export(spark, rows, export_to)


def strong_greatest(
    spark: SparkSession, folder: str, k: int = REPORT_K, export_to: str | None = None
) -> DataFrame:
    """States with the greatest strongly hesitant percentage, with outcomes."""
    return _ranking(spark, folder, "strong", "greatest", k, export_to)


def strong_least(
    spark: SparkSession, folder: str, k: int = REPORT_K, export_to: str | None = None
) -> DataFrame:
    """States with the least strongly hesitant percentage, NULL first."""
    return _ranking(spark, folder, "strong", "least", k, export_to)


def unsure_greatest(
    spark: SparkSession, folder: str, k: int = REPORT_K, export_to: str | None = None
) -> DataFrame:
    """States with the greatest hesitant-or-unsure percentage, with outcomes."""
    return _ranking(spark, folder, "unsure", "greatest", k, export_to)


def unsure_least(
    spark: SparkSession, folder: str, k: int = REPORT_K, export_to: str | None = None
) -> DataFrame:
    """States with the least hesitant-or-unsure percentage, NULL first."""
    return _ranking(spark, folder, "unsure", "least", k, export_to)


def unsure_export(
    spark: SparkSession,
    folder: str,
    direction: str = "greatest",
    k: int = EXPORT_K,
    export_to: str | None = None,
) -> DataFrame:
    """The hesitant-or-unsure ranking written as CSV, 50 rows by default.

    Writes to ``export_to`` (a fresh folder under the shared folder when not
    given) and returns the rows written.
    """
    rows = _ranking(spark, folder, "unsure", direction, k, None).persist()  # k rows, written and returned
    return _maybe_export(spark, rows, export_to or new_folder(spark, "unsure-export"))


def all_county_reports(
    spark: SparkSession, folder: str, export_to: str | None = None
) -> DataFrame:
    """The county report of every matched county, written as one CSV export.

    Writes to ``export_to`` (a fresh folder under the shared folder when not
    given) and returns the rows written.
    """
    rows = reports.all_county_reports(model(spark, folder).county_hesitancy)
    return _maybe_export(spark, rows, export_to or new_folder(spark, "county-reports"))


def state_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Hesitancy, per-capita growth and highest totals per reported state."""
    m = model(spark, folder)
    return reports.state_dashboard(m.state_counter_range, m.state_population, m.state_rates)


# Data-quality reports -------------------------------------------------------


def state_population_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Total-row population against the surveyed, matched population."""
    m = model(spark, folder)
    return quality.state_population_gap(m.state_head_counts, m.state_population)


def orphan_survey_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows that every county report silently drops."""
    m = model(spark, folder)
    return quality.orphan_survey_rows(m.survey, m.keyed_counties)


def orphan_series_states(spark: SparkSession, folder: str) -> DataFrame:
    """Feed state names without a total row, with their feed row counts."""
    m = model(spark, folder)
    return quality.orphan_series_states(m.feed, m.state_population)


def repeated_county_keys(spark: SparkSession, folder: str) -> DataFrame:
    """County keys that occur on more than one population row."""
    return quality.repeated_county_keys(model(spark, folder).keyed_counties)


# Single operators over the stored tables ------------------------------------


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Population columns under descriptive names, every row kept."""
    return filters.project_rename(
        read_population(spark, folder),
        {
            "state": "state_code",
            "county": "county_code",
            "STNAME": "state_name",
            "ctyname": "county_name",
            "popestimate2020": "population",
        },
    )


def filter_total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows whose county code is the total-row code."""
    return filters.filter_total_rows(read_population(spark, folder))


def filter_by_key(
    spark: SparkSession, folder: str, state_name: str = "Estoria Grande"
) -> DataFrame:
    """Feed rows of one state chosen by exact name (an example name by default)."""
    return filters.filter_by_key(read_feed(spark, folder), "state_name", state_name)


def filter_after_date(
    spark: SparkSession, folder: str, after: datetime.date = CUTOFF
) -> DataFrame:
    """Feed rows describing days strictly after the cutoff."""
    return filters.filter_after_date(read_feed(spark, folder), "submission_date", after)


def join_county_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed population rows paired with survey rows on the county key."""
    m = model(spark, folder)
    return datasets.join_county_survey(m.keyed_counties, m.survey)


def join_range_population(spark: SparkSession, folder: str) -> DataFrame:
    """Counter ranges beside the state's total-row population."""
    m = model(spark, folder)
    return datasets.join_range_population(m.state_counter_range, m.state_population)


def join_outcomes_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita outcomes beside hesitancy fractions, unrounded."""
    m = model(spark, folder)
    return datasets.join_outcomes_rates(m.state_per_100k, m.state_rates)


def join_rates_population(spark: SparkSession, folder: str) -> DataFrame:
    """Hesitancy fractions beside the state's total-row population."""
    m = model(spark, folder)
    return datasets.join_rates_population(m.state_rates, m.state_population)


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Population and head counts summed by state over matched counties."""
    m = model(spark, folder)
    return aggregates.matched_rollup(
        m.keyed_counties,
        m.survey,
        on="fips",
        group="stname",
        weight="popestimate2020",
        rates={"hesitant": "percent_hesitant", "strong": "percent_strong_hesitant"},
        weight_name="population",
    ).withColumnRenamed("stname", "state")


def grouped_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest counters per reported state name over the whole feed."""
    return aggregates.grouped_min_max(
        read_feed(spark, folder),
        "state_name",
        {"tot_death": ("deaths_min", "deaths_max"), "tot_cases": ("cases_min", "cases_max")},
    ).withColumnRenamed("state_name", "state")


def weighted_rate(spark: SparkSession, folder: str) -> DataFrame:
    """County vaccination rate rolled up to states, weighted by population."""
    m = model(spark, folder)
    rates = aggregates.weighted_rate(m.keyed_counties, m.survey, "fips", "stname", "popestimate2020", "percent_vax")
    return rates.withColumnRenamed("stname", "state")


def counter_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of cases and deaths per reported state name after the cutoff."""
    return aggregates.counter_growth(read_feed(spark, folder))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed population rows in ascending county-key order."""
    return ordering.sort_by_key(model(spark, folder).keyed_counties, "fips")


def sort_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """States by unrounded strongly hesitant fraction, ascending."""
    return ordering.sort_by_rate(model(spark, folder).state_rates)


def top_k(spark: SparkSession, folder: str, k: int = REPORT_K) -> DataFrame:
    """The states with the greatest cases per 100,000 since the cutoff."""
    rows = model(spark, folder).state_per_100k
    return ordering.top_k(rows, "cases_per_100000", k)


def bottom_k(spark: SparkSession, folder: str, k: int = REPORT_K) -> DataFrame:
    """The states with the least deaths per 100,000 since the cutoff."""
    rows = model(spark, folder).state_per_100k
    return ordering.bottom_k(rows, "deaths_per_100000", k)


def concat_key(spark: SparkSession, folder: str) -> DataFrame:
    """State and county codes with the county key built from them."""
    pop = read_population(spark, folder)
    return pop.select("state", "county", fx.concat_key("state", "county").alias("fips"))


def rate_to_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional head counts of every matched county pair."""
    pairs = join_county_survey(spark, folder)
    return pairs.select(
        "fips",
        fx.rate_to_count("percent_hesitant", "popestimate2020").alias("hesitant_unsure"),
        fx.rate_to_count("percent_strong_hesitant", "popestimate2020").alias(
            "strong_hesitant"
        ),
    )


def difference(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's counter range as growth: higher minus lower value."""
    ranges = model(spark, folder).state_counter_range
    return ranges.select(
        "state",
        fx.difference("deaths_max", "deaths_min").alias("deaths_since"),
        fx.difference("cases_max", "cases_min").alias("cases_since"),
    )


def safe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Summed head counts over summed population, NULL on a zero divisor."""
    counts = model(spark, folder).state_head_counts
    return counts.select(
        "state",
        fx.safe_ratio("hesitant_unsure", "population_size").alias("hesitant_ratio"),
        fx.safe_ratio("strong_hesitant", "population_size").alias("strong_ratio"),
    )


def per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Growth counts per 100,000 residents."""
    growth = model(spark, folder).state_growth
    return growth.select(
        "state",
        fx.per_capita("deaths_since", "population_estimate").alias("deaths_per_100000"),
        fx.per_capita("cases_since", "population_estimate").alias("cases_per_100000"),
    )


def to_percent(spark: SparkSession, folder: str) -> DataFrame:
    """State fractions as percentages with one decimal."""
    rates = model(spark, folder).state_rates
    return rates.select(
        "state",
        fx.to_percent("percent_hesitant_unsure").alias("percent_hesitant_unsure"),
        fx.to_percent("percent_strong_hesitant").alias("percent_strong_hesitant"),
    )


def round_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Per-100,000 rates rounded to whole numbers, kept as doubles."""
    rows = model(spark, folder).state_per_100k
    return rows.select(
        "state",
        fx.round_whole("deaths_per_100000").alias("deaths_per_100000"),
        fx.round_whole("cases_per_100000").alias("cases_per_100000"),
    )


# Loading, catalog and export jobs --------------------------------------------


def _database(spark: SparkSession, label: str, name: str | None = None) -> tuple[str, str]:
    """The database to load into and a new folder for its tables.

    Without a name, it is a new database.
    """
    root = new_folder(spark, label)
    database = name or f"vaxatlas_{root.rsplit('-', 1)[-1]}"
    catalog.create_database(spark, database, f"{root}/{database}.db")
    return database, root


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered feed line parsed by position, with its file and line."""
    return delimited.scan_delimited(read_lines(spark, folder, "state_deaths_cases"), FEED)


def _load(spark: SparkSession, folder: str, name: str, database: str | None) -> DataFrame:
    database, root = _database(spark, f"load-{name}", database)
    return loads.load_delivery(spark, read_lines(spark, folder, name), name, root, database)


def load_population(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the delivered population file into table county_pop of a named or new database."""
    return _load(spark, folder, "county_pop", database)


def load_hesitancy(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the delivered survey file into table vaccine_hesitancy of a named or new database."""
    return _load(spark, folder, "vaccine_hesitancy", database)


def load_case_series(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load every delivered feed file into table state_deaths_cases of a named or new database."""
    return _load(spark, folder, "state_deaths_cases", database)


def reload_population(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load a new population release, twice, into a database whose views follow it.

    The database first receives the stored tables and the ten views over them.
    Returns its outcomes view after the loads.
    """
    database, root = _database(spark, "reload", database)
    for name in refresh.INPUT_ORDER:
        catalog.replace_table(spark, read_table(spark, folder, name), name, root, database)
    define_views(spark, database)
    load_population(spark, folder, database)
    load_population(spark, folder, database)
    return spark.table(f"`{database}`.outcomes_vs_hesitancy")


def validate_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three inputs and write their bad lines to a side table.

    The loads keep every non-blank line; the side table explains which of
    them lost information and why.
    """
    database, root = _database(spark, "validate")
    deliveries = {name: read_lines(spark, folder, name) for name in loads.DELIVERIES}
    for name, lines in deliveries.items():
        loads.load_delivery(spark, lines, name, root, database)
    problems = loads.validate_deliveries(deliveries)
    return catalog.replace_table(spark, problems, "input_line_problems", root, database)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as a named table twice; the second write replaces the first."""
    database, root = _database(spark, "replace-table")
    feed = read_feed(spark, folder)
    catalog.replace_table(spark, feed, "state_deaths_cases", root, database)
    return catalog.replace_table(spark, feed, "state_deaths_cases", root, database)


def replace_view(spark: SparkSession, folder: str) -> DataFrame:
    """Define a view, redefine it, and read it through a view stacked on top."""
    m = model(spark, folder)
    name = f"population_view_{new_folder(spark, 'view').rsplit('-', 1)[-1]}"
    catalog.replace_view(spark, name, m.state_population)
    catalog.replace_view(spark, name, m.keyed_counties)
    return catalog.replace_view(spark, f"{name}_on_top", f"SELECT * FROM `{name}`")


def ensure_view(spark: SparkSession, folder: str) -> DataFrame:
    """Define a view, then ask for it again with another definition: it stays."""
    m = model(spark, folder)
    name = f"population_view_{new_folder(spark, 'view').rsplit('-', 1)[-1]}"
    catalog.replace_view(spark, name, m.state_population)
    return catalog.ensure_view(spark, name, m.keyed_counties)


def export_csv(spark: SparkSession, folder: str, export_to: str | None = None) -> DataFrame:
    """Export the outcomes report over an earlier export and read it back.

    The folder first receives the state profile report, then the outcomes
    report replaces it; the folder is read back with the outcomes schema.
    """
    m = model(spark, folder)
    target = export_to or new_folder(spark, "export")
    write_csv(spark, m.state_profile, target)
    write_csv(spark, m.outcomes_vs_hesitancy, target)
    return read_export(spark, target, m.outcomes_vs_hesitancy.schema)


def refresh_model(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Reload the three delivered inputs and define the ten views."""
    database, root = _database(spark, "refresh", database)
    deliveries = {name: read_lines(spark, folder, name) for name in loads.DELIVERIES}
    return refresh.refresh_model(spark, deliveries, root, database)


def publish_reports(
    spark: SparkSession, folder: str, database: str | None = None, export_to: str | None = None
) -> DataFrame:
    """Reload the three delivered inputs and export all five reports."""
    database, root = _database(spark, "publish", database)
    deliveries = {name: read_lines(spark, folder, name) for name in loads.DELIVERIES}
    return refresh.publish_reports(spark, deliveries, root, export_to or new_folder(spark, "reports"), database)


def append_series_file(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Load the delivered feed files in overlapping loads, so that some arrive again.

    The files are dealt into ``parts`` parts by their names, and each load brings
    two neighbouring ones.  A reloaded file replaces its earlier rows, so each
    file's rows are present exactly once.
    """
    root = new_folder(spark, "feed-files")
    lines = read_lines(spark, folder, "state_deaths_cases")
    part = F.pmod(F.xxhash64("file_name"), F.lit(parts))
    for first in range(parts - 1):
        feed_files.load_feed_files(lines.where(part.isin(first, first + 1)), root)
    return feed_files.read_loaded_feed(spark, root)


# Cleaned inputs ---------------------------------------------------------------


def repair_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three tables with repaired keys and names; returns every repair."""
    database, root = _database(spark, "repair")
    population, survey, feed = (read_table(spark, folder, name) for name in refresh.INPUT_ORDER)
    names = cleaning.name_repairs(feed, population)
    repaired = (cleaning.repair_population(population), cleaning.repair_survey(survey), cleaning.repair_feed(feed, names))
    for name, rows in zip(refresh.INPUT_ORDER, repaired):
        catalog.replace_table(spark, rows, name, root, database)
    return catalog.replace_table(spark, cleaning.key_repairs(population, survey, names), "key_repairs", root, database)


def screen_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed without outlying submissions, and those to a table of their own."""
    database, root = _database(spark, "screen")
    feed = read_feed(spark, folder)
    screened = cleaning.screen_feed(feed)
    catalog.replace_table(spark, screened.where("NOT outlier").select(*feed.columns), "state_deaths_cases", root, database)
    return catalog.replace_table(spark, screened.where("outlier").drop("outlier"), "quarantined_submissions", root, database)


def cleaned_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Hesitancy beside cases and deaths per 100,000 per state, from cleaned inputs."""
    inputs = [read_table(spark, folder, name) for name in refresh.INPUT_ORDER]
    return Model(*cleaning.clean_inputs(*inputs)).outcomes_vs_hesitancy


# More reports -----------------------------------------------------------------


def vaccination_vs_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """States by their fully vaccinated share, with cases and deaths per 100,000."""
    m = model(spark, folder)
    return reports.vaccination_vs_outcomes(m.keyed_counties, m.survey, m.state_per_100k)


def hesitancy_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the hesitancy of four population groups by where their members live."""
    m = model(spark, folder)
    return reports.hesitancy_by_group(m.keyed_counties, m.survey)


def county_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's counties by their number of strongly hesitant residents."""
    return reports.county_priorities(model(spark, folder).county_hesitancy)


def daily_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and day: totals, new cases and deaths, and their weekly averages."""
    return reports.daily_incidence(scan_delimited(spark, folder))


def submission_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late submissions arrive, per reported state name."""
    return quality.submission_lateness(read_feed(spark, folder))


def counter_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How far re-sent submissions revise a day's counters, per reported state name."""
    return quality.counter_revisions(read_feed(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of cases and deaths per reported state name and month after the cutoff."""
    return reports.monthly_growth(read_feed(spark, folder))


def hesitancy_outcome_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Across states, how hesitancy correlates with cases and deaths per 100,000."""
    m = model(spark, folder)
    return reports.hesitancy_outcome_correlation(m.state_per_100k, m.state_rates)


def latest_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported counters per state name beside the after-cutoff maxima."""
    return reports.latest_state_totals(read_feed(spark, folder))


# The feed over time -------------------------------------------------------------


def totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's greatest totals as they stood on every day on which it reported."""
    return history.totals_as_known(scan_delimited(spark, folder))


def _repaired_days(spark: SparkSession, folder: str, reported: str) -> DataFrame:
    """Feed rows that meet ``reported``, with repaired state names."""
    feed = read_feed(spark, folder)
    return cleaning.repair_feed(feed.where(reported), cleaning.name_repairs(feed, read_population(spark, folder)))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The periods for which a state reported neither cases nor deaths."""
    days = _repaired_days(spark, folder, "tot_cases IS NOT NULL OR tot_death IS NOT NULL")
    return history.reporting_gaps(days.select("state_name", "submission_date"))


def monthly_medians(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Each state's median counters per month, from feed files added in ``parts`` loads."""
    stored = new_folder(spark, "monthly-medians")
    lines = read_lines(spark, folder, "state_deaths_cases")
    for part in range(parts):
        own = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(parts)) == part)
        medians.add_to_medians(loads.parse_delivery(own, "state_deaths_cases"), stored)
    return medians.monthly_medians(spark, stored)


def epidemic_phases(spark: SparkSession, folder: str) -> DataFrame:
    """When each state's epidemic sped up or slowed down."""
    return epidemics.epidemic_phases(_repaired_days(spark, folder, "tot_cases IS NOT NULL"))


def similar_epidemics(spark: SparkSession, folder: str) -> DataFrame:
    """States grouped by the course of their epidemic."""
    return epidemics.similar_epidemics(_repaired_days(spark, folder, "tot_cases IS NOT NULL"), read_population(spark, folder))


# Before and beside the reports ---------------------------------------------------


def match_county_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the survey with misspelt keys replaced; returns the keys and their counties."""
    database, root = _database(spark, "match")
    population, survey = read_population(spark, folder), read_survey(spark, folder)
    matches = catalog.replace_table(spark, matching.match_counties(population, survey), "county_matches", root, database)
    catalog.replace_table(spark, matching.repair_matched(survey, matches), "vaccine_hesitancy", root, database)
    return matches


def finding_intervals(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """95 % intervals of each state's hesitancy and of its correlation with outcomes."""
    m = model(spark, folder)
    outcomes = datasets.join_outcomes_rates(m.state_per_100k, m.state_rates)
    return uncertainty.finding_intervals(m.county_hesitancy, outcomes, seed)


def preview_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """What the delivered files would change in the county and state reports."""
    delivered = [loads.parse_delivery(read_lines(spark, folder, name), name) for name in refresh.INPUT_ORDER]
    return preview.preview_delivery(model(spark, folder), Model(*delivered))
