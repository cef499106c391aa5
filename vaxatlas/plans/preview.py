"""What new deliveries would change in the reports, before they replace the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.plans.datasets import Model
from vaxatlas.plans.reports import all_county_reports

#: Figures that the preview shows side by side.
FIGURES = ("percent_hesitant_unsure", "percent_strong_hesitant", "cases_per_100000", "deaths_per_100000")
SIDES = ("current", "new")


def compare_rows(report: str, entry: str, current: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ``entry`` of a report on either side: its status and both sides' figures.

    Equal rows are counted on each side before they are compared, so neither
    repeats nor order matter.
    """
    none = F.lit(None).cast("double")
    columns = current.columns
    sides = [rows.withColumns({f"_{s}": F.lit(int(s == side)) for s in SIDES}) for side, rows in zip(SIDES, (current, new), strict=True)]
    counted = sides[0].unionByName(sides[1]).groupBy(*columns).agg(*[F.sum(f"_{s}").alias(f"_{s}") for s in SIDES])

    def agreed(figure: str, side: str) -> Column:
        """The figure if all of the side's rows have it, else NULL."""
        if figure not in columns:
            return none
        there = F.col(f"_{side}") > 0
        value = F.when(there, F.col(figure))
        return F.when((F.min(value) == F.max(value)) & (F.count(value) == F.count(F.when(there, 1))), F.min(value))

    entries = counted.groupBy(F.col(entry).alias("entry")).agg(
        *[F.sum(f"_{s}").alias(f"{s}_rows") for s in SIDES],
        F.max(F.col("_current") != F.col("_new")).alias("differs"),
        *[agreed(f, s).alias(f"{s}_{f}") for f in FIGURES for s in SIDES],
    )
    status = F.when(F.col("new_rows") == 0, "lost").when(F.col("current_rows") == 0, "gained").when(F.col("differs"), "changed").otherwise("same")
    return entries.select(F.lit(report).alias("report"), "entry", status.alias("status"), *[f"{s}_rows" for s in SIDES], *[f"{s}_{f}" for f in FIGURES for s in SIDES])


def preview_delivery(current: Model, new: Model) -> DataFrame:
    """The county report and the outcomes report over ``current`` and ``new`` inputs,
    compared by county key and by state.

    An entry is lost, gained, changed or the same.  Nothing is written.
    """
    counties = compare_rows("county", "fips", *[all_county_reports(m.county_hesitancy) for m in (current, new)])
    return counties.unionByName(compare_rows("state", "state", current.outcomes_vs_hesitancy, new.outcomes_vs_hesitancy))
