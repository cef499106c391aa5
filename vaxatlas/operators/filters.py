"""Row filters and projections.

Each predicate compares a bare column with a typed literal, so Catalyst pushes
it into the Parquet scan (``PushedFilters``) and, through joins and
aggregations, to every side that carries the column.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.constants import CUTOFF, TOTAL_ROW_COUNTY


def filter_total_rows(
    population: DataFrame, county: str = "county", total: str = TOTAL_ROW_COUNTY
) -> DataFrame:
    """Keep the state total rows: county code equal to ``total`` as text."""
    return population.where(F.col(county) == F.lit(total))


def filter_by_key(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly.

    The value is bound as a literal, never spliced into SQL text, so quotes or
    SQL fragments in it simply match nothing.  NULL never matches.
    """
    return df.where(F.col(column) == F.lit(value))


def filter_after_date(
    df: DataFrame, column: str = "submission_date", after: datetime.date = CUTOFF
) -> DataFrame:
    """Keep rows strictly after ``after``; the day itself and NULL dates drop."""
    return df.where(F.col(column) > F.lit(after))


def project_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select columns and rename them: ``{source: target}``, in mapping order.

    Source names match case-insensitively whatever the session's analyzer
    setting, so ``STNAME`` and ``stname`` name the same column; an exact
    match wins when two columns differ only in case.
    """
    folded = {c.lower(): c for c in df.columns}

    def resolve(name: str) -> str:
        return name if name in df.columns else folded.get(name.lower(), name)

    return df.select([F.col(f"`{resolve(src)}`").alias(dst) for src, dst in names.items()])
