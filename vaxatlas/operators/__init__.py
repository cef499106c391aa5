"""Relational operators: filters, aggregations and orderings."""

from vaxatlas.operators.aggregates import (
    counter_growth,
    grouped_min_max,
    matched_rollup,
    weighted_rate,
)
from vaxatlas.operators.filters import (
    filter_after_date,
    filter_by_key,
    filter_total_rows,
    project_rename,
)

__all__ = [
    "counter_growth",
    "filter_after_date",
    "filter_by_key",
    "filter_total_rows",
    "grouped_min_max",
    "matched_rollup",
    "project_rename",
    "weighted_rate",
]
