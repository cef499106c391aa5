"""Column expressions used by the datasets.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation and never call into Python per row.
"""

from vaxatlas.functions.scalar import (
    as_column,
    concat_key,
    difference,
    per_capita,
    rate_to_count,
    round_whole,
    safe_ratio,
    to_percent,
    to_whole_percent,
)

__all__ = [
    "as_column",
    "concat_key",
    "difference",
    "per_capita",
    "rate_to_count",
    "round_whole",
    "safe_ratio",
    "to_percent",
    "to_whole_percent",
]
