"""Scalar column functions: keys, head counts, ratios and rounding.

Rounding follows Spark's ``round``: half away from zero, applied to the
shortest decimal form of the double (12.5 gives 13.0, where ``bround`` would
give 12.0).  Divisions go through ``try_divide`` so that a zero or NULL divisor
yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxatlas.constants import PER_CAPITA_BASE


def as_column(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def concat_key(state: Column | str, county: Column | str) -> Column:
    """County key: the state code followed directly by the county code.

    NULL when either part is NULL; no padding or trimming, so state '6' and
    county '037' give '6037'.
    """
    return F.concat(as_column(state), as_column(county))


def rate_to_count(rate: Column | str, population: Column | str) -> Column:
    """A rate times a population: a fractional head count, NULL if either is."""
    return as_column(rate) * as_column(population)


def difference(high: Column | str, low: Column | str) -> Column:
    """``high - low`` in the operands' integer type; NULL if either is NULL.

    An overflowing result is NULL rather than a failed job.
    """
    return F.try_subtract(as_column(high), as_column(low))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division; NULL when the divisor is 0 or NULL or the dividend NULL."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def per_capita(
    count: Column | str, population: Column | str, base: int = PER_CAPITA_BASE
) -> Column:
    """``count / population * base``: divides first, then multiplies."""
    return safe_ratio(count, population) * F.lit(base)


def to_percent(fraction: Column | str, decimals: int = 1) -> Column:
    """Fraction to percentage, rounded half away from zero; stays a double."""
    return F.round(as_column(fraction) * F.lit(100), decimals)


def to_whole_percent(fraction: Column | str) -> Column:
    """Fraction to a whole percentage, rounded half away from zero."""
    return to_percent(fraction, 0)


def round_whole(value: Column | str) -> Column:
    """Round to a whole number, half away from zero, keeping the double type."""
    return F.round(as_column(value), 0)
