"""Exact sums, exact ratios and the rounding rule of the marts.

Money, distances and tip rates carry at most four decimals, so each value is
summed as a whole number of 1/10,000 units in a long. Long sums are exact,
independent of row order and partitioning, and stay inside whole-stage
codegen (a decimal(28,4) sum would fall back to BigDecimal arithmetic).
A mean is the exact ratio of two integers, converted once to the nearest
double: when both integers are below 2**53 they are exact doubles and IEEE
division is correctly rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

UNIT_SCALE = 4
UNITS_PER_ONE = 10**UNIT_SCALE


def units(x: Column, scale: int = UNIT_SCALE) -> Column:
    """A double with at most ``scale`` decimals as a long count of 10**-scale units."""
    if scale == 0:
        return x.cast("long")
    return F.round(x * F.lit(float(10**scale))).cast("long")


def exact_ratio(num: Column, den: Column) -> Column:
    """Nearest double of num / den for long columns; NULL when den is 0 or NULL.

    Below 2**53 both integers are exact doubles and IEEE division rounds the
    quotient correctly. Beyond that (a group summing to more than 9e11
    dollars) the result is within two units in the last place.
    """
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_sql(num: str, den: str) -> str:
    """SQL text of ``exact_ratio`` over two long-valued SQL expressions.

    Building a whole expression from text costs one call into the JVM, which
    keeps plan construction cheap for aggregates with many measures.
    """
    return f"try_divide(CAST(({num}) AS DOUBLE), CAST(({den}) AS DOUBLE))"


def rnd_sql(x: str, places: int) -> str:
    """SQL text of ``rnd``."""
    scale = float(10**places)
    return f"round(({x}) * {scale!r}) / {scale!r}"


def units_value(unit_sum: Column, scale: int = UNIT_SCALE) -> Column:
    """Nearest double of an exact sum held in 10**-scale units."""
    return exact_ratio(unit_sum, F.lit(10**scale).cast("long"))


def units_mean(unit_sum: Column, count: Column, scale: int = UNIT_SCALE) -> Column:
    """Nearest double of (unit_sum * 10**-scale) / count."""
    return exact_ratio(unit_sum, count * F.lit(10**scale))


def rnd(x: Column, places: int) -> Column:
    """Round to ``places`` decimals: x * 10**places in double precision, rounded
    half away from zero to an integer, then divided by 10**places.

    Spark's ``round(x, 2)`` rounds the shortest decimal text of x instead
    (1.005 becomes 1.01), which is not the rule the marts follow.
    """
    scale = F.lit(float(10**places))
    return F.round(x * scale) / scale


def weighted_mean(value: Column, weight: Column, scale: int = UNIT_SCALE) -> Column:
    """Aggregate: exact sum(value * weight) / sum(weight) for a value with at most
    ``scale`` decimals and an integer weight. NULL values add nothing to the
    numerator while their weight still counts."""
    num = F.sum(units(value, scale) * weight)
    den = F.sum(weight)
    return units_mean(num, den, scale)


def exact_sum(value: Column, scale: int = UNIT_SCALE) -> Column:
    """Aggregate: the exact sum of a column with at most ``scale`` decimals, as the nearest double."""
    return units_value(F.sum(units(value, scale)), scale)


def share_of_total(value: str, partition_by: list[str]) -> Column:
    """value / sum(value) over its partition (the whole partition, no order),
    exact for integer values. Meant for aggregated rows, not raw trips."""
    return exact_ratio(F.col(value), F.sum(value).over(Window.partitionBy(*partition_by)))
