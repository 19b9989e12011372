"""Aggregates whose result does not depend on summation order.

Means come from an exact decimal sum, so the answer is the same however Spark
partitions the rows, and rounding is half-up on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speeds carry three decimals, so summing them as decimals is exact.
SPEED_DECIMAL = "decimal(28,3)"


def exact_sum(values: Column, decimal_type: str = SPEED_DECIMAL) -> Column:
    """Exact decimal sum of the non-NULL values."""
    return F.sum(values.cast(decimal_type))


def floor_divide(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for ``a >= 0`` and ``b > 0``, without rounding.

    The remainder is taken exactly, so the division that follows is exact.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_mean(values: Column, places: int, decimal_type: str = SPEED_DECIMAL) -> Column:
    """Mean of the non-NULL values rounded half-up to ``places`` decimals.

    Computes ``floor((2 * sum * 10^p + n) / 2n)``, the half-up rounding of
    ``sum / n`` at ``p`` places, in exact decimal arithmetic. NULL when no
    value is present. Values must be non-negative.
    """
    scale = 10**places
    n = F.count(values)
    numerator = exact_sum(values, decimal_type) * F.lit(2 * scale) + n
    return F.when(n > 0, floor_divide(numerator, n * 2) / F.lit(float(scale)))


def exact_mean(values: Column, decimal_type: str = SPEED_DECIMAL) -> Column:
    """Unrounded mean from an exact decimal sum, as a double.

    The sum is exact and rounded to a double once, so the mean does not
    depend on the order in which partitions are added.
    """
    n = F.count(values)
    return F.when(n > 0, exact_sum(values, decimal_type).cast("double") / n)


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places, as decimal(27,2).

    Integer arithmetic on counts: ``floor((20000 * part + whole) / 2 whole)``
    hundredths, so the rounding is exact.
    """
    hundredths = floor_divide(
        part.cast("decimal(38,0)") * F.lit(20000) + whole, whole.cast("decimal(38,0)") * 2
    )
    return (hundredths.cast("decimal(27,0)") / F.lit(100)).cast("decimal(27,2)")
