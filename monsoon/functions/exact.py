"""Exact sums, means and ratios, and half-up rounding.

Feed measures carry at most a few decimals, so summing them as DECIMAL is exact
and does not depend on how rows are split across partitions. Means and ratios
are DECIMAL quotients with at least 18 decimals; rounding goes half up from that
value. Results are cast back to DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element type for exact sums: up to 6 decimals, 18 integer digits.
EXACT_ELEMENT = "decimal(24,6)"
# Type of exact means.
EXACT_MEAN = "decimal(38,20)"
# Operand type for exact ratios: Spark then keeps 18 decimals in the quotient.
_RATIO_OPERAND = "decimal(20,6)"


def exact_sum(c: Column) -> Column:
    """SUM as an exact DECIMAL; NULL over no non-null values."""
    return F.sum(c.cast(EXACT_ELEMENT))


def exact_mean_of(total: Column, count: Column) -> Column:
    """total / count as DECIMAL(38,20); NULL when count is 0 or NULL."""
    return F.when(count > 0, total.cast(EXACT_MEAN) / count.cast("decimal(20,0)"))


def exact_mean(c: Column) -> Column:
    """AVG as an exact DECIMAL(38,20) quotient of a DECIMAL sum and a count."""
    return exact_mean_of(exact_sum(c), F.count(c))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a DECIMAL with 18 decimals; NULL unless denominator > 0."""
    return F.when(denominator > 0,
                  numerator.cast(_RATIO_OPERAND) / denominator.cast(_RATIO_OPERAND))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Rounds half up to ``scale`` decimals and returns DOUBLE.

    A DOUBLE input is rounded from its shortest decimal form, which is exact for
    feed values with few decimals.
    """
    if scale < 0:
        raise ValueError("scale must be non-negative")
    return F.round(c.cast(EXACT_MEAN), scale).cast("double")


def fixed_text(c: Column, scale: int = 2) -> Column:
    """A number as text with exactly ``scale`` decimals, rounded half up ('3976.00')."""
    return F.round(c.cast(EXACT_MEAN), scale).cast(f"decimal(38,{scale})").cast("string")
