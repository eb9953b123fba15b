"""Exact rounding helpers.

Report rates are ratios of counts.  Computing them as doubles and rounding
afterwards lets binary fractions decide halves; these helpers round the
exact rational value half-up with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_up_quotient(num: Column, den: Column, factor: int, decimals: int) -> Column:
    """``num * factor / den`` rounded half-up (away from zero) to ``decimals``, as double.

    ``num`` and ``den`` are integers; NULL when either is NULL or ``den`` is 0.
    """
    scale = 10 ** decimals
    n = num.cast("long")
    d = den.cast("long")
    mag = F.call_function("div", F.abs(n) * F.lit(2 * factor * scale) + d, F.nullif(d * 2, F.lit(0)))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def ratio_pct_half_up(num: Column, den: Column, decimals: int = 1) -> Column:
    """``num / den * 100`` rounded half-up to ``decimals``; NULL on a NULL side or zero den."""
    return _half_up_quotient(num, den, 100, decimals)


def ratio_half_up(num: Column, den: Column, decimals: int) -> Column:
    """``num / den`` rounded half-up to ``decimals``."""
    return _half_up_quotient(num, den, 1, decimals)


def mean_half_up(col: Column, decimals: int) -> Column:
    """Exact mean of an integer column rounded half-up, as double (an aggregate)."""
    return _half_up_quotient(F.sum(col.cast("long")), F.count(col), 1, decimals)


def round_half_up(col: Column, decimals: int) -> Column:
    """Half-up rounding of the value as written in decimal, returned as double."""
    return F.round(col.cast("decimal(38,12)"), decimals).cast("double")
