"""Exact decimal money.

Money is never a float. Sums stay decimal and are cast to ``decimal(18,2)``
(ANSI mode makes an overflow an error rather than a null). Quotients are
rounded once, half away from zero, with integer arithmetic: Spark's decimal
``avg`` and ``/`` first round to six places, which can round a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column | str, precision: int = 18) -> Column:
    """Cast to ``decimal(precision, 2)``; overflow raises under ANSI mode."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},2)")


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2, precision: int = 18) -> Column:
    """``numerator / denominator`` rounded once to ``scale`` places, halves away from zero.

    The numerator may be an integer count or a decimal with at most ``scale``
    places. The result is null when the denominator is zero or null.
    """
    factor = 10**scale
    # The numerator in units of 10^-scale, as an exact integer-valued decimal.
    units = (numerator.cast("decimal(38,2)") * F.lit(factor)).cast("decimal(38,0)")
    n = denominator.cast("decimal(38,0)")
    # floor((2|u| + |n|) / 2|n|) without a rounded decimal quotient: subtracting
    # the remainder first makes the division exact.
    a = (F.abs(units) * 2 + F.abs(n)).cast("decimal(38,0)")
    b = (F.abs(n) * 2).cast("decimal(38,0)")
    magnitude = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((units < 0) != (n < 0), -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})")
    return F.when(n.isNull() | (n == 0), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)
