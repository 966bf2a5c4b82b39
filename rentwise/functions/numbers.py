"""Numeric expressions: whole-day durations and exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start, end) -> Column:
    """Elapsed whole 24-hour days from ``start`` to ``end``, truncated toward zero.

    3 days 23 hours is 3; an end before the start gives zero or a negative count.
    The difference is an interval, so the session's time zone plays no part.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.extract(F.lit("DAY"), e - s)


def rounded_mean(total_hundredths: Column, n: Column, precision: int = 10) -> Column:
    """Mean of values given as an integer sum of hundredths over ``n`` values,
    rounded half away from zero to two places, as ``decimal(precision, 2)``.

    Integer arithmetic avoids the double rounding of ``avg`` on decimals
    (which first rounds to six places).  Null when ``n`` is zero or null.
    """
    t = total_hundredths.cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    a = F.abs(t) * 2 + n
    b = n * 2
    # Exact floor(a / b) for non-negative integers: (a - a mod b) divides evenly.
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(t < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / F.lit(100)).cast(f"decimal({precision},2)"))
