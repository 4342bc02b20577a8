"""Two-place measures.

Every published measure is a ``decimal(18,2)`` obtained the way a SQL database
casts a double to numeric and rounds it: first to 15 significant digits, then
to two places with ties away from zero. ``round(x, 2)`` on the double itself
differs near ties (7.374999999999999 must give 7.38), so the 15-digit text is
produced with ``format_string`` and rounded as a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,2)"

# Wide decimal used for exact sums of doubles: order-independent across
# partitions and large enough for totals far above any realistic revenue.
SUM_TYPE = "decimal(38,10)"


def round2(c: Column) -> Column:
    """Double -> decimal(18,2): 15 significant digits, then 2 places, ties away from zero.

    NaN, infinities and values too large for the type give NULL.

    Most values are far from a tie, and rounding them directly gives the same
    result: below 1e9 the 15-digit value differs from the double by less than
    5e-4 hundredths, so a value more than 1e-3 hundredths away from a tie
    rounds the same either way. Those take integer hundredths; the rest go
    through the 15-digit text (``format_string`` is costly per row). Eighteen
    decimal places hold every 15-digit value from 0.001 up exactly (smaller
    values round to 0.00 either way); magnitudes up to 1e20 fit.
    """
    a = F.abs(c)
    hundredths = a * 100
    frac = hundredths - F.floor(hundredths)
    fast_ok = (a < 1e9) & (F.abs(frac - 0.5) > 1e-3)
    # k/100 as a double has at most 13 significant digits here, so its
    # shortest text - which the decimal cast reads - is exactly k/100.
    fast = (F.floor(hundredths + 0.5) * F.signum(c) / 100).cast(MEASURE_TYPE)
    fifteen = F.format_string("%.14e", c).try_cast("decimal(38,18)")
    exact = F.round(fifteen, 2).try_cast(MEASURE_TYPE)
    return F.when(fast_ok, fast).otherwise(exact)


def round2_decimal(c: Column) -> Column:
    """Exact decimal -> decimal(18,2), ties away from zero."""
    return F.round(c, 2).cast(MEASURE_TYPE)


def finite_or_null(c: Column) -> Column:
    """The value, or NULL when it is NaN, infinite or too large for an exact total.

    Totals, counts and means then all cover the same values.
    """
    return F.when(~F.isnan(c) & (F.abs(c) < 1e27), c)


def exact_sum(c: Column) -> Column:
    """Sum of a double column as a wide decimal, skipping what ``finite_or_null`` skips."""
    return F.sum(finite_or_null(c).try_cast(SUM_TYPE))


def mean2(total: Column, count: Column) -> Column:
    """Rounded mean from an exact decimal total and a count; NULL when the count is 0."""
    return round2(F.try_divide(total.cast("double"), count.cast("double")))


def ratio2(numerator: Column, denominator: Column) -> Column:
    """Rounded ratio of two totals; NULL when the denominator is 0 or NULL."""
    return round2(F.try_divide(numerator.cast("double"), denominator.cast("double")))
