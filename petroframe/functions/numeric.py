"""Rounding rules and order-independent sums.

Two rounding rules are in use. Reporting queries round half away from zero;
the stored monthly table rounds half to even. Both scale the binary double by
10**d first, round to an integer and scale back, which is not what Spark's own
``round(x, d)`` or ``bround(x, d)`` do (those round the decimal text form).

Double sums depend on the order of addition, so the same data partitioned
differently can give different last digits. Measures here carry at most a few
decimals, so they are summed exactly as decimals and turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimals kept when a measure is summed exactly. Daily and monthly measures
# are reported with at most two.
DEFAULT_SCALE = 2


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def away(x: Column | str, digits: int = 0) -> Column:
    """Round ``x * 10**digits`` half away from zero, scale back; -0.0 becomes 0.0."""
    scale = float(10**digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def even(x: Column | str, digits: int = 0) -> Column:
    """Round ``x * 10**digits`` half to even, scale back; -0.0 becomes 0.0."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def xsum(x: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Exact, order-independent sum of a double column as a double.

    The values are cast to ``decimal(18, scale)``, which is exact for values
    with at most ``scale`` decimals, summed and cast back. NULLs are skipped;
    an all-NULL group gives NULL.
    """
    return F.sum(_col(x).cast(DecimalType(18, scale))).cast("double")


def xavg(x: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Mean of the non-NULL values as the exact sum over their count."""
    return F.try_divide(xsum(x, scale), F.count(_col(x)).cast("double"))


def pct_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old * 100; NULL when either is NULL or ``old`` is 0."""
    old_c = _col(old)
    return F.when(old_c != 0, (_col(new) - old_c) / old_c * F.lit(100.0))
