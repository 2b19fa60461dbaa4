"""Exact rounding of ratios.

Business figures are rounded half up from the exact quotient, as a decimal
database would do. Doing it in doubles is wrong at ties (201/200 is 1.005 and
must round to 1.01), so the quotient is formed as an integer division of
decimals, which Spark evaluates exactly on the executors:

    round_half_up(f * n / d, p) = floor((2 * f * 10^p * n + d) / (2 * d)) / 10^p

for n >= 0 and d > 0. The floor is taken as ``(a - pmod(a, b)) / b``, which is an
exact division because the remainder has been removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to ``places`` decimals, as a double.

    ``num`` must be a non-negative exact number (a count or a sum of whole or
    short decimal values) and ``den`` a positive count; a zero or NULL
    denominator gives NULL.
    """
    scale = 10 ** places
    n = _col(num).cast(_DEC)
    d = _col(den).cast(_DEC)
    a = n * F.lit(2 * factor * scale) + d
    b = d * F.lit(2)
    floor_q = (a - F.pmod(a, b)) / b
    return F.when(d > 0, floor_q.cast("double") / F.lit(float(scale)))


def half_up_mean(values: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of non-NULL values rounded half up from the exact mean.

    Values are summed as decimals, so whole numbers and short decimals give the
    exact quotient. NULL when there are no non-NULL values.
    """
    v = _col(values)
    return half_up_ratio(F.sum(v.cast(_DEC)), F.count(v), places)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round one stored double half up on its shortest decimal text."""
    return F.round(_col(value), places)


def number_text(text: Column) -> Column:
    """Text as a double, or NULL if it isn't a plain decimal number.

    Spark's cast also takes type suffixes and hexadecimal floats, such as "12d"
    and "0x1p3"; those are not numbers in a result or a file.
    """
    trimmed = F.trim(text)
    return F.when(~trimmed.rlike("(?i)0x|[0-9.][df]$"), trimmed.try_cast("double"))
