"""Ordering helpers: deterministic top-k and day names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day of week names indexed by order_dow (0 = Sunday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(dow: Column | str) -> Column:
    """Name of a 0 = Sunday day-of-week number; NULL outside 0-6."""
    c = F.col(dow) if isinstance(dow, str) else dow
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(c.between(0, 6), F.element_at(names, c + 1))


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows when ``k`` is None).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own k best rows and only those reach the final merge, so the cost does not
    grow with the input beyond one scan.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
