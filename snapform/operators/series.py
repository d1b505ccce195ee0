"""Entity time series: deltas of running totals, rolling means, next values and
framed string aggregation, all as row-framed windows over (scope, entity)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Window per entity ordered by period. All series of one entity share it, so
    Spark plans one exchange and one sort for all of them."""
    return Window.partitionBy(*keys).orderBy(*order)


def previous_delta(c: Column, w: WindowSpec) -> Column:
    """Value minus the previous row's value; NULL on the first row. Rows, not
    periods: after a gap the delta spans several periods."""
    return c - F.lag(c, 1).over(w)


def rolling_mean(c: Column, w: WindowSpec, n: int) -> Column:
    """Mean of non-null values over the row and the n-1 preceding rows."""
    return F.avg(c).over(w.rowsBetween(-(n - 1), 0))


def next_value(c: Column, w: WindowSpec) -> Column:
    """The next row's value; NULL on the last row."""
    return F.lead(c, 1).over(w)


def framed_join(c: Column, w: WindowSpec, start: int, end: int, sep: str) -> Column:
    """Non-null values of a row frame joined in order; NULL when all are NULL."""
    return F.listagg(c, F.lit(sep)).over(w.rowsBetween(start, end))
