"""Exploration operators: facet and range filters, facet options, column ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE


def facet_filter(selections: Mapping[str, Sequence | None]) -> Column:
    """AND of membership tests; an empty or missing selection keeps every non-null value."""
    cond = F.lit(True)
    for col, chosen in selections.items():
        if chosen:
            cond = cond & F.col(col).isin(list(chosen))
        else:
            cond = cond & F.col(col).isNotNull()
    return cond


def range_filter(
    ranges: Mapping[str, tuple[float, float] | None],
    tolerance: float = 0.01,
    exact_low: Sequence[str] = (),
) -> Column:
    """AND of inclusive ranges widened by a tolerance per bound. An unset range
    keeps every non-null value (the default bounds are the column's min and max)."""
    cond = F.lit(True)
    for col, bounds in ranges.items():
        if bounds is None:
            cond = cond & F.col(col).isNotNull()
            continue
        lo, hi = bounds
        lo_tol = 0.0 if col in exact_low else tolerance
        cond = cond & F.col(col).between(F.lit(lo - lo_tol), F.lit(hi + tolerance))
    return cond


def column_ranges(df: DataFrame, cols: Sequence[str], group: Sequence[str] = SCOPE) -> DataFrame:
    """Minimum and maximum of each column as doubles, ignoring NULL, in long form
    (group..., metric, lo, hi). One aggregation pass with partial aggregates; NaN
    counts as greater than every number."""
    aggs = []
    for c in cols:
        aggs.append(F.min(F.col(c).cast("double")).alias(f"lo_{c}"))
        aggs.append(F.max(F.col(c).cast("double")).alias(f"hi_{c}"))
    wide = df.groupBy(*group).agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("metric"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
            for c in cols
        ]
    )
    return wide.select(*group, F.inline(pairs))
