"""Choosing snapshots: one load per period, the newest load, the latest period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.numeric import load_order


def _prunes_loads(chosen: DataFrame, load: str) -> DataFrame:
    """The comparison keeps every load. Spark passes the loads of a joined table on to a
    log's scan, so that it reads their folders alone, only if that table is filtered."""
    return chosen.where(F.col(load) >= F.lit(""))


def chosen_loads(
    calendar_rows: DataFrame,
    period: str = "id",
    flag: str = "is_current",
    load: str = "load_id",
    scope: Sequence[str] = SCOPE,
    period_name: str = "gameweek",
) -> DataFrame:
    """For every period that was ever flagged current, the greatest load id (by
    numeric value) among the rows that flag it. NULL flags count as not current.

    A grouped max with map-side partial aggregation: the output is bounded by
    scopes x periods, whatever the number of loads.
    """
    chosen = (
        calendar_rows.where(F.col(flag))
        .groupBy(*scope, F.col(period).alias(period_name))
        .agg(F.max_by(F.col(load), load_order(F.col(load))).alias(load))
    )
    return _prunes_loads(chosen, load)


def keep_chosen_loads(
    snapshots: DataFrame, chosen: DataFrame, load: str = "load_id", scope: Sequence[str] = SCOPE
) -> DataFrame:
    """Snapshot rows of chosen loads, each tagged with the period(s) its load was
    chosen for. The chosen-load table is small (scopes x periods) and AQE turns the
    join into a broadcast once its measured size is under the threshold."""
    return snapshots.join(chosen, [*scope, load], "inner")


def newest_load_rows(df: DataFrame, load: str = "load_id", scope: Sequence[str] = SCOPE) -> DataFrame:
    """All rows of each scope's newest load. Not newest per key: an entity missing
    from the newest load disappears."""
    newest = df.groupBy(*scope).agg(F.max(load_order(F.col(load)))["t"].alias(load))
    return df.join(_prunes_loads(newest, load), [*scope, load], "left_semi")


def latest_period_rows(
    df: DataFrame, period: str = "gameweek", scope: Sequence[str] = SCOPE, periods: DataFrame | None = None
) -> DataFrame:
    """Rows of each scope's greatest period. A grouped max joined back, so a large
    scope never lands in a single task. `periods`, when given, is a narrower
    table with the same (scope, period) pairs as `df`, so the maximum is found
    without computing `df` twice."""
    top = (df if periods is None else periods).groupBy(*scope).agg(F.max(period).alias(period))
    return df.join(top, [*scope, period], "left_semi")


def next_period(df: DataFrame, period: str = "gameweek", scope: Sequence[str] = SCOPE, name: str = "next_gameweek") -> DataFrame:
    """Greatest period plus one per scope, with no cap at the season's end."""
    return df.groupBy(*scope).agg((F.max(period) + F.lit(1)).alias(name))
