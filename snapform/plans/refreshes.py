"""Derived tables kept up to date scope by scope: the wide player table after a day's loads,
and the player metrics as snapshot rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform import SCOPE
from snapform.plans.models import Models
from snapform.sources.scoped_tables import ScopedTable, content_mark
from snapform.sources.tables import RawTables
from snapform.sources.warehouse import Warehouse

SNAPSHOT_TABLES = ("player_snapshots", "gameweek_snapshots", "team_snapshots", "position_snapshots")


class ScopesOf(RawTables):
    """The rows that some scopes have in other raw tables; of snapshots only those of `loads`,
    if given. Both are a row per scope or load, so Spark reads the partitions they name."""

    def __init__(self, raw: RawTables, scopes: DataFrame, loads: DataFrame | None = None):
        self.spark, self.raw, self.scopes, self.loads = raw.spark, raw, scopes, loads

    def read(self, name: str) -> DataFrame:
        rows = self.raw.read(name).join(self.scopes, list(SCOPE), "left_semi")
        if self.loads is not None and name in SNAPSHOT_TABLES:
            rows = rows.join(self.loads, [*SCOPE, "load_id"], "left_semi")
        return rows


def wide_schema(raw: RawTables) -> T.StructType:
    return Models(raw.spark, raw=raw).wide.schema


def refresh_wide_scopes(wh: Warehouse, raw: RawTables, loads: DataFrame) -> DataFrame:
    """Rebuilds the stored wide player table for the scopes whose `loads` or matches changed
    since it was written, and returns these scopes."""
    matches = raw.fixture_feed.groupBy(*SCOPE).agg(
        content_mark("fixture_id", "matchday", "status", "home_team_tla", "away_team_tla", "home_score_full_time", "away_score_full_time",
                     "utc_date").alias("matches")
    )
    marks = loads.groupBy(*SCOPE).agg(content_mark("load_id").alias("loads")).join(matches, list(SCOPE), "left")
    marks = marks.select(*SCOPE, F.concat_ws("/", "loads", "matches").alias("mark"))
    table = ScopedTable(wh, "core", "player_gameweek_wide")
    return table.refresh(marks, lambda scopes: Models(raw.spark, raw=ScopesOf(raw, scopes, loads)).wide)


def stored_wide_scopes(wh: Warehouse, raw: RawTables) -> DataFrame:
    return ScopedTable(wh, "core", "player_gameweek_wide").read(wide_schema(raw))
