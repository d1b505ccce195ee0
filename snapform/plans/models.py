"""Lazy builder of the model layers from one folder of raw tables.

Each property is a DataFrame plan built on first access; nothing is computed
until a caller writes or collects. Jobs that share an intermediate (the
calendar, staged rows, team form) build it once per `Models` instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapform.plans import players, staging, teams
from snapform.sources.tables import RawTables


class Models:
    """Staging, intermediate and core models over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw_dir: str | None = None, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, raw_dir)

    # staging
    @cached_property
    def calendar(self) -> DataFrame:
        return staging.gameweek_calendar(self.raw.gameweek_snapshots)

    @cached_property
    def staged_players(self) -> DataFrame:
        return staging.staged_player_rows(self.raw.player_snapshots, self.calendar)

    @cached_property
    def staged_gameweeks(self) -> DataFrame:
        return staging.staged_player_gameweeks(self.raw.player_snapshots, self.calendar)

    @cached_property
    def player_gameweeks(self) -> DataFrame:
        return staging.gameweeks_with_players(self.raw.player_snapshots, self.calendar)

    @cached_property
    def teams(self) -> DataFrame:
        return staging.stage_teams(self.raw.team_snapshots)

    @cached_property
    def positions(self) -> DataFrame:
        return staging.stage_positions(self.raw.position_snapshots)

    @cached_property
    def fixtures(self) -> DataFrame:
        return staging.stage_fixtures(self.raw.fixture_feed)

    @cached_property
    def standings(self) -> DataFrame:
        return staging.stage_standings(self.raw.standing_feed)

    # intermediate
    @cached_property
    def reconciled_fixtures(self) -> DataFrame:
        return teams.reconcile_fixture_codes(self.raw.fixture_feed)

    @cached_property
    def reconciled_standings(self) -> DataFrame:
        return teams.reconcile_standing_codes(self.raw.standing_feed)

    @cached_property
    def team_form(self) -> DataFrame:
        return teams.team_fixture_form(self.reconciled_fixtures)

    @cached_property
    def player_metrics(self) -> DataFrame:
        return players.player_gameweek_stats(self.staged_gameweeks, self.teams, self.positions)

    # core
    @cached_property
    def fixture_form(self) -> DataFrame:
        return teams.fixture_form_table(self.reconciled_fixtures, self.team_form)

    @cached_property
    def league_table(self) -> DataFrame:
        return self.reconciled_standings

    @cached_property
    def wide(self) -> DataFrame:
        from snapform.plans.serving import player_gameweek_wide

        return player_gameweek_wide(self.player_metrics, self.team_form)
