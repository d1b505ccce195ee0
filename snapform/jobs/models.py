"""Jobs that return one model table: staging, intermediate and core layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapform import SCOPE
from snapform.plans import forecast, histories, outlook
from snapform.plans import teams as team_plans
from snapform.plans.models import Models
from snapform.sources.sinks import materialize_table, warehouse_root
from snapform.sources.tables import RawTables


def build_gameweek_calendar(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Pick, per gameweek ever current, the newest load taken while it was current;
    stored in gameweek order as the staging calendar and read back."""
    root = warehouse_root(spark, warehouse, "calendar")
    calendar = Models(spark, raw_dir).calendar.orderBy(*SCOPE, "gameweek")
    return materialize_table(spark, calendar, root, "staging", "gameweeks")


def stage_player_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed rows of the chosen loads, without gone players or repeated rows."""
    return Models(spark, raw_dir).staged_players


def stage_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest team dimension per competition-season."""
    return Models(spark, raw_dir).teams


def stage_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest position dimension per competition-season."""
    return Models(spark, raw_dir).positions


def stage_fixtures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed match rows of every status."""
    return Models(spark, raw_dir).fixtures


def stage_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed provider league-table rows, every table type kept."""
    return Models(spark, raw_dir).standings


def reconcile_fixture_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match rows with team codes mapped to the fantasy source's codes."""
    return Models(spark, raw_dir).reconciled_fixtures


def reconcile_standing_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """League-table rows with team codes mapped to the fantasy source's codes."""
    return Models(spark, raw_dir).reconciled_standings


def team_fixture_form(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per team and match: result, points, five-match form and schedule."""
    return Models(spark, raw_dir).team_form


def fixture_form_table(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Match list with both sides' form icons, stored as a core table and read back."""
    root = warehouse_root(spark, warehouse, "fixture_form")
    return materialize_table(spark, Models(spark, raw_dir).fixture_form, root, "core", "fct_fixtures")


def fixtures_of_gameweek(spark: SparkSession, raw_dir: str, gameweek: int = 9) -> DataFrame:
    """One gameweek's matches with both sides' form icons, in every scope."""
    from pyspark.sql import functions as F

    return Models(spark, raw_dir).fixture_form.where(F.col("gameweek") == F.lit(gameweek))


def league_table(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The provider's league table with reconciled codes, stored as a core table."""
    root = warehouse_root(spark, warehouse, "league_table")
    return materialize_table(spark, Models(spark, raw_dir).league_table, root, "core", "fct_standings")


def opponent_form_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each team and gameweek, the form of the side whose next opponent it is."""
    return team_plans.opponent_form_lookup(Models(spark, raw_dir).team_form)


def standings_from_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overall league tables recomputed from finished matches."""
    return team_plans.standings_from_results(Models(spark, raw_dir).raw.fixture_feed)


def standings_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams whose provider table line disagrees with the recomputed one."""
    raw = Models(spark, raw_dir).raw
    return team_plans.standings_consistency_check(raw.standing_feed, raw.fixture_feed)


def team_code_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team codes found in only one of the two sources."""
    m = Models(spark, raw_dir)
    return team_plans.team_code_mismatches(m.raw.fixture_feed, m.teams)


def double_gameweek_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams with no match or several matches in a gameweek."""
    return team_plans.double_gameweek_teams(Models(spark, raw_dir).team_form)


def player_gameweek_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per player and gameweek: decoded team and position and 35 metric columns."""
    return Models(spark, raw_dir).player_metrics


def player_gameweek_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The wide serving table: player metrics, own team form and opponent form."""
    return Models(spark, raw_dir).wide


def team_strength_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Changes of each team's strength ratings from load to load."""
    return histories.team_strength_drift(RawTables(spark, raw_dir).team_snapshots)


def fixture_difficulty_outlook(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Attack and defence biases per current player from upcoming opponents."""
    raw = RawTables(spark, raw_dir)
    return outlook.fixture_difficulty_outlook(raw.player_snapshots, raw.team_snapshots, raw.fixture_feed)


def match_goals_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected goals and clean sheets of every match from strengths fitted to the results."""
    return forecast.match_goals_forecast(RawTables(spark, raw_dir).fixture_feed)


def match_change_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each match was rescheduled and its result corrected, from archived documents."""
    return histories.match_change_history(RawTables(spark, raw_dir).read("payload_archive"))
