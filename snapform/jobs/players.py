"""Jobs over player metrics: series, rates and the latest-gameweek views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapform import SCOPE
from snapform.operators.snapshots import latest_period_rows
from snapform.plans import histories, outlook, serving
from snapform.plans.models import Models
from snapform.plans.points_model import next_gameweek_points
from snapform.plans.players import (
    filled_metric_base,
    with_rolling_means,
    with_value_rates,
    with_weekly_deltas,
)
from snapform.plans.staging import staged_player_gameweeks
from snapform.sources.sinks import warehouse_root
from snapform.sources.warehouse import Warehouse


def player_weekly_deltas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly minutes, goals and expected goals, and form and price changes."""
    base = filled_metric_base(Models(spark, raw_dir).staged_gameweeks)
    return with_weekly_deltas(base).select(
        *SCOPE, "player_id", "gameweek", "minutes", "goals", "xgoals", "form_change", "cost_change"
    )


def player_rolling_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean points and mean weekly minutes over the row and two preceding rows."""
    base = filled_metric_base(Models(spark, raw_dir).staged_gameweeks)
    return with_rolling_means(with_weekly_deltas(base)).select(
        *SCOPE, "player_id", "gameweek", "points_last_3", "minutes_last_3"
    )


def player_value_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season rates, value for money and goal conversion per player and gameweek.
    No window is needed, so the rows are never shuffled by player."""
    base = filled_metric_base(Models(spark, raw_dir).staged_gameweeks)
    return with_value_rates(base).select(
        *SCOPE, "player_id", "gameweek", "cost", "minutes_gw", "points_gw", "points_cost", "points_cost_gw",
        "points_cost_90", "points_90", "goals_gw", "xgoals_gw", "goals_total_xratio",
    )


def stored_wide_table(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The wide table as the warehouse holds it; built and stored first where it has none."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "wide"))
    if wh.complete("core", "obt_player_gameweek_stats"):
        return wh.read("core", "obt_player_gameweek_stats")
    return wh.write_table(Models(spark, raw_dir).wide, "core", "obt_player_gameweek_stats")


def player_page_data(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The player page's rows of every gameweek, read from the stored wide table."""
    return serving.player_page(stored_wide_table(spark, raw_dir, warehouse))


def player_state_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Periods in which a player's team, position, price, status and availability held."""
    return histories.player_state_history(Models(spark, raw_dir).raw.player_snapshots)


def player_fixture_outlook_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outlook biases per player and gameweek beside the points scored afterwards."""
    m = Models(spark, raw_dir)
    by_team = outlook.team_outlook_history(m.reconciled_fixtures, m.raw.team_snapshots, m.calendar)
    return outlook.player_outlook_history(filled_metric_base(m.staged_gameweeks), m.teams, by_team)


def player_leaderboard(
    spark: SparkSession,
    raw_dir: str,
    selections: Mapping[str, Sequence | None] | None = None,
    ranges: Mapping[str, tuple[float, float] | None] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Latest-gameweek players filtered by position, player and team choices and
    twelve metric ranges, sorted by position then points per cost per gameweek. With a
    warehouse, the rows come from its stored wide table."""
    if warehouse:
        return serving.leaderboard(stored_wide_table(spark, raw_dir, warehouse), selections, ranges)
    m = Models(spark, raw_dir)
    return serving.leaderboard(m.wide, selections, ranges, periods=m.player_gameweeks)


def _latest(m: Models) -> DataFrame:
    return serving.latest_value_rows(m.staged_gameweeks, m.teams, m.positions, periods=m.player_gameweeks)


def player_value_leaderboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest-gameweek players ranked by points per cost per gameweek."""
    return serving.player_value_leaderboard(_latest(Models(spark, raw_dir)))


def top_value_by_position(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Top k players per position by points per cost per gameweek."""
    return serving.top_value_by_position(_latest(Models(spark, raw_dir)), k)


def conversion_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected goals and conversion ratio of each latest-gameweek player."""
    return serving.conversion_series(_latest(Models(spark, raw_dir)))


def leaderboard_facet_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Choice lists for the position, player and team filters."""
    return serving.leaderboard_facet_options(_latest(Models(spark, raw_dir)))


def approx_metric_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of value per position."""
    return serving.approx_metric_percentiles(_latest(Models(spark, raw_dir)))


def price_movers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest-gameweek players whose price moved since their previous row."""
    m = Models(spark, raw_dir)
    return serving.price_movers(m.player_metrics, periods=m.player_gameweeks)


def leaderboard_slider_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Minimum and maximum of the twelve filter metrics over the latest gameweek."""
    m = Models(spark, raw_dir)
    return serving.leaderboard_slider_bounds(latest_period_rows(m.player_metrics, periods=m.player_gameweeks),
                                             m.team_form)


def availability_watch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest-gameweek players doubtful or unavailable for the next gameweek."""
    m = Models(spark, raw_dir)
    staged = staged_player_gameweeks(m.raw.player_snapshots, m.calendar, carry=("status", "news"))
    return serving.availability_watch(staged, m.teams, periods=m.player_gameweeks)


def player_season_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per player and season: gameweeks covered and totals at the last one."""
    return serving.player_season_summary(Models(spark, raw_dir).staged_gameweeks)


def next_gameweek_number(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Greatest gameweek holding player metrics, plus one, per scope."""
    return serving.next_gameweek_number(Models(spark, raw_dir).staged_gameweeks)


def next_gameweek_points_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted points of each player's next gameweek for the two latest
    gameweeks of every scope, from a per-scope model fitted on earlier weeks."""
    base = filled_metric_base(Models(spark, raw_dir).staged_gameweeks)
    metrics = with_value_rates(with_rolling_means(with_weekly_deltas(base)))
    return next_gameweek_points(metrics)
