"""Player metrics per gameweek: deltas of running totals, rates, value for
money, rolling means and goal conversion, with decoded team and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.football import strip_apostrophes
from snapform.functions.numeric import div, round_half_even_int
from snapform.operators.series import entity_window, previous_delta, rolling_mean

# Columns of the player metric table, in order, after the scope columns.
METRIC_COLUMNS = (
    "player_id", "player", "team_id", "team", "position_id", "position", "gameweek",
    "cost", "cost_change", "availability", "availability_next", "form", "form_change",
    "minutes", "minutes_total", "minutes_last_3", "minutes_gw", "xpoints", "xpoints_next",
    "points", "points_total", "points_last_3", "points_gw", "points_90", "points_cost",
    "points_cost_gw", "points_cost_90", "goals", "goals_total", "goals_gw", "xgoals",
    "xgoals_total", "xgoals_gw", "goals_xratio", "goals_total_xratio",
)

# Defaults for missing values: availability is assumed full, metrics zero.
AVAILABILITY_DEFAULT = 100


def _zero(typ: str):
    return F.lit(0).cast(typ)


def filled_metric_base(staged: DataFrame) -> DataFrame:
    """Staged rows with their gameweek, names cleaned and defaults filled (before
    any lag, so a missing value counts as zero in the deltas)."""
    return staged.select(
        *SCOPE,
        "player_id",
        strip_apostrophes(F.col("player")).alias("player"),
        "team_id",
        "position_id",
        "gameweek",
        F.coalesce(F.col("cost") / F.lit(10.0), F.lit(0.0)).alias("cost"),
        F.coalesce("availability", F.lit(AVAILABILITY_DEFAULT)).alias("availability"),
        F.coalesce("availability_next", F.lit(AVAILABILITY_DEFAULT)).alias("availability_next"),
        F.coalesce("form", _zero("float")).alias("form"),
        F.coalesce("xpoints", _zero("float")).alias("xpoints"),
        F.coalesce("xpoints_next", _zero("float")).alias("xpoints_next"),
        F.coalesce("points", _zero("int")).alias("points"),
        F.coalesce("points_total", _zero("int")).alias("points_total"),
        F.coalesce("minutes_total", _zero("int")).alias("minutes_total"),
        F.coalesce("goals_total", _zero("int")).alias("goals_total"),
        F.coalesce("xgoals_total", _zero("float")).alias("xgoals_total"),
    )


def with_weekly_deltas(base: DataFrame) -> DataFrame:
    """Weekly minutes, goals and expected goals from running totals, and form and
    price changes since the previous row of the same player."""
    w = entity_window([*SCOPE, "player_id"], ["gameweek"])
    return base.withColumns(
        {
            "minutes": previous_delta(F.col("minutes_total"), w),
            "goals": previous_delta(F.col("goals_total"), w),
            "xgoals": previous_delta(F.col("xgoals_total"), w),
            "form_change": previous_delta(F.col("form"), w),
            "cost_change": previous_delta(F.col("cost"), w),
        }
    )


def with_rolling_means(df: DataFrame) -> DataFrame:
    """Mean points and mean weekly minutes over the row and two preceding rows."""
    w = entity_window([*SCOPE, "player_id"], ["gameweek"])
    return df.withColumns(
        {
            "points_last_3": rolling_mean(F.col("points"), w, 3),
            "minutes_last_3": round_half_even_int(rolling_mean(F.col("minutes"), w, 3)),
        }
    )


def with_value_rates(df: DataFrame) -> DataFrame:
    """Season rates over the gameweek number, value for money and conversion.
    Division by zero gives signed infinity or NaN, never an error."""
    g = F.col("gameweek")
    points_cost = div(F.col("points_total"), F.col("cost"))
    total_ratio = div(F.col("goals_total"), F.col("xgoals_total"))
    return df.withColumns(
        {
            "minutes_gw": round_half_even_int(div(F.col("minutes_total"), g)),
            "points_gw": div(F.col("points_total"), g),
            "points_cost": points_cost,
            "points_cost_gw": div(points_cost, g),
            "points_cost_90": div(points_cost, F.col("minutes_total")) * F.lit(90.0),
            "points_90": F.when(F.col("minutes_total") == 0, F.lit(0.0)).otherwise(
                div(F.col("points_total"), F.col("minutes_total")) * F.lit(90.0)
            ),
            "goals_gw": div(F.col("goals_total"), g),
            "xgoals_gw": div(F.col("xgoals_total"), g).cast("float"),
            "goals_total_xratio": F.coalesce(F.nanvl(total_ratio, F.lit(0.0)), F.lit(0.0)).cast("float"),
        }
    )


def with_weekly_ratio(df: DataFrame) -> DataFrame:
    """Weekly goals over weekly expected goals; NaN and NULL (a first row) become 0."""
    ratio = div(F.col("goals"), F.col("xgoals"))
    return df.withColumn(
        "goals_xratio", F.when(ratio.isNull() | F.isnan(ratio), F.lit(0.0)).otherwise(ratio).cast("float")
    )


def metric_rows(staged_gameweeks: DataFrame) -> DataFrame:
    """All computed player columns per (scope, player, gameweek), without the
    decoded team and position."""
    series = with_rolling_means(with_weekly_deltas(filled_metric_base(staged_gameweeks)))
    return with_weekly_ratio(with_value_rates(series))


def decode_dimensions(metrics: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Adds team code and position name from the newest dimension rows; unknown
    ids give NULL. Dimensions are one row per team or position and scope, so AQE
    broadcasts them when their measured size allows."""
    t = teams.select(*SCOPE, "team_id", F.col("team_abbreviation").alias("team"))
    p = positions.select(*SCOPE, "position_id", "position")
    return metrics.join(t, [*SCOPE, "team_id"], "left").join(p, [*SCOPE, "position_id"], "left")


def player_gameweek_stats(staged_gameweeks: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """The player metric table: scope plus 35 columns per player and gameweek."""
    out = decode_dimensions(metric_rows(staged_gameweeks), teams, positions)
    return out.select(*SCOPE, *METRIC_COLUMNS)
