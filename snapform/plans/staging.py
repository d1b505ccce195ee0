"""Staging models: the gameweek calendar, staged player snapshots, the newest
team and position dimensions, and typed match and league-table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.numeric import strict_float
from snapform.operators.snapshots import chosen_loads, keep_chosen_loads, newest_load_rows

# Consumed player fields: (source column, staged name, staged type). Text
# decimals become 32-bit floats; ids and counters stay integers.
PLAYER_FIELDS = (
    ("id", "player_id", "bigint"),
    ("web_name", "player", "string"),
    ("team", "team_id", "int"),
    ("element_type", "position_id", "int"),
    ("now_cost", "cost", "int"),
    ("chance_of_playing_this_round", "availability", "int"),
    ("chance_of_playing_next_round", "availability_next", "int"),
    ("form", "form", "float"),
    ("ep_this", "xpoints", "float"),
    ("ep_next", "xpoints_next", "float"),
    ("event_points", "points", "int"),
    ("total_points", "points_total", "int"),
    ("minutes", "minutes_total", "int"),
    ("goals_scored", "goals_total", "int"),
    ("expected_goals", "xgoals_total", "float"),
    ("assists", "assists_total", "int"),
    ("expected_assists", "xassists_total", "float"),
    ("goals_conceded", "conceded_total", "int"),
    ("clean_sheets", "clean_sheets_total", "int"),
    ("defensive_contribution", "defensive_contributions_total", "int"),
    ("bonus", "bonus_total", "int"),
)

# Text columns of the snapshot log that are cast to float when staged.
DECIMAL_TEXT_COLUMNS = ("form", "ep_this", "ep_next", "expected_goals", "expected_assists")

# Value of `status` for players who have left the game.
GONE_STATUS = "u"


def gameweek_calendar(gameweek_snapshots: DataFrame) -> DataFrame:
    """(scope, gameweek, load_id): the newest load taken while each gameweek was current."""
    return chosen_loads(gameweek_snapshots).select(*SCOPE, "gameweek", "load_id")


def cast_rename(df: DataFrame, fields=PLAYER_FIELDS, keep=()) -> list:
    """Select expressions that strictly cast and rename fields; text that does not
    parse as a number fails the job with the column's name."""
    out = [F.col(c) for c in keep]
    for src, name, typ in fields:
        col = F.col(src)
        if typ == "float" and dict(df.dtypes).get(src) == "string":
            out.append(strict_float(col, src).alias(name))
        else:
            out.append(col.cast(typ).alias(name))
    return out


def available_players(player_snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with a status that is neither NULL nor gone."""
    return player_snapshots.where(F.col("status").isNotNull() & (F.col("status") != F.lit(GONE_STATUS)))


def _distinct_consumed(rows: DataFrame, keep) -> DataFrame:
    """Distinct rows over the consumed columns. Rows of one player and load are
    copies of each other, so this equals one row per (scope, load, player); as a
    plain distinct it is a hash aggregate on the row, with no sort."""
    return rows.select(*dict.fromkeys([*keep, *[f[0] for f in PLAYER_FIELDS]])).distinct()


def gameweeks_with_players(player_snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """(scope, gameweek) pairs that hold staged player rows: gameweeks whose chosen
    load has an available player. Reads four columns of the snapshot log."""
    loads = available_players(player_snapshots).select(*SCOPE, "load_id").distinct()
    return loads.join(calendar, [*SCOPE, "load_id"]).select(*SCOPE, "gameweek").distinct()


def staged_player_rows(player_snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Typed rows of chosen loads without gone players; one row per distinct
    source row, whether its load was chosen for one gameweek or two."""
    chosen = calendar.select(*SCOPE, "load_id").distinct()
    kept = available_players(player_snapshots).join(chosen, [*SCOPE, "load_id"], "left_semi")
    deduped = _distinct_consumed(kept, (*SCOPE, "load_id"))
    return deduped.select(*cast_rename(deduped, keep=(*SCOPE, "load_id")))


def staged_player_gameweeks(player_snapshots: DataFrame, calendar: DataFrame, carry=()) -> DataFrame:
    """Staged rows, each with the gameweek(s) its load was chosen for, hash
    partitioned by (scope, player) so the deduplication and every later player
    window share one exchange. `carry` keeps extra source columns as they are."""
    tagged = keep_chosen_loads(available_players(player_snapshots), calendar)
    clustered = tagged.repartition(*SCOPE, "id")
    deduped = _distinct_consumed(clustered, (*SCOPE, "load_id", "gameweek", *carry))
    return deduped.select(*cast_rename(deduped, keep=(*SCOPE, "load_id", "gameweek", *carry)))


# The strength ratings of a team, by their staged names.
TEAM_RATINGS = (
    "team_strength_home_attack", "team_strength_home_defence",
    "team_strength_away_attack", "team_strength_away_defence",
)


def stage_teams(team_snapshots: DataFrame) -> DataFrame:
    """Newest team dimension per scope: id, code and four strength ratings."""
    return typed_teams(newest_load_rows(team_snapshots))


def typed_teams(rows: DataFrame, *keep: str) -> DataFrame:
    """Team rows with typed ids, codes and ratings, and the columns to keep."""
    return rows.select(
        *SCOPE,
        *keep,
        F.col("id").cast("int").alias("team_id"),
        F.col("short_name").alias("team_abbreviation"),
        F.col("strength_attack_home").cast("int").alias("team_strength_home_attack"),
        F.col("strength_defence_home").cast("int").alias("team_strength_home_defence"),
        F.col("strength_attack_away").cast("int").alias("team_strength_away_attack"),
        F.col("strength_defence_away").cast("int").alias("team_strength_away_defence"),
    )


def stage_positions(position_snapshots: DataFrame) -> DataFrame:
    """Newest position dimension per scope."""
    return newest_load_rows(position_snapshots).select(
        *SCOPE, F.col("id").cast("int").alias("position_id"), F.col("plural_name_short").alias("position")
    )


def stage_fixtures(fixture_feed: DataFrame) -> DataFrame:
    """Typed match rows of every status: round, full-time goals and team codes."""
    return fixture_feed.select(
        *SCOPE,
        F.col("matchday").cast("int").alias("gameweek"),
        F.col("home_score_full_time").cast("int").alias("home_goals"),
        F.col("away_score_full_time").cast("int").alias("away_goals"),
        F.col("home_team_tla").alias("home_team_abbreviation"),
        F.col("away_team_tla").alias("away_team_abbreviation"),
        "load_id",
    )


def stage_standings(standing_feed: DataFrame) -> DataFrame:
    """Typed league-table rows of every table type, as the provider sends them."""
    return standing_feed.select(
        *SCOPE,
        F.col("position").cast("int").alias("position"),
        F.col("team_short_name").alias("team"),
        F.col("team_tla").alias("team_abbreviation"),
        F.col("played_games").cast("int").alias("games"),
        F.col("won").cast("int").alias("wins"),
        F.col("draw").cast("int").alias("draws"),
        F.col("lost").cast("int").alias("losses"),
        F.col("points").cast("int").alias("points"),
        F.col("goals_for").cast("int").alias("goals_for"),
        F.col("goals_against").cast("int").alias("goals_against"),
        F.col("goal_difference").cast("int").alias("goal_difference"),
    )
