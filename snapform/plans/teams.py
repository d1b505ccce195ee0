"""Match-side models: reconciled codes, team form per match, the fixture list
with form icons, league tables served and recomputed, and code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.football import form_icon_codes, match_points, match_result, recode_team_code
from snapform.operators.series import entity_window, framed_join, next_value
from snapform.plans.staging import stage_fixtures, stage_standings

# Columns of the team form table, after the scope columns.
TEAM_FORM_COLUMNS = (
    "gameweek", "team", "fixture", "home", "scored", "conceded", "result", "points",
    "next_fixture", "form_results", "form_points", "form_scored", "form_conceded",
    "next_fixtures", "form_icons",
)

# Form covers the match and the four before it; the schedule the match and the two after.
FORM_MATCHES = 5
SCHEDULE_MATCHES = 3


def reconcile_fixture_codes(fixture_feed: DataFrame) -> DataFrame:
    """Typed match rows with the provider's team codes mapped to the fantasy codes."""
    return stage_fixtures(fixture_feed).select(
        *SCOPE,
        "gameweek",
        "home_goals",
        "away_goals",
        recode_team_code(F.col("home_team_abbreviation")).alias("home_team_abbreviation"),
        recode_team_code(F.col("away_team_abbreviation")).alias("away_team_abbreviation"),
    )


def reconcile_standing_codes(standing_feed: DataFrame) -> DataFrame:
    """Provider league-table rows with team codes mapped to the fantasy codes."""
    return stage_standings(standing_feed).withColumn(
        "team_abbreviation", recode_team_code(F.col("team_abbreviation"))
    )


def team_sides(matches: DataFrame) -> DataFrame:
    """Two rows per match, one from each side's point of view. Built with `inline`
    over a two-element array: one scan, no union."""
    home = F.struct(
        F.col("gameweek").alias("gameweek"),
        F.col("home_team_abbreviation").alias("team"),
        F.col("away_team_abbreviation").alias("fixture"),
        F.lit(True).alias("home"),
        F.col("home_goals").alias("scored"),
        F.col("away_goals").alias("conceded"),
    )
    away = F.struct(
        F.col("gameweek").alias("gameweek"),
        F.col("away_team_abbreviation").alias("team"),
        F.col("home_team_abbreviation").alias("fixture"),
        F.lit(False).alias("home"),
        F.col("away_goals").alias("scored"),
        F.col("home_goals").alias("conceded"),
    )
    sides = matches.select(*SCOPE, F.inline(F.array(home, away)))
    return sides.withColumns(
        {
            "result": match_result(F.col("scored"), F.col("conceded")),
            "points": match_points(F.col("scored"), F.col("conceded")),
        }
    )


def team_fixture_form(matches: DataFrame) -> DataFrame:
    """Per team and match: result, points, post-match form over the last five
    matches, the next opponent and the next three opponents.

    Form includes the match itself and is NULL for an unplayed match, which still
    takes one of the five slots of later frames. All windows share one partition
    and order: (scope, team) by gameweek (NULL last), opponent, home side last.
    """
    w = entity_window(
        [*SCOPE, "team"], [F.col("gameweek").asc_nulls_last(), F.col("fixture").asc_nulls_last(), F.col("home")]
    )
    form = w.rowsBetween(-(FORM_MATCHES - 1), 0)
    played = F.col("scored").isNotNull()
    sides = team_sides(matches).withColumn("next_fixture", next_value(F.col("fixture"), w))
    out = sides.withColumns(
        {
            "form_results": F.when(played, F.listagg(F.col("result"), F.lit("")).over(form)),
            "form_points": F.when(played, F.avg("points").over(form)),
            "form_scored": F.when(played, F.avg("scored").over(form)),
            "form_conceded": F.when(played, F.avg("conceded").over(form)),
            "next_fixtures": framed_join(F.col("next_fixture"), w, 0, SCHEDULE_MATCHES - 1, "-"),
        }
    ).withColumn("form_icons", form_icon_codes(F.col("form_results")))
    return out.select(*SCOPE, *TEAM_FORM_COLUMNS)


def fixture_form_table(matches: DataFrame, team_form: DataFrame) -> DataFrame:
    """Matches with each side's form icons as of that match. Home form comes from
    home rows keyed by the home code; away form from away rows whose opponent is
    the home code. Several partners give several rows."""
    home = team_form.where(F.col("home")).select(
        *SCOPE, "gameweek", F.col("team").alias("home_team_abbreviation"), F.col("form_icons").alias("home_team_form")
    )
    away = team_form.where(~F.col("home")).select(
        *SCOPE, "gameweek", F.col("fixture").alias("home_team_abbreviation"), F.col("form_icons").alias("away_team_form")
    )
    keys = [*SCOPE, "gameweek", "home_team_abbreviation"]
    out = matches.join(home, keys, "left").join(away, keys, "left")
    return out.select(
        *SCOPE, "gameweek", "home_goals", "away_goals", "home_team_abbreviation", "away_team_abbreviation",
        "home_team_form", "away_team_form",
    )


def opponent_form(team_form: DataFrame) -> DataFrame:
    """Team form keyed by the team it plays next: (scope, gameweek, team) -> the
    form of the side whose next opponent is `team`."""
    return team_form.select(
        *SCOPE,
        "gameweek",
        F.col("next_fixture").alias("team"),
        F.col("form_results").alias("next_fixture_form_results"),
        F.col("form_icons").alias("next_fixture_form_icons"),
        F.col("form_points").alias("next_fixture_form_points"),
        F.col("form_scored").alias("next_fixture_form_scored"),
        F.col("form_conceded").alias("next_fixture_form_conceded"),
    )


def opponent_form_lookup(team_form: DataFrame) -> DataFrame:
    """For each team form row, the form of every side of the same gameweek whose
    next opponent is this team (NULLs when none)."""
    left = team_form.select(*SCOPE, "team", "gameweek", "fixture")
    out = left.join(opponent_form(team_form), [*SCOPE, "gameweek", "team"], "left")
    return out.select(
        *SCOPE, "team", "gameweek", "fixture", "next_fixture_form_results", "next_fixture_form_icons",
        "next_fixture_form_points", "next_fixture_form_scored", "next_fixture_form_conceded",
    )


def finished_sides(fixture_feed: DataFrame) -> DataFrame:
    """Both sides of every finished match with both full-time scores, codes recoded."""
    done = fixture_feed.where(
        (F.col("status") == F.lit("FINISHED"))
        & F.col("home_score_full_time").isNotNull()
        & F.col("away_score_full_time").isNotNull()
    )
    return team_sides(reconcile_fixture_codes(done))


def standings_from_results(fixture_feed: DataFrame) -> DataFrame:
    """Overall league table recomputed from finished results. Every code seen in
    the scope's matches gets a row; ranks by points, goal difference, goals for,
    then code. A grouped sum with partial aggregation, then a window over at most
    one scope's teams."""
    reconciled = reconcile_fixture_codes(fixture_feed)
    teams = (
        reconciled.select(*SCOPE, F.inline(F.array(
            F.struct(F.col("home_team_abbreviation").alias("team")),
            F.struct(F.col("away_team_abbreviation").alias("team")),
        )))
        .where(F.col("team").isNotNull())
        .distinct()
    )
    totals = finished_sides(fixture_feed).groupBy(*SCOPE, "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("points").alias("points"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    )
    table = teams.join(totals, [*SCOPE, "team"], "left").select(
        *SCOPE,
        "team",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
          for c in ("games", "wins", "draws", "losses", "points", "goals_for", "goals_against")],
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy(*SCOPE).orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team").asc()
    )
    return table.withColumn("position", F.row_number().over(w).cast("int")).select(
        *SCOPE, "team", "position", "games", "wins", "draws", "losses", "points", "goals_for", "goals_against",
        "goal_difference",
    )


def standings_consistency_check(standing_feed: DataFrame, fixture_feed: DataFrame) -> DataFrame:
    """Teams whose provider overall-table line differs from the recomputed one, or
    that appear on one side only."""
    compared = ("games", "wins", "draws", "losses", "points", "goals_for", "goals_against")
    provider = reconcile_standing_codes(standing_feed.where(F.col("type") == F.lit("TOTAL"))).select(
        *SCOPE, F.col("team_abbreviation").alias("team"), *[F.col(c).alias(f"p_{c}") for c in compared]
    )
    computed = standings_from_results(fixture_feed).select(
        *SCOPE, "team", *[F.col(c).alias(f"c_{c}") for c in compared]
    )
    both = provider.join(computed, [*SCOPE, "team"], "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"p_{c}").eqNullSafe(F.col(f"c_{c}"))
    return both.where(differs).select(
        *SCOPE,
        "team",
        F.col("p_games").alias("provider_games"),
        F.col("c_games").alias("computed_games"),
        F.col("p_points").alias("provider_points"),
        F.col("c_points").alias("computed_points"),
    )


def team_code_mismatches(fixture_feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Codes present in the recoded match feed or the newest fantasy teams but not both."""
    reconciled = reconcile_fixture_codes(fixture_feed)
    match_codes = (
        reconciled.select(*SCOPE, F.explode(F.array("home_team_abbreviation", "away_team_abbreviation")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("in_matches", F.lit(True))
    )
    fantasy_codes = (
        teams.select(*SCOPE, F.col("team_abbreviation").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("in_fantasy", F.lit(True))
    )
    both = match_codes.join(fantasy_codes, [*SCOPE, "code"], "full_outer")
    return both.where(F.col("in_matches").isNull() | F.col("in_fantasy").isNull()).select(
        *SCOPE, "code", F.when(F.col("in_matches"), F.lit("matches")).otherwise(F.lit("fantasy")).alias("side")
    )


def double_gameweek_teams(team_form: DataFrame) -> DataFrame:
    """(scope, team, gameweek) pairs with no match or several. The pair grid is an
    equi-join on scope of the scope's teams and gameweeks, bounded by teams x
    gameweeks of one season; counts are grouped sums."""
    rows = team_form.where(F.col("gameweek").isNotNull())
    counts = rows.groupBy(*SCOPE, "team", "gameweek").agg(F.count(F.lit(1)).alias("n"))
    teams = rows.where(F.col("team").isNotNull()).select(*SCOPE, "team").distinct()
    weeks = rows.select(*SCOPE, "gameweek").distinct()
    grid = teams.join(weeks, list(SCOPE), "inner")
    full = grid.join(counts, [*SCOPE, "team", "gameweek"], "left")
    return full.select(
        *SCOPE, "team", "gameweek", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("matches")
    ).where(F.col("matches") != 1)
