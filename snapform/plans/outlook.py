"""Fixture difficulty outlook: how favourable each current player's upcoming
matches look, for attack and for defence.

For every match side the opponent is rated by its strength for the venue it
plays at (the fantasy source's newest ratings) and by its form going into the
match (the average goals scored and conceded over its last five played
matches, before this one). Both are relative to the scope's average, with one
pseudo-goal added so a team that has not scored or conceded yet gives a finite
ratio. A bias above 1 means easier than an average opponent:

    attack  = (mean defence strength / opponent defence) * (opponent conceded + 1) / (mean conceded + 1)
    defence = (mean attack strength / opponent attack)   * (mean scored + 1) / (opponent scored + 1)

A team's outlook is the mean over its next three unplayed matches; players of
the newest snapshot load get their team's outlook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.numeric import load_order
from snapform.operators.snapshots import newest_load_rows
from snapform.plans.staging import available_players, stage_teams, typed_teams
from snapform.plans.teams import FORM_MATCHES, reconcile_fixture_codes, team_sides

UPCOMING_MATCHES = 3


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != F.lit(0), num / den)


def match_biases(mean_goals: Column) -> tuple[Column, Column]:
    """Attack and defence bias of a match side, from the opponent's ratings and form
    (`opp_scored`, `opp_conceded`) and the scope's means. An opponent without form
    counts as average."""
    # The opponent plays away when this side is at home, and the other way round.
    opp_defence = F.when(F.col("home"), F.col("team_strength_away_defence")).otherwise(F.col("team_strength_home_defence"))
    opp_attack = F.when(F.col("home"), F.col("team_strength_away_attack")).otherwise(F.col("team_strength_home_attack"))
    attack = _ratio(F.col("mean_defence"), opp_defence) * _ratio(
        F.coalesce(F.col("opp_conceded"), mean_goals) + 1, mean_goals + 1
    )
    defence = _ratio(F.col("mean_attack"), opp_attack) * _ratio(
        mean_goals + 1, F.coalesce(F.col("opp_scored"), mean_goals) + 1
    )
    return attack, defence


def mean_ratings(teams: DataFrame, *keys: str) -> DataFrame:
    """Mean attack and defence strength of the teams of each key."""
    return teams.groupBy(*keys).agg(
        ((F.avg("team_strength_home_defence") + F.avg("team_strength_away_defence")) / 2).alias("mean_defence"),
        ((F.avg("team_strength_home_attack") + F.avg("team_strength_away_attack")) / 2).alias("mean_attack"),
    )


def pre_match_form(sides: DataFrame) -> DataFrame:
    """Per team side of a match: mean goals scored and conceded over the team's
    last five played matches before this one (NULL before its first)."""
    order = [F.col("gameweek").asc_nulls_last(), F.col("fixture").asc_nulls_last(), F.col("home")]
    w = Window.partitionBy(*SCOPE, "team").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    played = sides.withColumn("n_played", F.count("scored").over(before))
    # Rows of played matches get a running index; the form frame is the last
    # five played matches, found as a range over that index.
    idx = F.count("scored").over(w.rowsBetween(Window.unboundedPreceding, 0))
    played = played.withColumn("played_idx", F.when(F.col("scored").isNotNull(), idx))
    pw = Window.partitionBy(*SCOPE, "team").orderBy("played_idx").rangeBetween(-(FORM_MATCHES - 1), 0)
    rolled = played.withColumns(
        {
            "scored_5": F.when(F.col("played_idx").isNotNull(), F.avg("scored").over(pw)),
            "conceded_5": F.when(F.col("played_idx").isNotNull(), F.avg("conceded").over(pw)),
        }
    )
    carry = w.rowsBetween(Window.unboundedPreceding, -1)
    return rolled.withColumns(
        {
            "pre_scored": F.last("scored_5", ignorenulls=True).over(carry),
            "pre_conceded": F.last("conceded_5", ignorenulls=True).over(carry),
        }
    ).drop("scored_5", "conceded_5", "played_idx", "n_played")


def team_outlook(fixture_feed: DataFrame, team_snapshots: DataFrame) -> DataFrame:
    """(scope, team, next_opponents, matches_ahead, attack_bias, defence_bias)."""
    # A finished match without a score is neither played nor to come.
    fixture_feed = fixture_feed.where("not status <=> 'FINISHED' or home_score_full_time is not null")
    sides = pre_match_form(team_sides(reconcile_fixture_codes(fixture_feed)))
    teams = stage_teams(team_snapshots)
    means = mean_ratings(teams, *SCOPE)
    goals = sides.where(F.col("scored").isNotNull()).groupBy(*SCOPE).agg(F.avg("scored").alias("mean_goals"))
    opponent = teams.select(
        *SCOPE,
        F.col("team_abbreviation").alias("fixture"),
        "team_strength_home_attack", "team_strength_home_defence",
        "team_strength_away_attack", "team_strength_away_defence",
    )
    opp_form = sides.select(
        *SCOPE, "gameweek", F.col("team").alias("fixture"), F.col("fixture").alias("team"),
        (~F.col("home")).alias("home"),
        F.col("pre_scored").alias("opp_scored"), F.col("pre_conceded").alias("opp_conceded"),
    )
    upcoming = sides.where(F.col("scored").isNull()).join(
        opp_form, [*SCOPE, "gameweek", "team", "fixture", "home"], "left"
    )
    rated = upcoming.join(opponent, [*SCOPE, "fixture"], "left").join(means, list(SCOPE), "left").join(
        goals, list(SCOPE), "left"
    )
    attack, defence = match_biases(F.coalesce(F.col("mean_goals"), F.lit(0.0)))
    order = [F.col("gameweek").asc_nulls_last(), F.col("fixture").asc_nulls_last(), F.col("home")]
    w = Window.partitionBy(*SCOPE, "team").orderBy(*order)
    nxt = rated.select(*SCOPE, "team", "gameweek", "fixture", "home",
                       attack.alias("attack"), defence.alias("defence")).withColumn("n", F.row_number().over(w))
    nxt = nxt.where(F.col("n") <= UPCOMING_MATCHES)
    return nxt.groupBy(*SCOPE, "team").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "fixture"))), lambda s: s["fixture"]), "-")
        .alias("next_opponents"),
        F.count(F.lit(1)).cast("int").alias("matches_ahead"),
        F.avg("attack").alias("attack_bias"),
        F.avg("defence").alias("defence_bias"),
    )


def fixture_difficulty_outlook(player_snapshots: DataFrame, team_snapshots: DataFrame,
                               fixture_feed: DataFrame) -> DataFrame:
    """Per player of each scope's newest load (still in the game): team, the next
    opponents and the attack and defence biases of the team's upcoming matches.
    Teams with no unplayed match have zero matches ahead and NULL biases."""
    players = available_players(newest_load_rows(player_snapshots)).select(
        *SCOPE, F.col("id").cast("bigint").alias("player_id"), F.col("web_name").alias("player"),
        F.col("team").cast("int").alias("team_id"), F.col("element_type").cast("int").alias("position_id"),
    ).dropDuplicates([*SCOPE, "player_id"])
    codes = stage_teams(team_snapshots).select(*SCOPE, "team_id", F.col("team_abbreviation").alias("team"))
    outlook = team_outlook(fixture_feed, team_snapshots)
    return (
        players.join(codes, [*SCOPE, "team_id"], "left")
        .join(outlook, [*SCOPE, "team"], "left")
        .select(
            *SCOPE, "player_id", "player", "team", "position_id", "next_opponents",
            F.coalesce("matches_ahead", F.lit(0)).alias("matches_ahead"), "attack_bias", "defence_bias",
        )
    )


def ratings_by_gameweek(team_snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Team ratings known at each gameweek (`week`): those of the newest load that is no
    later than the gameweek's chosen load. The window holds one row per load."""
    rated = team_snapshots.select(*SCOPE, "load_id").distinct().select(
        *SCOPE, "load_id", F.lit(None).cast("int").alias("week"), F.col("load_id").alias("rated")
    )
    asked = calendar.select(*SCOPE, "load_id", F.col("gameweek").cast("int").alias("week"),
                            F.lit(None).cast("string").alias("rated"))
    w = Window.partitionBy(*SCOPE).orderBy(load_order(F.col("load_id")), F.col("week").asc_nulls_first())
    known = rated.unionByName(asked).withColumn("known", F.last("rated", ignorenulls=True).over(w)).where("week is not null")
    known = known.select(*SCOPE, "week", F.col("known").alias("load_id"))
    return typed_teams(team_snapshots.join(known, [*SCOPE, "load_id"]), "week")


def teams_by_gameweek(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """What is known of each team at each gameweek (`week`): its next matches, its mean
    goals over the last five played ones, and all goals so far. A team's matches of one
    season are one array, so each gameweek reads them without a join on ranges."""
    sides = team_sides(matches).where("team is not null and gameweek is not null")
    season = sides.groupBy(*SCOPE, "team").agg(
        F.array_sort(F.collect_list(F.struct("gameweek", "fixture", "home", "scored", "conceded"))).alias("season")
    )
    weeks = calendar.select(*SCOPE, F.col("gameweek").cast("int").alias("week")).distinct()
    known = season.join(weeks, list(SCOPE)).withColumns(
        {
            "ahead": F.slice(F.filter("season", lambda m: m["gameweek"] > F.col("week")), 1, UPCOMING_MATCHES),
            "played": F.filter("season", lambda m: (m["gameweek"] <= F.col("week")) & m["scored"].isNotNull()
                               & m["conceded"].isNotNull()),
        }
    ).withColumn("latest", F.slice(F.reverse("played"), 1, FORM_MATCHES))

    def total(matches: str, goals: str) -> Column:
        return F.aggregate(matches, F.lit(0), lambda n, m: n + m[goals]).cast("double")

    return known.select(
        *SCOPE, "team", "week", "ahead",
        _ratio(total("latest", "scored"), F.size("latest")).alias("opp_scored"),
        _ratio(total("latest", "conceded"), F.size("latest")).alias("opp_conceded"),
        total("played", "scored").alias("goals"), F.size("played").alias("games"),
    )


def team_outlook_history(matches: DataFrame, team_snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """(scope, team, gameweek, next_fixtures, weeks_ahead, attack_bias, defence_bias) from
    what was known at each gameweek; later ratings and results never change it."""
    teams = teams_by_gameweek(matches, calendar)
    ratings = ratings_by_gameweek(team_snapshots, calendar)
    means = mean_ratings(ratings, *SCOPE, "week").join(
        teams.groupBy(*SCOPE, "week").agg(_ratio(F.sum("goals"), F.sum("games")).alias("mean_goals")), [*SCOPE, "week"], "full"
    )
    opponents = teams.select(*SCOPE, "week", F.col("team").alias("fixture"), "opp_scored", "opp_conceded")
    rated = (
        teams.select(*SCOPE, "team", "week", F.inline("ahead"))
        .join(opponents, [*SCOPE, "week", "fixture"], "left")
        .join(ratings.withColumnRenamed("team_abbreviation", "fixture"), [*SCOPE, "week", "fixture"], "left")
        .join(means, [*SCOPE, "week"], "left")
    )
    attack, defence = match_biases(F.coalesce(F.col("mean_goals"), F.lit(0.0)))
    biases = rated.groupBy(*SCOPE, "team", "week").agg(F.avg(attack).alias("attack_bias"), F.avg(defence).alias("defence_bias"))
    names = F.array_join(F.transform("ahead", lambda m: m["fixture"]), "-")
    return teams.join(biases, [*SCOPE, "team", "week"], "left").select(
        *SCOPE, "team", F.col("week").alias("gameweek"), F.when(names != "", names).alias("next_fixtures"),
        F.array_distinct(F.transform("ahead", lambda m: m["gameweek"])).alias("weeks_ahead"), "attack_bias", "defence_bias",
    )


def player_outlook_history(players: DataFrame, teams: DataFrame, outlook: DataFrame) -> DataFrame:
    """Each player's outlook at each gameweek beside the points scored in the gameweeks it
    was about. A player's gameweeks of one season are one array, read by each of them."""
    season = F.collect_list(F.struct("gameweek", "points")).over(Window.partitionBy(*SCOPE, "player_id"))
    codes = teams.select(*SCOPE, "team_id", F.col("team_abbreviation").alias("team"))
    after = F.filter("season", lambda g: F.array_contains("weeks_ahead", g["gameweek"]))
    return (
        players.select(*SCOPE, "player_id", F.col("gameweek").cast("int"), "team_id", "points")
        .withColumn("season", season)
        .join(codes, [*SCOPE, "team_id"], "left")
        .join(outlook, [*SCOPE, "team", "gameweek"], "left")
        .withColumn("after", F.coalesce(after, F.filter("season", lambda g: F.lit(False))))
        .select(
            *SCOPE, "player_id", "gameweek", "team", "next_fixtures", "attack_bias", "defence_bias",
            F.size("after").alias("gameweeks_after"),
            F.when(F.size("after") > 0, F.aggregate("after", F.lit(0).cast("bigint"), lambda n, g: n + g["points"]))
            .alias("points_after"),
        )
    )
