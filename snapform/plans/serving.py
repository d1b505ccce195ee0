"""Serving queries: the wide player table, the faceted leaderboard and the
latest-gameweek views behind its filters, rankings and charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.football import entity_label, expand_icon_codes, strip_apostrophes
from snapform.operators.explore import column_ranges, facet_filter, range_filter
from snapform.operators.ranking import rank_by_greater, top_k_per_group
from snapform.operators.snapshots import latest_period_rows, next_period
from snapform.plans.players import METRIC_COLUMNS, decode_dimensions, filled_metric_base, with_value_rates
from snapform.plans.teams import opponent_form

# Team columns the wide table takes from the player's own team form row.
OWN_FORM_COLUMNS = (
    "fixture", "form_results", "form_icons", "form_points", "form_scored", "form_conceded",
    "next_fixture", "next_fixtures",
)
OPPONENT_FORM_COLUMNS = (
    "next_fixture_form_results", "next_fixture_form_icons", "next_fixture_form_points",
    "next_fixture_form_scored", "next_fixture_form_conceded",
)

# Columns of the leaderboard, in display order.
LEADERBOARD_COLUMNS = (
    "player", "team", "position", "cost", "minutes_gw", "minutes_last_3", "points_gw", "points_last_3",
    "points_90", "points_cost_gw", "goals_total", "goals_gw", "xgoals_total", "xgoals_gw",
    "goals_total_xratio", "availability_next", "xpoints_next", "next_fixtures", "form_icons",
    "next_fixture_form_icons", "form_points", "next_fixture_form_points", "form_scored",
    "next_fixture_form_scored", "form_conceded", "next_fixture_form_conceded",
)

# The twelve range filters of the leaderboard.
RANGE_METRICS = (
    "minutes_gw", "minutes_last_3", "points_gw", "availability_next", "cost", "points_cost_gw",
    "form", "xgoals_gw", "xpoints_next", "form_points", "form_scored", "form_conceded",
)
# Range filters whose lower bound is applied without tolerance.
EXACT_LOW_BOUND = ("xgoals_gw",)
RANGE_TOLERANCE = 0.01

# Facet filters: name -> column of the wide table.
FACETS = ("position", "player_team", "team")


def player_gameweek_wide(metrics: DataFrame, team_form: DataFrame) -> DataFrame:
    """Player metrics joined to the player's team form and schedule, and to the
    form of the side whose next opponent is the player's team. A team with two
    matches in a gameweek multiplies the player's rows; none gives NULLs."""
    own = team_form.select(*SCOPE, "team", "gameweek", *OWN_FORM_COLUMNS)
    out = metrics.join(own, [*SCOPE, "team", "gameweek"], "left").join(
        opponent_form(team_form), [*SCOPE, "gameweek", "team"], "left"
    )
    return out.select(*SCOPE, *METRIC_COLUMNS, *OWN_FORM_COLUMNS, *OPPONENT_FORM_COLUMNS)


def player_page(wide: DataFrame) -> DataFrame:
    """All gameweeks of the wide table as the player page shows them: with a label per
    player and icons in place of their codes."""
    metrics = [c for c in METRIC_COLUMNS if c not in ("player_id", "gameweek")]
    shown = wide.withColumns(
        {
            "player_team": entity_label(F.col("player"), F.col("team")),
            "form_icons": expand_icon_codes(F.col("form_icons")),
            "next_fixture_form_icons": expand_icon_codes(F.col("next_fixture_form_icons")),
        }
    )
    return shown.select(*SCOPE, "player_id", "gameweek", *metrics, *OWN_FORM_COLUMNS, *OPPONENT_FORM_COLUMNS, "player_team")


def leaderboard(
    wide: DataFrame,
    selections: Mapping[str, Sequence | None] | None = None,
    ranges: Mapping[str, tuple[float, float] | None] | None = None,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Latest-gameweek players filtered by facets and metric ranges, ordered by
    position id then points per cost per gameweek (player id breaks ties).

    Unset facets keep non-null values; unset ranges keep non-null values, so a
    player with a NULL metric (first snapshot, team not yet played) is not listed.
    """
    selections = {f: (selections or {}).get(f) for f in FACETS}
    ranges = {m: (ranges or {}).get(m) for m in RANGE_METRICS}
    latest = latest_period_rows(wide, periods=periods).withColumn(
        "player_team", entity_label(F.col("player"), F.col("team"))
    )
    kept = latest.where(
        facet_filter(selections) & range_filter(ranges, RANGE_TOLERANCE, EXACT_LOW_BOUND)
    )
    shown = kept.withColumns(
        {
            "form_icons": expand_icon_codes(F.col("form_icons")),
            "next_fixture_form_icons": expand_icon_codes(F.col("next_fixture_form_icons")),
        }
    )
    ordered = shown.orderBy(
        *[F.col(c).asc_nulls_last() for c in SCOPE],
        F.col("position_id").asc_nulls_last(),
        F.col("points_cost_gw").desc_nulls_last(),
        F.col("player_id").asc_nulls_last(),
    )
    return ordered.select(*SCOPE, *LEADERBOARD_COLUMNS)


def latest_value_rows(staged_gameweeks: DataFrame, teams: DataFrame, positions: DataFrame,
                      periods: DataFrame | None = None) -> DataFrame:
    """Metric rows of each scope's greatest gameweek for views that need no
    history (no deltas or rolling means): the gameweek filter runs before any
    window, so only one gameweek of players is typed, rated and decoded."""
    latest = latest_period_rows(staged_gameweeks, periods=periods)
    return decode_dimensions(with_value_rates(filled_metric_base(latest)), teams, positions)


def player_value_leaderboard(latest: DataFrame) -> DataFrame:
    """Latest rows ranked within the scope by points per cost per gameweek; rank is
    1 + the number of rows with a strictly greater value (NaN is greatest)."""
    ranked = rank_by_greater(latest, list(SCOPE), "points_cost_gw", "value_rank")
    return ranked.select(
        *SCOPE, "player_id", "player", "team", "position", "cost", "points_cost_gw", "value_rank"
    )


def top_value_by_position(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k best players per position by points per cost per gameweek (NULL and
    NaN excluded), ties broken by player id."""
    rows = latest.where(F.col("points_cost_gw").isNotNull() & ~F.isnan("points_cost_gw"))
    top = top_k_per_group(
        rows,
        [*SCOPE, "position_id"],
        [F.col("points_cost_gw").desc(), F.col("player_id").asc()],
        ["player_id"],
        k,
        "pos_rank",
    )
    return top.select(
        *SCOPE, "position_id", "position", F.col("pos_rank").cast("int"), "player_id", "player", "points_cost_gw"
    )


def price_movers(metrics: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Latest-gameweek players whose price changed since their previous row."""
    latest = latest_period_rows(metrics, periods=periods).where(F.col("cost_change").isNotNull() & (F.col("cost_change") != 0))
    return latest.select(
        *SCOPE, "player_id", "player", "cost", "cost_change",
        F.when(F.col("cost_change") > 0, F.lit("rise")).otherwise(F.lit("fall")).alias("direction"),
    )


def availability_watch(staged_with_news: DataFrame, teams: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Latest-gameweek players whose chance of playing next round is known and
    below 100, with status and news text carried from their snapshot row."""
    latest = latest_period_rows(staged_with_news, periods=periods).where(
        F.col("availability_next").isNotNull() & (F.col("availability_next") < 100)
    )
    t = teams.select(*SCOPE, "team_id", F.col("team_abbreviation").alias("team"))
    return latest.join(t, [*SCOPE, "team_id"], "left").select(
        *SCOPE,
        "player_id",
        strip_apostrophes(F.col("player")).alias("player"),
        "team",
        "availability_next",
        "status",
        "news",
    )


def conversion_series(latest: DataFrame) -> DataFrame:
    """Each latest-gameweek player's expected goals and conversion ratio, flagged
    above or below one, with the scope's largest expected-goals value."""
    top = latest.groupBy(*SCOPE).agg(F.max("xgoals_total").alias("max_xgoals"))
    return latest.join(top, list(SCOPE), "left").select(
        *SCOPE, "player_id", "player", "position", "goals_total", "xgoals_total", "goals_total_xratio",
        (F.col("goals_total_xratio") > 1).alias("above"), "max_xgoals",
    )


def leaderboard_facet_options(latest: DataFrame) -> DataFrame:
    """Choice lists of the position, team and player filters in one pass: each
    row contributes one option per facet and a single distinct removes repeats."""
    options = F.array(
        F.struct(F.lit("position").alias("facet"), F.col("position").alias("label"),
                 F.col("position_id").cast("bigint").alias("sort_key")),
        F.struct(F.lit("team").alias("facet"), F.col("team").alias("label"),
                 F.col("team_id").cast("bigint").alias("sort_key")),
        F.struct(F.lit("player_team").alias("facet"), entity_label(F.col("player"), F.col("team")).alias("label"),
                 F.col("player_id").cast("bigint").alias("sort_key")),
    )
    return latest.select(*SCOPE, F.inline(options)).where(F.col("label").isNotNull()).distinct()


def leaderboard_slider_bounds(latest_metrics: DataFrame, team_form: DataFrame) -> DataFrame:
    """Default bounds of the twelve range filters over the latest gameweek; team
    form metrics come from the team's form rows of the same gameweek."""
    form = team_form.select(*SCOPE, "team", "gameweek", "form_points", "form_scored", "form_conceded")
    rows = latest_metrics.join(form, [*SCOPE, "team", "gameweek"], "left")
    return column_ranges(rows, RANGE_METRICS)


def approx_metric_percentiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of finite points per cost per
    gameweek by position: a mergeable quantile sketch per group, partially
    aggregated before the shuffle."""
    v = F.col("points_cost_gw")
    finite = latest.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return finite.groupBy(*SCOPE, "position_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *SCOPE, "position_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def player_season_summary(staged_gameweeks: DataFrame) -> DataFrame:
    """Per player and season: first and last gameweek, gameweeks covered, and
    running totals at the last one. No window: a grouped `max_by`."""
    base = filled_metric_base(staged_gameweeks)
    last = F.max_by(F.struct("points_total", "minutes_total", "goals_total"), F.col("gameweek"))
    return base.groupBy(*SCOPE, "player_id").agg(
        F.min("gameweek").alias("first_gameweek"),
        F.max("gameweek").alias("last_gameweek"),
        F.count_distinct("gameweek").cast("int").alias("gameweeks"),
        last.alias("last"),
    ).select(
        *SCOPE, "player_id", "first_gameweek", "last_gameweek", "gameweeks",
        F.col("last.points_total").alias("points_total"),
        F.col("last.minutes_total").alias("minutes_total"),
        F.col("last.goals_total").alias("goals_total"),
    )


def next_gameweek_number(staged_gameweeks: DataFrame) -> DataFrame:
    """The gameweek a leaderboard page is titled with: greatest staged gameweek + 1."""
    return next_period(staged_gameweeks, "gameweek", SCOPE, "next_gameweek").select(
        *SCOPE, F.col("next_gameweek").cast("int")
    )
