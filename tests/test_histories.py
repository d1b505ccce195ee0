"""Histories of teams and players against values worked out load by load in plain Python."""

from collections import defaultdict
from decimal import Decimal

import pytest

from snapform.jobs import models, players
from snapform.sources.tables import RawTables
from tests.compare import assert_same_rows, rows_of_spark

RATINGS = ("strength_attack_home", "strength_defence_home", "strength_attack_away", "strength_defence_away")


def runs(snapshots):
    loads, states = defaultdict(set), defaultdict(dict)
    for r in snapshots:
        scope = r.competition, r.season_year
        loads[scope].add(r.load_id)
        states[*scope, r.id][r.load_id] = (r.team, r.element_type, r.status, r.now_cost, r.chance_of_playing_next_round)
    for (*scope, player), held in states.items():
        ordered = sorted(loads[tuple(scope)], key=Decimal)
        run = []
        for load in [*ordered, None]:
            if run and held.get(load) != held[run[0]]:
                yield (*scope, player, run[0], run[-1], len(run), *held[run[0]], run[-1] == ordered[-1])
                run = []
            if load in held:
                run.append(load)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_player_states(spark, scale, request):
    folder = request.getfixturevalue(scale)
    snapshots = RawTables(spark, folder).player_snapshots.select(
        "competition", "season_year", "load_id", "id", "team", "element_type", "status", "now_cost",
        "chance_of_playing_next_round").collect()
    found = players.player_state_history(spark, folder)
    assert_same_rows(rows_of_spark(found, found.columns), list(runs(snapshots)))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_team_strength_drift(spark, scale, request):
    folder = request.getfixturevalue(scale)
    teams = defaultdict(list)
    for r in RawTables(spark, folder).team_snapshots.collect():
        teams[r.competition, r.season_year, r.id].append(r)
    expected = []
    for (*scope, team), rows in teams.items():
        rows.sort(key=lambda r: Decimal(r.load_id))
        for before, r in zip([None, *rows], rows):
            moved = [r[c] - before[c] if before else None for c in RATINGS]
            expected.append((*scope, r.load_id, team, r.short_name, before and before.load_id, *moved, any(moved)))
    found = models.team_strength_drift(spark, folder)
    assert_same_rows(rows_of_spark(found, found.columns), expected)


def test_outlook_history_matches_schedule_and_points(spark, odd):
    schedule = defaultdict(list)
    for r in models.team_fixture_form(spark, odd).collect():
        if r.gameweek is not None:
            schedule[r.competition, r.season_year, r.team].append((r.gameweek, r.fixture, r.home))
    metrics = models.player_gameweek_metrics(spark, odd).collect()
    points = {(r.competition, r.season_year, r.player_id, r.gameweek): r.points for r in metrics}
    expected = []
    for r in metrics:
        ahead = sorted(m for m in schedule[r.competition, r.season_year, r.team] if m[0] > r.gameweek)[:3]
        after = [points[k] for week in {m[0] for m in ahead}
                 if (k := (r.competition, r.season_year, r.player_id, week)) in points]
        expected.append((r.competition, r.season_year, r.player_id, r.gameweek, r.team,
                         "-".join(m[1] for m in ahead) or None, len(after), sum(after) if after else None))
    found = players.player_fixture_outlook_history(spark, odd)
    columns = [c for c in found.columns if not c.endswith("_bias")]
    assert_same_rows(rows_of_spark(found, columns), expected)
    assert found.where("attack_bias is not null and next_fixtures is null").isEmpty()
    assert not found.where("attack_bias > 0 and defence_bias > 0").isEmpty()


def test_later_results_and_ratings_leave_the_outlook_alone(spark, odd):
    from pyspark.sql import functions as F

    from snapform.plans.models import Models
    from snapform.plans.outlook import team_outlook_history

    m = Models(spark, odd)
    week = 5
    until = m.calendar.where(F.col("gameweek") <= week).checkpoint()
    last = until.groupBy("competition", "season_year").agg(F.max(F.col("load_id").cast("decimal(38,12)")).alias("last"))
    matches = m.reconciled_fixtures
    later = F.col("gameweek") > week
    changed = matches.withColumns({"home_goals": F.when(later, F.lit(9)).otherwise(F.col("home_goals")),
                                   "away_goals": F.when(later, F.lit(0)).otherwise(F.col("away_goals"))})
    rerated = m.raw.team_snapshots.join(last, ["competition", "season_year"], "left").withColumn(
        "strength_attack_home",
        F.when(F.col("load_id").cast("decimal(38,12)") > F.col("last"), F.lit(1)).otherwise(F.col("strength_attack_home")))
    one = team_outlook_history(matches, m.raw.team_snapshots, until)
    other = team_outlook_history(changed, rerated, until)
    assert_same_rows(rows_of_spark(one, one.columns[:5] + one.columns[6:]), rows_of_spark(other, one.columns[:5] + one.columns[6:]))


def test_player_page_reads_the_stored_table(spark, sf0001, tmp_path):
    root = str(tmp_path)
    page = players.player_page_data(spark, sf0001, root)
    wide = models.player_gameweek_wide(spark, sf0001)
    keys = ["competition", "season_year", "player_id", "gameweek", "points_total", "next_fixtures"]
    assert_same_rows(rows_of_spark(page, keys), rows_of_spark(wide, keys))
    assert page.where("form_icons like '%:%' or player_team <> concat(player, ' [', team, ']')").isEmpty()
    again = players.player_page_data(spark, "/no/raw/tables", root)
    assert again.count() == page.count()
    assert all("obt_player_gameweek_stats" in f for f in again.inputFiles())
    top = players.player_leaderboard(spark, "/no/raw/tables", warehouse=root)
    assert top.collect() == players.player_leaderboard(spark, sf0001).collect()
