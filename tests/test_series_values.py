"""Team form and player series against values worked out row by row in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from snapform.jobs import models, players
from tests.compare import assert_same_rows, rows_of_spark

SCOPE = ("competition", "season_year")
HEARTS = {"W": ":green_heart:", "D": ":yellow_heart:", "L": ":heart:"}


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def expected_form(matches):
    sides = defaultdict(list)
    for m in matches:
        for team, other, home, own, theirs in (
            (m.home_team_abbreviation, m.away_team_abbreviation, True, m.home_goals, m.away_goals),
            (m.away_team_abbreviation, m.home_team_abbreviation, False, m.away_goals, m.home_goals),
        ):
            sides[m.competition, m.season_year, team].append((m.gameweek, other, home, own, theirs))
    for (*scope, team), rows in sides.items():
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
        outcome = [None if None in r[3:] else "WDL"[(r[3] <= r[4]) + (r[3] < r[4])] for r in rows]
        following = [r[1] for r in rows[1:]] + [None]
        for i, (week, other, home, own, theirs) in enumerate(rows):
            frame = range(max(0, i - 4), i + 1)
            form = [None] * 5
            if own is not None:
                letters = "".join(outcome[j] or "" for j in frame) or None
                points = mean([{"W": 3, "D": 1, "L": 0}.get(outcome[j]) for j in frame])
                icons = letters and "".join(HEARTS[x] for x in letters)
                form = [letters, points, mean([rows[j][3] for j in frame]), mean([rows[j][4] for j in frame]), icons]
            ahead = "-".join(x for x in following[i : i + 3] if x) or None
            yield (*scope, week, team, other, home, own, theirs, outcome[i], {"W": 3, "D": 1, "L": 0}.get(outcome[i]),
                   following[i], *form[:4], ahead, form[4])


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_team_form(spark, scale, request):
    folder = request.getfixturevalue(scale)
    matches = models.reconcile_fixture_codes(spark, folder).collect()
    columns = [*SCOPE, "gameweek", "team", "fixture", "home", "scored", "conceded", "result", "points", "next_fixture",
               "form_results", "form_points", "form_scored", "form_conceded", "next_fixtures", "form_icons"]
    assert_same_rows(rows_of_spark(models.team_fixture_form(spark, folder), columns), list(expected_form(matches)))


def player_rows(spark, folder):
    """Staged rows of each player in gameweek order, once per gameweek their load serves."""
    weeks = defaultdict(list)
    for r in models.build_gameweek_calendar(spark, folder).collect():
        weeks[r.competition, r.season_year, r.load_id].append(r.gameweek)
    own = defaultdict(list)
    for r in models.stage_player_snapshots(spark, folder).collect():
        for week in weeks[r.competition, r.season_year, r.load_id]:
            own[r.competition, r.season_year, r.player_id].append((week, r))
    return {key: sorted(rows, key=lambda x: x[0]) for key, rows in own.items()}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_player_deltas_and_means(spark, scale, request):
    folder = request.getfixturevalue(scale)
    deltas, means = [], []
    for key, rows in player_rows(spark, folder).items():
        totals = [(r.minutes_total or 0, r.goals_total or 0, np.float32(r.xgoals_total or 0), np.float32(r.form or 0), (r.cost or 0) / 10)
                  for _, r in rows]
        changes = [(None,) * 5] + [tuple(a - b for a, b in zip(t, p, strict=True)) for p, t in zip(totals, totals[1:], strict=False)]
        for i, (week, _) in enumerate(rows):
            deltas.append((*key, week, *(float(c) if isinstance(c, np.floating) else c for c in changes[i])))
            frame = range(max(0, i - 2), i + 1)
            minutes = mean([changes[j][0] for j in frame])
            means.append((*key, week, mean([rows[j][1].points or 0 for j in frame]), None if minutes is None else round(minutes)))
    columns = [*SCOPE, "player_id", "gameweek", "minutes", "goals", "xgoals", "form_change", "cost_change"]
    tidy = lambda rows: [tuple(round(v, 4) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]
    assert_same_rows(tidy(rows_of_spark(players.player_weekly_deltas(spark, folder), columns)), tidy(deltas))
    columns = [*SCOPE, "player_id", "gameweek", "points_last_3", "minutes_last_3"]
    assert_same_rows(rows_of_spark(players.player_rolling_means(spark, folder), columns), means)
