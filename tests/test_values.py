"""Values of the football queries against models worked out row by row."""

import math
from collections import Counter, defaultdict

import pytest

from snapform.jobs import audits, models, players
from tests.compare import _canon, assert_same_rows, rows_of_spark
from tests.football import Season, repeated


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def season(request, sf0001, odd):
    return Season(sf0001 if request.param == "sf0.001" else odd)


def same(df, rows):
    """Rows are dicts with `scope`, or tuples of all columns."""
    columns = df.columns
    want = [r if isinstance(r, tuple) else (*r["scope"], *(r[c] for c in columns[2:])) for r in rows]
    assert want
    assert_same_rows(rows_of_spark(df, columns), want)


def test_player_tables(spark, season):
    same(players.player_value_rates(spark, season.folder), season.metrics)
    same(models.player_gameweek_metrics(spark, season.folder), season.metrics)
    same(models.player_gameweek_wide(spark, season.folder), season.wide)


def test_match_tables(spark, season):
    same(models.reconcile_fixture_codes(spark, season.folder), [(*scope, *rest) for scope, *rest in season.matches])
    same(models.team_fixture_form(spark, season.folder), season.form)
    home, away = season.form_by("team", home=True), season.form_by("fixture", home=False)
    table = [
        (*scope, week, *rest, a, b)
        for scope, week, *rest in season.matches
        for a in [r["form_icons"] for r in home.get((scope, week, rest[2]), [])] or [None]
        for b in [r["form_icons"] for r in away.get((scope, week, rest[2]), [])] or [None]
    ]
    same(models.fixture_form_table(spark, season.folder), table)
    same(models.fixtures_of_gameweek(spark, season.folder, 12), [r for r in table if r[2] == 12])
    ahead, names = season.form_by("next_fixture"), ("results", "icons", "points", "scored", "conceded")
    same(models.opponent_form_lookup(spark, season.folder), [
        (*r["scope"], r["team"], r["gameweek"], r["fixture"], *(o.get(f"form_{c}") for c in names))
        for r in season.form for o in ahead.get((r["scope"], r["gameweek"], r["team"]), [{}])
    ])


def test_team_codes_and_double_gameweeks(spark, season):
    seen, known = {(m[0], c) for m in season.matches for c in m[4:] if c}, {(s, c) for (s, _), c in season.teams.items() if c}
    sides = [(*s, c, "matches") for s, c in seen - known] + [(*s, c, "fantasy") for s, c in known - seen]
    assert_same_rows(rows_of_spark(found := models.team_code_mismatches(spark, season.folder), found.columns), sides)
    rows = [r for r in season.form if r["gameweek"] is not None]
    matches, weeks = Counter((r["scope"], r["team"], r["gameweek"]) for r in rows), defaultdict(set)
    for r in rows:
        weeks[r["scope"]].add(r["gameweek"])
    teams = {(r["scope"], r["team"]) for r in rows if r["team"] is not None}
    pairs = [(*s, t, g, matches[s, t, g]) for s, t in teams for g in weeks[s] if matches[s, t, g] != 1]
    same(models.double_gameweek_teams(spark, season.folder), pairs)
    found = audits.duplicate_player_gameweeks(spark, season.folder)
    assert_same_rows(rows_of_spark(found, found.columns), [(*s, p, g, n) for (s, p, g), n in repeated(season.wide).items()])


def greater(a, b):
    return (math.isnan(a) and not math.isnan(b)) or a > b


def test_latest_gameweek_views(spark, season):
    latest, by_scope = season.latest, defaultdict(list)
    for m in latest:
        by_scope[m["scope"]].append(m)
    same(players.player_value_leaderboard(spark, season.folder), [
        m | {"value_rank": 1 + sum(greater(x["points_cost_gw"], m["points_cost_gw"]) for x in by_scope[m["scope"]])} for m in latest
    ])
    best = defaultdict(list)
    for m in sorted(latest, key=lambda m: (-m["points_cost_gw"], m["player_id"])):
        if not math.isnan(m["points_cost_gw"]):
            best[m["scope"], m["position_id"]].append(m)
    same(players.top_value_by_position(spark, season.folder, 3), [m | {"pos_rank": i} for own in best.values() for i, m in enumerate(own[:3], 1)])
    same(players.conversion_series(spark, season.folder), [
        m | {"above": bool(m["goals_total_xratio"] > 1), "max_xgoals": max(x["xgoals_total"] for x in by_scope[m["scope"]])} for m in latest
    ])
    moved = [m | {"direction": "rise" if m["cost_change"] > 0 else "fall"} for m in latest if m["cost_change"]]
    found = players.price_movers(spark, season.folder)
    assert_same_rows(rows_of_spark(found, found.columns), [(*m["scope"], *(m[c] for c in found.columns[2:])) for m in moved])
    options = {
        (*m["scope"], facet, label, key) for m in latest for facet, label, key in (
            ("position", m["position"], m["position_id"]), ("team", m["team"], m["team_id"]),
            ("player_team", m["team"] and f"{m['player']} [{m['team']}]", m["player_id"]),
        ) if label is not None
    }
    same(players.leaderboard_facet_options(spark, season.folder), list(options))


def test_slider_bounds_and_season_summary(spark, season):
    own, lines = season.form_by("team"), []
    for scope in {m["scope"] for m in season.latest}:
        rows = [m | f for m in season.latest if m["scope"] == scope for f in (
            [{c: r[c] for c in ("form_points", "form_scored", "form_conceded")} for r in own.get((scope, m["gameweek"], m["team"]), [])] or [{}])]
        for metric in ("minutes_gw", "minutes_last_3", "points_gw", "availability_next", "cost", "points_cost_gw", "form", "xgoals_gw",
                       "xpoints_next", "form_points", "form_scored", "form_conceded"):
            values = sorted((float(r[metric]) for r in rows if r.get(metric) is not None), key=lambda x: (math.isnan(x), x))
            lines.append((*scope, metric, values[0] if values else None, values[-1] if values else None))
    same(players.leaderboard_slider_bounds(spark, season.folder), lines)
    seasons = defaultdict(list)
    for m in season.metrics:
        seasons[m["scope"], m["player_id"]].append(m)
    same(players.player_season_summary(spark, season.folder), [
        own[-1] | {"first_gameweek": own[0]["gameweek"], "last_gameweek": own[-1]["gameweek"], "gameweeks": len(own)} for own in seasons.values()
    ])


@pytest.mark.parametrize("selections,ranges", [
    ({}, {}),
    ({"position": ["MID", "FWD"]}, {"cost": (4.5, 7.0), "points_gw": (1.0, 9.0)}),
    ({"team": ["ARS", "LIV", "MCI", "CHE", "EVE", "FUL"]}, {"xgoals_gw": (0.0, 0.3)}),
])
def test_leaderboard_filters_and_order(spark, season, selections, ranges):
    metrics = ("minutes_gw", "minutes_last_3", "points_gw", "availability_next", "cost", "points_cost_gw", "form", "xgoals_gw", "xpoints_next",
               "form_points", "form_scored", "form_conceded")
    last = {m["scope"]: m["gameweek"] for m in season.latest}

    def shown(r):
        if r["gameweek"] != last[r["scope"]] or r["position"] is None or r["team"] is None:
            return False
        if any(r[facet] not in chosen for facet, chosen in selections.items()) or any(r[m] is None for m in metrics):
            return False
        return all(lo - (0 if m == "xgoals_gw" else 0.01) <= r[m] <= hi + 0.01 for m, (lo, hi) in ranges.items())

    rows = sorted(filter(shown, season.wide), key=lambda r: (r["scope"], r["position_id"], -r["points_cost_gw"], r["player_id"]))
    columns = ["player", "team", "position", "cost", "points_cost_gw", "minutes_last_3", "next_fixtures"]
    found = players.player_leaderboard(spark, season.folder, selections, ranges).select("competition", "season_year", *columns).collect()
    want = [(*r["scope"], *(r[c] for c in columns)) for r in rows]
    assert [tuple(_canon(v, 6) for v in r) for r in found] == [tuple(_canon(v, 6) for v in r) for r in want]
