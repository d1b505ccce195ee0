"""Match histories and forecasts against plain Python."""

import json
import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from snapform.jobs import models
from snapform.plans import forecast
from snapform.sources.tables import table_path
from tests.compare import assert_same_rows, rows_of_spark
from tests.football import load_key


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_match_change_history(spark, raw_dir):
    path, last = table_path(raw_dir, "payload_archive"), {}
    for delivery, *scope, load, fetched, body in duckdb.sql(
        f"select delivery_id, competition, season_year, load_id, fetched_at, body from '{path}' where endpoint = 'matches'").fetchall():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("matches"), list):
            last[(*scope, load)] = max(last.get((*scope, load), ((fetched, delivery), doc)), ((fetched, delivery), doc), key=lambda x: x[0])
    runs = defaultdict(list)
    for (competition, season, load), (_, doc) in sorted(last.items(), key=lambda x: load_key(x[0][2])):
        for m in doc["matches"]:
            full = (m.get("score") or {}).get("fullTime") or {}
            state = (m.get("matchday"), m.get("utcDate"), m.get("status"), full.get("home"), full.get("away"))
            own = runs[competition, season, m["id"]]
            if own and own[-1][2] == state:
                own[-1][1] = load
            else:
                own.append([load, load, state])
    want = []
    for key, own in runs.items():
        for before, (first, until, state) in zip([None, *own], own):
            old = before and before[2]
            want.append((*key, first, until, *state, bool(old) and old[:2] != state[:2],
                         bool(old) and old[2] == state[2] == "FINISHED" and old[3:] != state[3:]))
    assert any(r[-2] for r in want) and any(r[-1] for r in want)
    found = models.match_change_history(spark, raw_dir)
    assert_same_rows(rows_of_spark(found, found.columns), want)


def test_fitted_strengths_are_a_maximum():
    """No small change of any strength makes made-up results more likely."""
    dice = np.random.default_rng(1)
    sides = [(i, j, b, dice.poisson(1.5), 1) for b in (0, 1) for i in range(6) for j in range(6) if i != j]
    attack, defence, base, goals, times = (np.array(x) for x in zip(*sides))
    best = forecast.fit_strengths(attack, defence, base, goals.astype(float), times.astype(float), 6)

    def value(theta):
        rate = theta[base] + theta[2 + attack] + theta[8 + defence]
        return (goals * rate - np.exp(rate)).sum() - 5 * (theta[2:] ** 2).sum()

    for i in range(len(best)):
        for change in (1e-4, -1e-4):
            moved = best.copy()
            moved[i] += change
            assert value(moved) < value(best)


def test_forecast_of_every_match(spark, raw_dir):
    found = {r.fixture_id: r for r in models.match_goals_forecast(spark, raw_dir).collect()}
    path = table_path(raw_dir, "fixture_feed")
    rows = duckdb.sql(f"select fixture_id, competition, season_year, status, home_score_full_time, away_score_full_time from '{path}'").fetchall()
    assert len(found) == len(rows)
    totals = defaultdict(lambda: np.zeros(4))
    for fixture, competition, season, status, home, away in rows:
        r = found[fixture]
        if r.home_xgoals is not None:
            assert math.isclose(r.home_clean_sheet, math.exp(-r.away_xgoals)) and math.isclose(r.away_clean_sheet, math.exp(-r.home_xgoals))
        if status == "FINISHED" and home is not None and away is not None:
            totals[competition, season] += (home, away, r.home_xgoals, r.away_xgoals)
    for home, away, home_expected, away_expected in totals.values():  # the bases leave no bias
        assert math.isclose(home, home_expected, rel_tol=1e-8) and math.isclose(away, away_expected, rel_tol=1e-8)


def test_seasons_without_goals_or_results(spark):
    rows = [("L", 1, 1, 10, 11, "FINISHED", 0, 2), ("L", 1, 2, 11, 12, "TIMED", None, None), ("M", 1, 3, 10, 11, None, None, None)]
    feed = spark.createDataFrame(rows, "competition string, season_year int, fixture_id long, home_team_id long, away_team_id long, status string, "
                                       "home_score_full_time int, away_score_full_time int")
    found = {r.fixture_id: r for r in forecast.match_goals_forecast(feed).collect()}
    assert found[1].home_xgoals == 0 and found[1].away_clean_sheet == 1 and found[1].away_xgoals > 1
    assert found[2].home_xgoals == 0 and found[2].away_xgoals > 1 and found[3].home_xgoals is None and found[3].home_clean_sheet is None
