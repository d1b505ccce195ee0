"""Fixture difficulty outlook on a small hand-built season whose biases are
worked out by hand below, plus a run over the generated tables."""

import pytest
from pyspark.sql import functions as F

from snapform.jobs import models
from snapform.plans.outlook import fixture_difficulty_outlook

S = ("X", 2024)


def matches(spark):
    # gw1 AAA 2-0 BBB, gw2 BBB 1-1 CCC, gw3 CCC v AAA and gw4 AAA v BBB unplayed
    rows = [
        (1, "AAA", "BBB", 2, 0), (2, "BBB", "CCC", 1, 1), (3, "CCC", "AAA", None, None), (4, "AAA", "BBB", None, None),
    ]
    ended = (3, "AAA", "CCC", None, None)  # without a score: neither played nor to come
    return spark.createDataFrame(
        [(*S, "9.5", *r, "TIMED" if r[3] is None else "FINISHED") for r in rows] + [(*S, "9.5", *ended, "FINISHED")],
        "competition string, season_year int, load_id string, matchday int, home_team_tla string, "
        "away_team_tla string, home_score_full_time int, away_score_full_time int, status string",
    )


def teams(spark):
    # (id, code, attack home, attack away, defence home, defence away); an older
    # load with other ratings must be ignored
    rows = [(1, "AAA", 1100, 1000, 1200, 1100), (2, "BBB", 1000, 1000, 1000, 1000), (3, "CCC", 1200, 1200, 900, 900)]
    newest = [(*S, "10.0", *r) for r in rows]
    older = [(*S, "9.0", r[0], r[1], 1, 1, 1, 1) for r in rows]
    return spark.createDataFrame(
        newest + older,
        "competition string, season_year int, load_id string, id int, short_name string, strength_attack_home int, "
        "strength_attack_away int, strength_defence_home int, strength_defence_away int",
    )


def players(spark):
    rows = [
        ("10.0", 1, "Ann", 1, 1, "a"), ("10.0", 1, "Ann", 1, 1, "a"),  # a repeated row
        ("10.0", 2, "Bo", 2, 2, "u"),  # gone from the game
        ("10.0", 3, "Cy", 3, 3, "d"),
        ("10.0", 5, "Di", 9, 4, "a"),  # team missing from the dimension
        ("9.0", 4, "Ed", 2, 2, "a"),  # only in an older load
    ]
    return spark.createDataFrame(
        [(*S, *r) for r in rows],
        "competition string, season_year int, load_id string, id int, web_name string, team int, "
        "element_type int, status string",
    )


def test_biases_match_hand_computation(spark):
    got = fixture_difficulty_outlook(players(spark), teams(spark), matches(spark))
    rows = {r["player_id"]: r for r in got.collect()}
    assert set(rows) == {1, 3, 5}
    mean_def = ((1200 + 1000 + 900) / 3 + (1100 + 1000 + 900) / 3) / 2
    mean_att = ((1100 + 1000 + 1200) / 3 + (1000 + 1000 + 1200) / 3) / 2
    mean_goals = 1.0
    # AAA: away at CCC (CCC home ratings, CCC form 1 scored 1 conceded), then home
    # to BBB (BBB away ratings, form 0.5 scored 1.5 conceded)
    a_att = (mean_def / 900 * (1 + 1) / (mean_goals + 1) + mean_def / 1000 * (1.5 + 1) / (mean_goals + 1)) / 2
    a_def = (mean_att / 1200 * (mean_goals + 1) / (1 + 1) + mean_att / 1000 * (mean_goals + 1) / (0.5 + 1)) / 2
    assert rows[1]["team"] == "AAA" and rows[1]["next_opponents"] == "CCC-BBB" and rows[1]["matches_ahead"] == 2
    assert rows[1]["attack_bias"] == pytest.approx(a_att)
    assert rows[1]["defence_bias"] == pytest.approx(a_def)
    # CCC: home to AAA (AAA away ratings, form 2 scored 0 conceded)
    assert rows[3]["next_opponents"] == "AAA"
    assert rows[3]["attack_bias"] == pytest.approx(mean_def / 1100 * (0 + 1) / (mean_goals + 1))
    assert rows[3]["defence_bias"] == pytest.approx(mean_att / 1000 * (mean_goals + 1) / (2 + 1))
    assert rows[5]["team"] is None and rows[5]["matches_ahead"] == 0 and rows[5]["attack_bias"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_row_per_current_player(spark, scale, sf001, odd):
    raw_dir = sf001 if scale == "sf0.01" else odd
    got = models.fixture_difficulty_outlook(spark, raw_dir)
    key = ["competition", "season_year", "player_id"]
    assert got.count() == got.select(key).distinct().count() > 0
    bad = got.where(F.col("attack_bias").isNotNull() & (F.isnan("attack_bias") | (F.col("attack_bias") <= 0)))
    assert bad.count() == 0
    assert got.where((F.col("matches_ahead") > 3) | (F.col("matches_ahead") < 0)).count() == 0
