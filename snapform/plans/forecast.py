"""Forecasts goals and clean sheets from team strengths fitted to a season's results.

A side's expected goals are exp(base + attack of the side + defence of the other), with one
base for home sides and one for away sides. The strengths make the results most likely, less a
penalty on their squares that keeps teams with few matches near the average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapform import SCOPE

PENALTY = 5.0
MOST_STEPS = 100
STRENGTHS = "competition string, season_year int, home_base double, away_base double, attack map<bigint,double>, defence map<bigint,double>"


def fit_strengths(attack: np.ndarray, defence: np.ndarray, base: np.ndarray, goals: np.ndarray, times: np.ndarray, teams: int) -> np.ndarray:
    """The bases (home, away), attacks and defences that maximise the penalised likelihood.

    Each row adds up the matches of one side against another: numbers of both teams, which
    base counts, all goals and how many matches. The function is concave, so Newton's steps,
    halved while they overshoot, reach its one maximum. A base without any goal is minus
    infinity and its rows say nothing."""
    scored = np.bincount(base, goals, 2) > 0
    use = scored[base]
    attack, defence, base, goals, times = (x[use] for x in (attack, defence, base, goals, times))
    design = np.zeros((len(goals), 2 + 2 * teams))
    for columns in (base, 2 + attack, 2 + teams + defence):
        design[np.arange(len(goals)), columns] += 1
    penalty = np.r_[0.0, 0.0, np.full(2 * teams, PENALTY)]
    theta = np.zeros(2 + 2 * teams)
    theta[:2] = np.log(np.maximum(np.bincount(base, goals, 2), 1) / np.maximum(np.bincount(base, times, 2), 1))

    def value(at: np.ndarray) -> float:
        rate = design @ at
        return float(goals @ rate - times @ np.exp(rate) - penalty @ (at * at))

    for _ in range(MOST_STEPS):
        expected = times * np.exp(design @ theta)
        slope = design.T @ (goals - expected) - 2 * penalty * theta
        bend = (design.T * expected) @ design + np.diag(2 * penalty + 1e-12)
        step, now = np.linalg.solve(bend, slope), value(theta)
        while value(theta + step) < now and np.abs(step).max() > 1e-12:
            step = step / 2
        theta = theta + step
        if np.abs(step).max() < 1e-12:
            break
    theta[:2][~scored] = -np.inf
    return theta


def strengths_of_scope(pairs: pd.DataFrame) -> pd.DataFrame:
    """Fits one competition-season from the sums of each pair of teams."""
    teams, number = np.unique(np.r_[pairs["home_team_id"], pairs["away_team_id"]], return_inverse=True)
    home, away = number[: len(pairs)], number[len(pairs) :]
    theta = fit_strengths(
        np.r_[home, away], np.r_[away, home], np.repeat([0, 1], len(pairs)),
        np.r_[pairs["home_goals"], pairs["away_goals"]].astype(float), np.tile(pairs["times"].to_numpy(float), 2), len(teams),
    )
    attack, defence = (dict(zip(teams.tolist(), x.tolist(), strict=True)) for x in np.split(theta[2:], 2))
    row = (pairs["competition"].iloc[0], pairs["season_year"].iloc[0], theta[0], theta[1], attack, defence)
    return pd.DataFrame([row], columns=["competition", "season_year", "home_base", "away_base", "attack", "defence"])


def match_goals_forecast(fixture_feed: DataFrame) -> DataFrame:
    """Expected goals and chances of a clean sheet of both sides of every match; NULL in scopes
    without results. A fit takes the sums of each pair of teams, so its size is bounded by the
    teams of a league, whatever the number of matches."""
    home, away = F.col("home_score_full_time"), F.col("away_score_full_time")
    played = fixture_feed.where((F.col("status") == "FINISHED") & home.isNotNull() & away.isNotNull())
    pairs = played.groupBy(*SCOPE, "home_team_id", "away_team_id").agg(
        F.sum(home).alias("home_goals"), F.sum(away).alias("away_goals"), F.count(F.lit(1)).alias("times")
    )
    strengths = pairs.groupBy(*SCOPE).applyInPandas(strengths_of_scope, STRENGTHS)

    def of(kind: str, side: str):
        return F.coalesce(F.try_element_at(kind, F.col(f"{side}_team_id")), F.lit(0.0))  # a team without results is average

    found = fixture_feed.select(*SCOPE, "fixture_id", "home_team_id", "away_team_id").join(strengths, list(SCOPE), "left")
    found = found.select(
        *SCOPE, "fixture_id", F.exp(F.col("home_base") + of("attack", "home") + of("defence", "away")).alias("home_xgoals"),
        F.exp(F.col("away_base") + of("attack", "away") + of("defence", "home")).alias("away_xgoals"),
    )
    return found.select("*", F.exp(-F.col("away_xgoals")).alias("home_clean_sheet"), F.exp(-F.col("home_xgoals")).alias("away_clean_sheet"))
