"""The football models worked out row by row in plain Python, for comparison on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from functools import cached_property

import duckdb
import numpy as np

from snapform.sources.tables import table_path

np.seterr(divide="ignore", invalid="ignore")
ICONS = {"W": ":green_heart:", "D": ":yellow_heart:", "L": ":heart:"}


def div(a, b):
    return float(np.float64(a) / np.float64(b))


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def single(x):
    return None if x is None else np.float32(x)


def load_key(load_id):
    return Decimal(load_id), load_id


class Season:
    """All scopes of one folder of raw tables; a scope is (competition, season_year)."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        found = duckdb.sql(f"select * from '{table_path(self.folder, name)}'")
        return [dict(zip(found.columns, r, strict=True)) for r in found.fetchall()]

    def newest(self, name, key, value):
        out, rows = {}, self.rows(name)
        last = defaultdict(lambda: (Decimal(-1), ""))
        for r in rows:
            scope = r["competition"], r["season_year"]
            last[scope] = max(last[scope], load_key(r["load_id"]))
        for r in rows:
            scope = r["competition"], r["season_year"]
            if last[scope][1] == r["load_id"]:
                out[scope, r[key]] = r[value]
        return out

    @cached_property
    def teams(self):
        return self.newest("team_snapshots", "id", "short_name")

    @cached_property
    def positions(self):
        return self.newest("position_snapshots", "id", "plural_name_short")

    @cached_property
    def metrics(self):
        """One dict per player and gameweek."""
        chosen = {}
        for r in self.rows("gameweek_snapshots"):
            if r["is_current"]:
                key = r["competition"], r["season_year"], r["id"]
                chosen[key] = max(chosen.get(key, (Decimal(-1), "")), load_key(r["load_id"]))
        weeks = defaultdict(list)
        for (competition, season, week), (_, load) in chosen.items():
            weeks[competition, season, load].append(week)
        staged = {}
        for r in self.rows("player_snapshots"):
            for week in weeks.get((r["competition"], r["season_year"], r["load_id"]), []):
                if r["status"] not in (None, "u"):
                    staged[r["competition"], r["season_year"], r["id"], week] = r
        out, before, frames = [], {}, defaultdict(list)
        for (competition, season, player, g), r in sorted(staged.items()):
            scope = competition, season
            m = {
                "scope": scope, "player_id": player, "gameweek": g, "player": r["web_name"].replace("'", ""),
                "team_id": r["team"], "team": self.teams.get((scope, r["team"])), "position_id": r["element_type"],
                "position": self.positions.get((scope, r["element_type"])), "cost": (r["now_cost"] or 0) / 10,
                "availability": 100 if r["chance_of_playing_this_round"] is None else r["chance_of_playing_this_round"],
                "availability_next": 100 if r["chance_of_playing_next_round"] is None else r["chance_of_playing_next_round"],
                "form": single(r["form"] or 0), "xpoints": single(r["ep_this"] or 0), "xpoints_next": single(r["ep_next"] or 0),
                "points": r["event_points"] or 0, "points_total": r["total_points"] or 0, "minutes_total": r["minutes"] or 0,
                "goals_total": r["goals_scored"] or 0, "xgoals_total": single(r["expected_goals"] or 0),
            }
            last = before.get((scope, player))
            for name, total in (("minutes", "minutes_total"), ("goals", "goals_total"), ("xgoals", "xgoals_total"), ("form_change", "form"), ("cost_change", "cost")):
                m[name] = m[total] - last[total] if last else None
            before[scope, player] = m
            frame = frames[scope, player] = [*frames[scope, player][-2:], m]
            minutes = mean(x["minutes"] for x in frame)
            total, ratio = div(m["points_total"], m["cost"]), div(m["goals_total"], m["xgoals_total"])
            weekly = div(m["goals"], m["xgoals"]) if last else 0.0
            m |= {
                "points_last_3": mean(x["points"] for x in frame), "minutes_last_3": None if minutes is None else round(minutes),
                "minutes_gw": round(m["minutes_total"] / g), "points_gw": m["points_total"] / g, "points_cost": total, "points_cost_gw": total / g,
                "points_cost_90": div(total, m["minutes_total"]) * 90,
                "points_90": div(m["points_total"], m["minutes_total"]) * 90 if m["minutes_total"] else 0.0, "goals_gw": m["goals_total"] / g,
                "xgoals_gw": single(float(m["xgoals_total"]) / g), "goals_total_xratio": single(0 if np.isnan(ratio) else ratio),
                "goals_xratio": single(0 if np.isnan(weekly) else weekly),
            }
            out.append(m)
        return out

    @cached_property
    def latest(self):
        top = {}
        for m in self.metrics:
            top[m["scope"]] = max(top.get(m["scope"], 0), m["gameweek"])
        return [m for m in self.metrics if m["gameweek"] == top[m["scope"]]]

    @cached_property
    def matches(self):
        recode = lambda code: "NFO" if code == "NOT" else code
        return [((r["competition"], r["season_year"]), r["matchday"], r["home_score_full_time"], r["away_score_full_time"],
                 recode(r["home_team_tla"]), recode(r["away_team_tla"])) for r in self.rows("fixture_feed")]

    @cached_property
    def form(self):
        """Two dicts per match."""
        by_team = defaultdict(list)
        for scope, week, home, away, one, other in self.matches:
            for team, fixture, at_home, scored, conceded in ((one, other, True, home, away), (other, one, False, away, home)):
                known = scored is not None and conceded is not None
                sign = (scored > conceded) - (scored < conceded) if known else None
                by_team[scope, team].append({
                    "scope": scope, "gameweek": week, "team": team, "fixture": fixture, "home": at_home, "scored": scored, "conceded": conceded,
                    "result": {1: "W", 0: "D", -1: "L", None: None}[sign], "points": {1: 3, 0: 1, -1: 0, None: None}[sign],
                })
        out = []
        for rows in by_team.values():
            rows.sort(key=lambda r: (r["gameweek"] is None, r["gameweek"] or 0, r["fixture"] is None, r["fixture"] or "", r["home"]))
            for i, r in enumerate(rows):
                r["next_fixture"] = rows[i + 1]["fixture"] if i + 1 < len(rows) else None
            for i, r in enumerate(rows):
                frame, ahead = rows[max(0, i - 4) : i + 1], [x["next_fixture"] for x in rows[i : i + 3] if x["next_fixture"] is not None]
                played = r["scored"] is not None
                results = "".join(x["result"] for x in frame if x["result"]) or None
                r |= {"next_fixtures": "-".join(ahead) or None, "form_results": results if played else None,
                      "form_icons": "".join(ICONS[c] for c in results) if played and results else None}
                r |= {f"form_{c}": mean(x[c] for x in frame) if played else None for c in ("points", "scored", "conceded")}
            out += rows
        return out

    def form_by(self, column, **wanted):
        """Form rows by scope, gameweek and another column; nulls match nothing."""
        out = defaultdict(list)
        for r in self.form:
            if r["gameweek"] is not None and r[column] is not None and all(r[k] == v for k, v in wanted.items()):
                out[r["scope"], r["gameweek"], r[column]].append(r)
        return out

    @cached_property
    def wide(self):
        own, ahead, nothing, out = self.form_by("team"), self.form_by("next_fixture"), [defaultdict(lambda: None)], []
        for m in self.metrics:
            key = m["scope"], m["gameweek"], m["team"]
            for a in own.get(key, nothing):
                for b in ahead.get(key, nothing):
                    taken = {c: a[c] for c in ("fixture", "next_fixture", "next_fixtures")}
                    for c in ("form_results", "form_icons", "form_points", "form_scored", "form_conceded"):
                        taken |= {c: a[c], f"next_fixture_{c}": b[c]}
                    out.append(m | taken)
        return out


def repeated(rows):
    return {key: n for key, n in Counter((r["scope"], r["player_id"], r["gameweek"]) for r in rows).items() if n > 1}
