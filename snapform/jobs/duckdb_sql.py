"""DuckDB SQL that states what the jobs return, written independently of the
Spark plans and used by the tests to check them. Each query constant runs over
views named after the raw tables (player_snapshots, gameweek_snapshots, ...).

Shared pieces are common table expressions; each query constant is complete SQL.
"""

# Chosen load per gameweek: the numerically greatest load that flags it current.
CALENDAR_CTE = """
calendar AS (
  SELECT competition, season_year, id AS gameweek,
         arg_max(load_id, CAST(load_id AS DECIMAL(38,12))) AS load_id
  FROM gameweek_snapshots
  WHERE is_current
  GROUP BY competition, season_year, id
)"""

# Distinct player rows of chosen loads, without NULL or gone status.
STAGED_CTE = CALENDAR_CTE + """,
staged_src AS (
  SELECT DISTINCT p.*
  FROM player_snapshots p
  WHERE p.status IS NOT NULL AND p.status <> 'u'
    AND EXISTS (SELECT 1 FROM calendar c
                WHERE c.competition = p.competition AND c.season_year = p.season_year
                  AND c.load_id = p.load_id)
),
staged AS (
  SELECT competition, season_year, load_id,
         id AS player_id, web_name AS player, team AS team_id, element_type AS position_id,
         now_cost AS cost, chance_of_playing_this_round AS availability,
         chance_of_playing_next_round AS availability_next,
         CAST(form AS FLOAT) AS form, CAST(ep_this AS FLOAT) AS xpoints, CAST(ep_next AS FLOAT) AS xpoints_next,
         event_points AS points, total_points AS points_total, minutes AS minutes_total,
         goals_scored AS goals_total, CAST(expected_goals AS FLOAT) AS xgoals_total,
         assists AS assists_total, CAST(expected_assists AS FLOAT) AS xassists_total,
         goals_conceded AS conceded_total, clean_sheets AS clean_sheets_total,
         defensive_contribution AS defensive_contributions_total, bonus AS bonus_total,
         status, news
  FROM staged_src
),
staged_gw AS (
  SELECT s.*, c.gameweek
  FROM staged s JOIN calendar c USING (competition, season_year, load_id)
)"""

# Newest dimension rows per scope.
DIMENSIONS_CTE = """,
teams AS (
  SELECT competition, season_year, id AS team_id, short_name AS team_abbreviation,
         strength_attack_home AS team_strength_home_attack, strength_defence_home AS team_strength_home_defence,
         strength_attack_away AS team_strength_away_attack, strength_defence_away AS team_strength_away_defence
  FROM team_snapshots t
  WHERE CAST(load_id AS DECIMAL(38,12)) = (
    SELECT max(CAST(load_id AS DECIMAL(38,12))) FROM team_snapshots t2
    WHERE t2.competition = t.competition AND t2.season_year = t.season_year)
),
positions AS (
  SELECT competition, season_year, id AS position_id, plural_name_short AS position
  FROM position_snapshots p
  WHERE CAST(load_id AS DECIMAL(38,12)) = (
    SELECT max(CAST(load_id AS DECIMAL(38,12))) FROM position_snapshots p2
    WHERE p2.competition = p.competition AND p2.season_year = p.season_year)
)"""

GAMEWEEK_CALENDAR_SQL = "WITH " + CALENDAR_CTE + "\nSELECT competition, season_year, gameweek, load_id FROM calendar"

STAGED_PLAYER_ROWS_SQL = "WITH " + STAGED_CTE + """
SELECT competition, season_year, load_id, player_id, player, team_id, position_id, cost, availability,
       availability_next, form, xpoints, xpoints_next, points, points_total, minutes_total, goals_total,
       xgoals_total, assists_total, xassists_total, conceded_total, clean_sheets_total,
       defensive_contributions_total, bonus_total
FROM staged"""

NEWEST_TEAMS_SQL = "WITH " + DIMENSIONS_CTE.lstrip(",\n") + "\nSELECT * FROM teams"

NEWEST_POSITIONS_SQL = "WITH " + DIMENSIONS_CTE.lstrip(",\n") + "\nSELECT * FROM positions"

TYPED_FIXTURES_SQL = """
SELECT competition, season_year, matchday AS gameweek, home_score_full_time AS home_goals,
       away_score_full_time AS away_goals, home_team_tla AS home_team_abbreviation,
       away_team_tla AS away_team_abbreviation, load_id
FROM fixture_feed"""

TYPED_STANDINGS_SQL = """
SELECT competition, season_year, position, team_short_name AS team, team_tla AS team_abbreviation,
       played_games AS games, won AS wins, draw AS draws, lost AS losses, points, goals_for, goals_against,
       goal_difference
FROM standing_feed"""

RECONCILED_STANDINGS_SQL = """
SELECT competition, season_year, position, team_short_name AS team,
       CASE WHEN team_tla = 'NOT' THEN 'NFO' ELSE team_tla END AS team_abbreviation,
       played_games AS games, won AS wins, draw AS draws, lost AS losses, points, goals_for, goals_against,
       goal_difference
FROM standing_feed"""

STANDINGS_FROM_RESULTS_CTE = """
codes AS (
  SELECT DISTINCT competition, season_year, code AS team FROM (
    SELECT competition, season_year, CASE WHEN home_team_tla = 'NOT' THEN 'NFO' ELSE home_team_tla END AS code
    FROM fixture_feed
    UNION ALL
    SELECT competition, season_year, CASE WHEN away_team_tla = 'NOT' THEN 'NFO' ELSE away_team_tla END
    FROM fixture_feed) WHERE code IS NOT NULL
),
finished AS (
  SELECT DISTINCT ON (fixture_id) * FROM fixture_feed
  WHERE status = 'FINISHED' AND home_score_full_time IS NOT NULL AND away_score_full_time IS NOT NULL
),
played AS (
  SELECT competition, season_year, CASE WHEN home_team_tla = 'NOT' THEN 'NFO' ELSE home_team_tla END AS team,
         home_score_full_time AS gf, away_score_full_time AS ga FROM finished
  UNION ALL
  SELECT competition, season_year, CASE WHEN away_team_tla = 'NOT' THEN 'NFO' ELSE away_team_tla END,
         away_score_full_time, home_score_full_time FROM finished
),
totals AS (
  SELECT competition, season_year, team, count(*) AS games,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses,
         sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points,
         sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM played GROUP BY ALL
),
computed AS (
  SELECT c.competition, c.season_year, c.team,
         CAST(coalesce(games, 0) AS INTEGER) AS games, CAST(coalesce(wins, 0) AS INTEGER) AS wins,
         CAST(coalesce(draws, 0) AS INTEGER) AS draws, CAST(coalesce(losses, 0) AS INTEGER) AS losses,
         CAST(coalesce(points, 0) AS INTEGER) AS points, CAST(coalesce(goals_for, 0) AS INTEGER) AS goals_for,
         CAST(coalesce(goals_against, 0) AS INTEGER) AS goals_against,
         CAST(coalesce(goals_for, 0) - coalesce(goals_against, 0) AS INTEGER) AS goal_difference
  FROM codes c LEFT JOIN totals t USING (competition, season_year, team)
),
ranked AS (
  SELECT competition, season_year, team,
         CAST(row_number() OVER (PARTITION BY competition, season_year
              ORDER BY points DESC, goal_difference DESC, goals_for DESC, team ASC) AS INTEGER) AS position,
         games, wins, draws, losses, points, goals_for, goals_against, goal_difference
  FROM computed
)"""

STANDINGS_FROM_RESULTS_SQL = "WITH " + STANDINGS_FROM_RESULTS_CTE + "\nSELECT * FROM ranked"

STANDINGS_CONSISTENCY_SQL = "WITH " + STANDINGS_FROM_RESULTS_CTE + """,
provider AS (
  SELECT competition, season_year, CASE WHEN team_tla = 'NOT' THEN 'NFO' ELSE team_tla END AS team,
         played_games, won, draw, lost, points, goals_for, goals_against
  FROM standing_feed WHERE type = 'TOTAL'
)
SELECT coalesce(p.competition, c.competition) AS competition, coalesce(p.season_year, c.season_year) AS season_year,
       coalesce(p.team, c.team) AS team, p.played_games AS provider_games, c.games AS computed_games,
       p.points AS provider_points, c.points AS computed_points
FROM provider p FULL OUTER JOIN ranked c
  ON p.competition = c.competition AND p.season_year = c.season_year AND p.team = c.team
WHERE p.team IS NULL OR c.team IS NULL
   OR p.played_games IS DISTINCT FROM c.games OR p.won IS DISTINCT FROM c.wins
   OR p.draw IS DISTINCT FROM c.draws OR p.lost IS DISTINCT FROM c.losses
   OR p.points IS DISTINCT FROM c.points OR p.goals_for IS DISTINCT FROM c.goals_for
   OR p.goals_against IS DISTINCT FROM c.goals_against"""

AVAILABILITY_WATCH_SQL = "WITH " + STAGED_CTE + DIMENSIONS_CTE + """,
latest_staged AS (
  SELECT s.* FROM staged_gw s
  WHERE gameweek = (SELECT max(gameweek) FROM staged_gw s2 WHERE s2.competition = s.competition
                    AND s2.season_year = s.season_year)
)
SELECT s.competition, s.season_year, s.player_id, replace(s.player, '''', '') AS player,
       t.team_abbreviation AS team, s.availability_next, s.status, s.news
FROM latest_staged s
LEFT JOIN teams t ON t.competition = s.competition AND t.season_year = s.season_year AND t.team_id = s.team_id
WHERE s.availability_next IS NOT NULL AND s.availability_next < 100"""

NEXT_GAMEWEEK_NUMBER_SQL = "WITH " + STAGED_CTE + """
SELECT competition, season_year, CAST(max(gameweek) + 1 AS INTEGER) AS next_gameweek FROM staged_gw GROUP BY ALL"""

GAMEWEEK_LOAD_AUDIT_SQL = "WITH " + CALENDAR_CTE + """,
seen AS (
  SELECT competition, season_year, id AS gameweek, CAST(count(DISTINCT load_id) AS INTEGER) AS loads_current
  FROM gameweek_snapshots WHERE is_current GROUP BY ALL
),
per_load AS (
  SELECT competition, season_year, load_id, count(*) AS player_rows,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'u') AS kept_rows
  FROM (SELECT DISTINCT * FROM player_snapshots) GROUP BY ALL
)
SELECT c.competition, c.season_year, c.gameweek, s.loads_current, c.load_id,
       CAST(coalesce(p.player_rows, 0) AS BIGINT) AS player_rows, CAST(coalesce(p.kept_rows, 0) AS BIGINT) AS kept_rows
FROM calendar c
LEFT JOIN seen s USING (competition, season_year, gameweek)
LEFT JOIN per_load p USING (competition, season_year, load_id)"""

ORPHAN_SNAPSHOT_LOADS_SQL = """
SELECT competition, season_year, load_id, count(*) AS rows
FROM player_snapshots
WHERE load_id NOT IN (SELECT load_id FROM load_ledger)
GROUP BY ALL"""

RETRIED_LOAD_PAIRS_SQL = """
WITH loads AS (
  SELECT competition, season_year, load_id, count(*) AS rows FROM player_snapshots GROUP BY ALL
),
ordered AS (
  SELECT *, lag(load_id) OVER (PARTITION BY competition, season_year
                               ORDER BY CAST(load_id AS DECIMAL(38,12))) AS previous_load_id
  FROM loads
),
content AS (
  SELECT * EXCLUDE (load_id), load_id AS lid FROM player_snapshots
),
mismatch AS (
  SELECT o.load_id FROM ordered o
  WHERE o.previous_load_id IS NOT NULL AND EXISTS (
    (SELECT * EXCLUDE (lid) FROM content c WHERE c.lid = o.load_id
     EXCEPT ALL
     SELECT * EXCLUDE (lid) FROM content c WHERE c.lid = o.previous_load_id)
    UNION ALL
    (SELECT * EXCLUDE (lid) FROM content c WHERE c.lid = o.previous_load_id
     EXCEPT ALL
     SELECT * EXCLUDE (lid) FROM content c WHERE c.lid = o.load_id))
)
SELECT competition, season_year, load_id, previous_load_id, rows FROM ordered
WHERE previous_load_id IS NOT NULL AND load_id NOT IN (SELECT load_id FROM mismatch)"""

SNAPSHOT_CAST_PROBLEMS_SQL = """
SELECT competition, season_year, load_id, player_id, column_name, value FROM (
  UNPIVOT (SELECT competition, season_year, load_id, id AS player_id, form, ep_this, ep_next, expected_goals,
                  expected_assists FROM player_snapshots)
  ON form, ep_this, ep_next, expected_goals, expected_assists INTO NAME column_name VALUE value)
WHERE NOT regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')"""

EXACT_DISTINCT_PLAYERS_SQL = """
SELECT competition, season_year, count(DISTINCT id) AS players FROM player_snapshots GROUP BY ALL"""

SNAPSHOT_FRESHNESS_SQL = """
SELECT competition, season_year, arg_max(load_id, CAST(load_id AS DECIMAL(38,12))) AS newest_load_id,
       make_timestamp(CAST(floor(max(CAST(load_id AS DECIMAL(38,12))) * 1000000) AS BIGINT)) AS newest_load_at
FROM load_ledger WHERE schema_name = 'fantasy' GROUP BY ALL"""

WAREHOUSE_ROW_COUNTS_SQL = """
SELECT 'player_snapshots' AS table_name, count(*) AS rows FROM player_snapshots
UNION ALL SELECT 'gameweek_snapshots', count(*) FROM gameweek_snapshots
UNION ALL SELECT 'team_snapshots', count(*) FROM team_snapshots
UNION ALL SELECT 'position_snapshots', count(*) FROM position_snapshots
UNION ALL SELECT 'fixture_feed', count(*) FROM fixture_feed
UNION ALL SELECT 'standing_feed', count(*) FROM standing_feed
UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger
UNION ALL SELECT 'landed_payloads', count(*) FROM landed_payloads"""

SNAPSHOT_LOG_ROWS_SQL = """
SELECT competition, season_year, load_id, count(*) AS rows FROM player_snapshots GROUP BY ALL"""

BACKFILLED_CALENDAR_SQL = "WITH " + CALENDAR_CTE + """,
kept AS (
  SELECT competition, season_year, load_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM player_snapshots WHERE status IS NOT NULL AND status <> 'u')
  GROUP BY ALL
)
SELECT c.competition, c.season_year, c.gameweek, c.load_id, coalesce(k.n, 0) AS kept_rows
FROM calendar c LEFT JOIN kept k USING (competition, season_year, load_id)"""

REPLICATED_COUNTS_SQL = "SELECT 'raw' AS schema_name, table_name, rows FROM (" + WAREHOUSE_ROW_COUNTS_SQL + ")"
