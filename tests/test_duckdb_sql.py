"""Every job with a DuckDB statement of its result must match it at sf0.01."""

import pytest

from snapform.jobs import models, players
from snapform.jobs import duckdb_sql as sql
from tests.compare import check, duck

CASES = [
    (models.build_gameweek_calendar, sql.GAMEWEEK_CALENDAR_SQL),
    (models.stage_player_snapshots, sql.STAGED_PLAYER_ROWS_SQL),
    (models.stage_teams, sql.NEWEST_TEAMS_SQL),
    (models.stage_positions, sql.NEWEST_POSITIONS_SQL),
    (models.stage_fixtures, sql.TYPED_FIXTURES_SQL),
    (models.stage_standings, sql.TYPED_STANDINGS_SQL),
    (models.reconcile_standing_codes, sql.RECONCILED_STANDINGS_SQL),
    (models.league_table, sql.RECONCILED_STANDINGS_SQL),
    (models.standings_from_results, sql.STANDINGS_FROM_RESULTS_SQL),
    (models.standings_consistency_check, sql.STANDINGS_CONSISTENCY_SQL),
    (players.availability_watch, sql.AVAILABILITY_WATCH_SQL),
    (players.next_gameweek_number, sql.NEXT_GAMEWEEK_NUMBER_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, job, statement, scale, sf001, odd):
    raw_dir = sf001 if scale == "sf0.01" else odd
    check(job(spark, raw_dir), duck(raw_dir), statement)
