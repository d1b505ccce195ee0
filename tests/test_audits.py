"""Audit jobs checked against DuckDB statements and brute-force versions."""

import datetime

import pytest

from snapform.jobs import audits
from snapform.jobs import duckdb_sql as sql
from tests.compare import check, duck, rows_of_duck

CASES = [
    (audits.gameweek_load_audit, sql.GAMEWEEK_LOAD_AUDIT_SQL),
    (audits.orphan_snapshot_loads, sql.ORPHAN_SNAPSHOT_LOADS_SQL),
    (audits.retried_load_pairs, sql.RETRIED_LOAD_PAIRS_SQL),
    (audits.check_snapshot_casts, sql.SNAPSHOT_CAST_PROBLEMS_SQL),
    (audits.snapshot_freshness, sql.SNAPSHOT_FRESHNESS_SQL),
    (audits.warehouse_row_counts, sql.WAREHOUSE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_duckdb_sql(spark, job, statement, scale, sf001, odd):
    raw_dir = sf001 if scale == "sf0.01" else odd
    check(job(spark, raw_dir), duck(raw_dir), statement)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_players_within_two_percent(spark, scale, sf001, odd):
    raw_dir = sf001 if scale == "sf0.01" else odd
    got = {(r[0], r[1]): r[2] for r in audits.approx_distinct_players(spark, raw_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in rows_of_duck(duck(raw_dir), sql.EXACT_DISTINCT_PLAYERS_SQL,
                                                       ["competition", "season_year", "players"])}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.02 * n, (key, got[key], n)
