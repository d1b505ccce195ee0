"""Physical plans of the main jobs: scans read only the columns they use with
filters pushed into Parquet, aggregations are partial before their shuffle,
and no plan pairs rows by a cross product or runs Python row by row."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from snapform.jobs import audits, models, players
from snapform.plans.staging import gameweek_calendar, staged_player_gameweeks
from snapform.sources.tables import RawTables
from tests.compare import assert_same_rows, rows_of_spark


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


JOBS = [
    models.build_gameweek_calendar,
    models.player_gameweek_metrics,
    models.player_gameweek_wide,
    models.team_fixture_form,
    models.standings_from_results,
    models.fixture_difficulty_outlook,
    players.player_leaderboard,
    players.top_value_by_position,
    players.approx_metric_percentiles,
    audits.gameweek_load_audit,
    audits.retried_load_pairs,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_row_python(spark, job, sf0001):
    plan = plan_of(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_metrics_scan_prunes_columns_and_pushes_status_filter(spark, sf0001):
    plan = plan_of(models.player_gameweek_metrics(spark, sf0001))
    players_scan = [s for s in scans(plan) if "player_snapshots" in s]
    assert players_scan
    for scan in players_scan:
        read = scan[scan.index("ReadSchema"):]
        for unused in ("first_name", "second_name", "news", "transfers_in", "selected_by_percent"):
            assert unused not in read
    assert any("IsNotNull(status)" in s for s in players_scan)


def test_calendar_aggregates_partially_before_shuffle(spark, sf0001):
    plan = plan_of(gameweek_calendar(RawTables(spark, sf0001).gameweek_snapshots))
    assert "partial_max_by" in plan
    scan = [s for s in scans(plan) if "gameweek_snapshots" in s][0]
    assert "is_current" in scan and "deadline_time" not in scan[scan.index("ReadSchema"):]


def test_partitioned_log_reads_only_the_chosen_loads(spark, sf0001, tmp_path):
    """A log in folders per load gives the rows of the single file, and the scan takes the
    chosen loads as a partition filter."""
    raw = RawTables(spark, sf0001)
    calendar = gameweek_calendar(raw.gameweek_snapshots)
    loads = [r.load_id for r in calendar.orderBy("load_id").limit(3).collect()]
    rows = raw.player_snapshots.where(F.col("load_id").isin(loads))
    rows.write.partitionBy("load_id").parquet(f"{tmp_path}/player_snapshots")
    found = staged_player_gameweeks(RawTables(spark, str(tmp_path)).player_snapshots, calendar)
    assert all("dynamicpruning" in s for s in scans(plan_of(found)) if "player_snapshots" in s)
    assert_same_rows(rows_of_spark(found, found.columns), rows_of_spark(staged_player_gameweeks(rows, calendar), found.columns))
