"""Jobs that audit the snapshot log, the ledger and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapform.plans import audits
from snapform.plans.models import Models
from snapform.sources.sinks import materialize_table, warehouse_root
from snapform.sources.tables import RAW_TABLES


def gameweek_load_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per gameweek: loads that saw it current, the chosen load and its player rows."""
    m = Models(spark, raw_dir)
    return audits.gameweek_load_audit(m.raw.gameweek_snapshots, m.raw.player_snapshots, m.calendar)


def orphan_snapshot_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads whose snapshot rows were written but never recorded as completed."""
    raw = Models(spark, raw_dir).raw
    return audits.orphan_snapshot_loads(raw.player_snapshots, raw.load_ledger)


def retried_load_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads that repeat the previous load of their scope row for row."""
    return audits.retried_load_pairs(Models(spark, raw_dir).raw.player_snapshots)


def check_snapshot_casts(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Snapshot values that would fail the staged cast, written to a quarantine
    table and read back; empty means the cast is safe."""
    root = warehouse_root(spark, warehouse, "cast_check")
    problems = audits.snapshot_cast_problems(Models(spark, raw_dir).raw.player_snapshots)
    return materialize_table(spark, problems, root, "quarantine", "player_snapshot_casts")


def duplicate_player_gameweeks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player-gameweeks that the wide table repeats."""
    m = Models(spark, raw_dir)
    return audits.duplicate_player_gameweeks(m.staged_gameweeks, m.teams, m.team_form)


def approx_distinct_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated number of distinct players per competition-season."""
    return audits.approx_distinct_players(Models(spark, raw_dir).raw.player_snapshots)


def snapshot_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest completed fantasy load per competition-season and its time."""
    return audits.snapshot_freshness(Models(spark, raw_dir).raw.load_ledger)


def warehouse_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of each raw table."""
    raw = Models(spark, raw_dir).raw
    return audits.table_row_counts({name: raw.read(name) for name in RAW_TABLES})
