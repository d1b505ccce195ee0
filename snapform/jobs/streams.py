"""Streaming jobs: each reads a raw table as a file stream, processes what has
landed, and returns the maintained table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snapform import SCOPE
from snapform.plans.refreshes import SNAPSHOT_TABLES
from snapform.sources.sinks import warehouse_root
from snapform.sources.tables import RawTables, stream_path
from snapform.sources.warehouse import Warehouse
from snapform.streaming import streams


def _stream(spark: SparkSession, raw_dir: str, name: str, source: str | None, files_per_trigger: int | None) -> DataFrame:
    schema = RawTables(spark, raw_dir).read(name).schema
    return streams.file_stream(spark, source or stream_path(raw_dir, name), schema, files_per_trigger)


def stream_gameweek_calendar(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                             source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Chosen load per gameweek, maintained as gameweek snapshot files land."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "calendar_stream"))
    return streams.maintain_calendar(_stream(spark, raw_dir, "gameweek_snapshots", source, files_per_trigger), wh)


def stream_fixture_upserts(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                           source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Match table kept current as match documents land, upserted by fixture id."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "fixture_stream"))
    docs = _stream(spark, raw_dir, "landed_payloads", source, files_per_trigger)
    return streams.maintain_fixture_state(docs, RawTables(spark, raw_dir).fixture_feed, wh)


def stream_team_form(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                     source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Team form and schedule kept current as match rows land or change."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "team_form_stream"))
    return streams.maintain_team_form(_stream(spark, raw_dir, "fixture_feed", source, files_per_trigger), wh)


def stream_landed_payloads(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                           source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Bootstrap documents routed as they land; items per load and table."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "bootstrap_stream"))
    docs = _stream(spark, raw_dir, "landed_payloads", source, files_per_trigger)
    return streams.maintain_bootstrap_tables(docs, wh)


def stream_player_metrics(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                          sources: Mapping[str, str] | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Player metrics per gameweek, kept current as snapshot files land; only the
    competition-seasons that got new rows are computed again. `sources` gives the watched
    folder of each snapshot table."""
    wh = Warehouse(spark, warehouse_root(spark, warehouse, "player_metrics_stream"))
    landing = {name: _stream(spark, raw_dir, name, (sources or {}).get(name), files_per_trigger) for name in SNAPSHOT_TABLES}
    metrics = streams.maintain_player_metrics(landing, wh)
    first = [*SCOPE, "player_id", "gameweek"]
    return metrics.select(*first, *[c for c in metrics.columns if c not in first])
