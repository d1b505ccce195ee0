"""Compacted tables, and derived tables replaced scope by scope."""

import os

import pytest
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.jobs import models, streams
from snapform.plans.models import Models
from snapform.plans.refreshes import SNAPSHOT_TABLES, ScopesOf, refresh_wide_scopes, stored_wide_scopes
from snapform.sources.tables import RawTables
from snapform.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of_spark


def files_below(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_refresh_writes_changed_scopes_alone(spark, tmp_path, sf0001):
    wh, raw = Warehouse(spark, str(tmp_path)), RawTables(spark, sf0001)
    loads = raw.load_ledger.where("schema_name = 'fantasy'").select(*SCOPE, "load_id").distinct()
    newest = loads.where("competition = 'C001' and season_year = 2025").orderBy(F.desc("load_id")).first().load_id
    assert refresh_wide_scopes(wh, raw, loads.where(F.col("load_id") != newest)).count() == 4
    before = files_below(tmp_path)
    changed = refresh_wide_scopes(wh, raw, loads).collect()
    assert [tuple(r) for r in changed] == [("C001", 2025)]
    after = files_below(tmp_path)
    assert before.items() <= after.items()
    assert all("competition=C001/season_year=2025" in f or "_versions" in f for f in after.keys() - before.keys())
    assert refresh_wide_scopes(wh, raw, loads).isEmpty() and files_below(tmp_path) == after
    want = Models(spark, raw=ScopesOf(raw, loads.select(*SCOPE).distinct(), loads)).wide
    assert_same_rows(rows_of_spark(stored_wide_scopes(wh, raw), want.columns), rows_of_spark(want, want.columns))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_metrics_equal_the_batch(spark, tmp_path, scale, sf0001, odd):
    """Rows land in pieces, late loads first, some twice; the second run finds the rest."""
    raw_dir = sf0001 if scale == "sf0.001" else odd
    raw, landing = RawTables(spark, raw_dir), {name: str(tmp_path / name) for name in SNAPSHOT_TABLES}
    half = F.pmod(F.xxhash64("load_id"), F.lit(2)) == 0
    for name, folder in landing.items():
        raw.read(name).where(half).repartition(2).write.parquet(folder)
    out = str(tmp_path / "wh")
    streams.stream_player_metrics(spark, raw_dir, out, landing, files_per_trigger=1).count()
    for name, folder in landing.items():
        rows = raw.read(name)
        rows.where(~half | (F.col("season_year") == 2025)).repartition(2).write.mode("append").parquet(folder)
    found = streams.stream_player_metrics(spark, raw_dir, out, landing, files_per_trigger=1)
    want = models.player_gameweek_metrics(spark, raw_dir)
    assert_same_rows(rows_of_spark(found, want.columns), rows_of_spark(want, want.columns))
    before = files_below(f"{out}/stream/player_metrics")
    extra = raw.player_snapshots.where("competition = 'C001' and season_year = 2024").limit(1)
    extra.write.mode("append").parquet(landing["player_snapshots"])
    streams.stream_player_metrics(spark, raw_dir, out, landing).count()
    new = files_below(f"{out}/stream/player_metrics").keys() - before.keys()
    assert new and all("competition=C001/season_year=2024" in f for f in new)
