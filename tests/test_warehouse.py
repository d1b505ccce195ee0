"""Warehouse jobs: rerunnable snapshot log, model rebuild, refresh and its
resumption, warehouse copy and ordered replay of stored loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from snapform.jobs import duckdb_sql as sql
from snapform.sources.tables import RawTables
from snapform.sources.warehouse import Warehouse
from tests.compare import check, duck


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wh-", dir="/tmp")


def counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_snapshot_log_rerun_keeps_absent_loads(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    rows = RawTables(spark, sf0001).player_snapshots
    loads = [r[0] for r in rows.select("load_id").distinct().orderBy("load_id").limit(3).collect()]
    wh.write_log(rows, "raw", "elements", ["load_id"])
    # a rerun of one load with fewer rows replaces that load only
    one = rows.where(F.col("load_id") == loads[0]).limit(1)
    wh.write_log(one, "raw", "elements", ["load_id"])
    stored = wh.read("raw", "elements", rows.schema)
    assert stored.where(F.col("load_id") == loads[0]).count() == 1
    assert stored.where(F.col("load_id") != loads[0]).count() == rows.where(F.col("load_id") != loads[0]).count()
