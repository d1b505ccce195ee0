"""Documents, loads and partitions that once went missing without an error."""

import pytest
from pyspark.sql import functions as F
from snapform.sources import payloads
from snapform.sources.tables import RawTables
from snapform.sources.warehouse import Warehouse


def test_only_whole_documents_are_valid(spark):
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = ['{"a":1}', ' {"a":[1,{"b":2}]} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":', "[1]", '{"a":1},"x"', ""]
    rows = spark.createDataFrame([(i, "1.5", b) for i, b in enumerate(bodies)], "payload_id long, load_id string, body string")
    found = {r.payload_id: r.is_object for r in payloads.parsed(rows).select("payload_id", "is_object").collect()}
    assert [found[i] for i in range(len(bodies))] == [True, True, *[False] * 6]


def test_deep_nesting_and_empty_objects_survive(spark):
    deep = '{"a":{"b":{"c":{"d":{"e":{"f":[{"g":{"h":7}}]}}}}},"none":{}}'
    items = spark.createDataFrame([(p, "1.5", "t", 0, deep) for p in (1, 2)], "payload_id long, load_id string, table_name string, item_index int, j string")
    rows = payloads.normalize_items(items.withColumn("v", F.parse_json("j")).drop("j")).collect()
    assert sorted((r.table_name, r.column_name, r.value) for r in rows) == [
        *[("t", "none", "{}")] * 2, *[("t__a__b__c__d__e__f", "g__h", "7")] * 2]
    assert len({r.row_id for r in rows}) == 4


def test_partitioned_load_ids_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([("1755750712.0441700", 1)], "load_id string, id long")
    rows.write.partitionBy("load_id").parquet(str(tmp_path / "player_snapshots"))
    assert RawTables(spark, str(tmp_path)).player_snapshots.first().load_id == "1755750712.0441700"


def test_recording_a_load_again_adds_no_row(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    loads = spark.createDataFrame([("c", 2025, "1.5")], "competition string, season_year int, load_id string")
    for _ in range(2):
        wh.record_loads(loads, "results")
    assert spark.read.parquet(str(tmp_path / "raw" / "_loads")).count() == 1
