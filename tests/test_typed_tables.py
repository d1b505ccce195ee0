"""Typed tables of landed documents; the documents are made up for the tests."""

import datetime
import os

from snapform.sources import payloads, typed_tables
from snapform.sources.warehouse import Warehouse


def landed(spark, *bodies):
    rows = [(i, "bootstrap", load, "L", 2024, datetime.datetime(2024, 1, 1, i), body) for i, (load, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, endpoint string, load_id string, competition string, "
                                       "season_year int, fetched_at timestamp, body string")


def build(spark, root, *bodies):
    wh = Warehouse(typed_tables.case_sensitive_session(spark), root)
    typed_tables.store_items(wh, payloads.parsed(landed(wh.spark, *bodies), "bootstrap"))
    tables = typed_tables.build_typed_tables(wh)
    return tables, {tuple(r[:2]): tuple(r[2:]) for r in typed_tables.filled_columns(tables).collect()}


def test_columns_grow_and_keep_every_value(spark, tmp_path):
    tables, columns = build(
        spark, str(tmp_path),
        ("1.5", '{"teams": [{"id": 1, "Id": "x", "it\'s": true}, {"id": 2, "mixed": 3}], "n": 1}'),
        ("2.5", '{"teams": [{"id": 2.5, "mixed": "a", "deep": {"a": [1]}, "none": null}], "codes": [7, null, {"value": 8}], "empty": []}'),
    )
    assert columns == {
        ("teams", "id"): ("decimal(21,1)", 3, 3), ("teams", "Id"): ("string", 3, 1), ("teams", "it's"): ("boolean", 3, 1),
        ("teams", "mixed"): ("string", 3, 2), ("teams", "deep"): ("string", 3, 1), ("teams", "none"): ("string", 3, 0),
        ("codes", "value"): ("bigint", 3, 2),
    }
    assert tables["empty"].count() == 0
    assert {r.load_id for r in tables["teams"].collect()} == {"1.5", "2.5"}


def test_second_delivery_replaces_a_load(spark, tmp_path):
    root = str(tmp_path)
    first = ("1.5", '{"teams": [{"id": 1}], "old": [{"a": 1}]}')
    other = ("2.5", '{"teams": [{"id": 5}]}')
    _, before = build(spark, root, first, other)
    assert before[("old", "a")] == ("bigint", 1, 1)
    assert build(spark, root, first, other)[1] == before
    _, after = build(spark, root, ("1.5", '{"teams": [{"id": 1}, {"id": 2, "new": 1}]}'))
    assert after == {("teams", "id"): ("bigint", 3, 3), ("teams", "new"): ("bigint", 3, 1)}


def test_new_load_leaves_older_files_alone(spark, tmp_path):
    def files(table):
        return {f: os.path.getmtime(f) for d, _, fs in os.walk(tmp_path / "typed" / table) for x in fs if (f := os.path.join(d, x)).endswith(".parquet")}

    build(spark, str(tmp_path), ("1.5", '{"teams": [{"id": 1}], "codes": [1]}'))
    before, codes = files("teams"), files("codes")
    _, columns = build(spark, str(tmp_path), ("2.5", '{"teams": [{"id": 2, "new": true}], "codes": [2.5]}'))
    assert columns[("teams", "new")] == ("boolean", 2, 1) and columns[("codes", "value")] == ("decimal(21,1)", 2, 2)
    assert before.items() <= files("teams").items() and len(files("teams")) == 2
    assert not codes.items() <= files("codes").items()  # its type changed
    after = files("teams")
    build(spark, str(tmp_path), ("2.5", '{"teams": [{"id": 2, "new": true}], "codes": [2.5]}'))
    assert files("teams") == after


def test_type_of_a_column_from_all_its_values():
    kinds = {("BIGINT",): "bigint", ("BOOLEAN", "VOID"): "boolean", (None,): "string", ("BIGINT", "DECIMAL(3,2)"): "decimal(22,2)",
             ("DECIMAL(3,2)", "DECIMAL(5,1)"): "decimal(6,2)", ("BIGINT", "DOUBLE"): "double", ("DECIMAL(38,0)",): "double",
             ("BOOLEAN", "BIGINT"): "string", ("OBJECT<a: BIGINT>",): "string", ("STRING", "BIGINT"): "string"}
    assert {seen: typed_tables.stored_type(seen) for seen in kinds} == kinds
