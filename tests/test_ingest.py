"""Ingestion jobs checked against plain-Python parsing of the same documents."""

import json
from decimal import Decimal

import duckdb
import pytest

from pyspark.sql import functions as F
from snapform.sources.tables import table_path

DATA_KEYS = {"bootstrap": "elements", "matches": "matches", "standings": "standings"}


def landed_rows(raw_dir):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{table_path(raw_dir, 'landed_payloads')}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def canon(v):
    return json.dumps(json.loads(v) if isinstance(v, str) else v, sort_keys=True)


def num(load_id):
    return Decimal(load_id)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _newest_docs(raw_dir, endpoint):
    best = {}
    for r in landed_rows(raw_dir):
        doc = parse(r["body"]) if r["endpoint"] == endpoint else None
        if doc is None:
            continue
        scope = (r["competition"], r["season_year"])
        rank = (num(r["load_id"]), r["payload_id"])
        if scope not in best or rank > best[scope][0]:
            best[scope] = (rank, r, doc)
    return best


def test_normalize_nested_items_round_trip(spark):
    # Made-up document for the test: nested objects, an inner array of objects and of scalars.
    body = json.dumps({"elements": [{"id": 7, "a": {"b": 1, "c": {"d": "x"}}, "tags": [{"k": 1}, {"k": 2}],
                                     "nums": [3, 4]}], "n": 1})
    df = spark.createDataFrame(
        [(1, "C", 2025, "bootstrap", "5.5", None, body)],
        "payload_id bigint, competition string, season_year int, endpoint string, load_id string, "
        "fetched_at timestamp, body string",
    )
    from snapform.sources import payloads

    docs = payloads.parsed(df, "bootstrap")
    items = payloads.top_level_entries(docs).where("arr IS NOT NULL").selectExpr(
        "payload_id", "load_id", "key AS table_name", "posexplode(arr) AS (item_index, v)")
    rows = payloads.normalize_items(items).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, set()).add((r.list_index, r.column_name, r.value))
    assert by_table["elements"] == {(0, "id", "7"), (0, "a__b", "1"), (0, "a__c__d", '"x"')}
    assert by_table["elements__tags"] == {(0, "k", "1"), (1, "k", "2")}
    assert by_table["elements__nums"] == {(0, "value", "3"), (1, "value", "4")}
    parents = {r.row_id for r in rows if r.table_name == "elements"}
    assert {r.parent_row_id for r in rows if r.table_name != "elements"} == parents
