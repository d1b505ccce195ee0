"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from snapform.sources.tables import RAW_TABLES, table_path


def duck(raw_dir: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(raw_dir, name)}')")
    return con


def _canon(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, digits=6):
    a = Counter(tuple(_canon(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_canon(v, digits) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_a}\nduckdb-only {only_b}\n({sum(a.values())} vs {sum(b.values())} rows)"


def check(df, con, sql, digits=6):
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), digits)
