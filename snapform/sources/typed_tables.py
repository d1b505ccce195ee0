"""Typed tables of landed bootstrap documents: one per array key, whose columns grow with
the fields that documents bring.

The items of each load are kept as they came, in one partition per load, so a load that is
delivered again replaces all of its items. Each load also has a list of its fields and their
types. A table's columns are the fields of all lists, and its files are written per load: a
new load adds its own, and older loads hold NULL in newer columns. Only where a new load
changes the type of a column are the table's other loads written again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform.session import tune
from snapform.sources import payloads
from snapform.sources.warehouse import Warehouse

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("v", T.VariantType()),
        T.StructField("_delivery", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)
# The fields of each load's delivery; without a field: a table, or a load, that has none.
FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "field", "seen", "_delivery", "load_id")])
# Columns of the stored tables and their types.
COLUMNS = T.StructType([T.StructField(c, T.StringType()) for c in ("field", "type", "table_name")])
# Column of the elements that are no objects.
VALUE = "value"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that tells `Id` from `id`, as documents do."""
    session = tune(spark.newSession())
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def store_items(wh: Warehouse, docs: DataFrame) -> None:
    """Keep each load's items, replacing those of an earlier delivery. A key without items,
    and a document without arrays, leave a row without an index, so that they replace too."""
    chosen = payloads.newest_document_per_load(docs)
    chosen = chosen.withColumn("_delivery", F.sha2("body", 256))
    entries = chosen.lateralJoin(docs.sparkSession.tvf.variant_explode_outer(F.col("doc").outer()))
    array = payloads.as_array(F.col("value"))
    items = entries.select("load_id", "_delivery", F.when(array.isNotNull(), F.col("key")).alias("table_name"), array.alias("arr")).select(
        "table_name", F.posexplode_outer("arr").alias("item_index", "v"), "_delivery", "load_id"
    )
    wh.write_log(items, "raw", "landed_items", ["load_id"])


def _fields(v: Column) -> Column:
    """An element's fields by name; an element that is no object is one field."""
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object, F.try_variant_get(v, "$", "map<string,variant>")).otherwise(F.create_map(F.lit(VALUE), v))


def stored_type(seen: Iterable[str | None]) -> str:
    """Column type for the types that a field's values have. Nested values and values of
    several kinds are text; numbers that may outgrow a decimal are doubles."""
    kinds = {t for t in seen if t not in (None, "VOID")}
    numbers = [(20, 0) if t == "BIGINT" else tuple(map(int, m.groups())) if (m := re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", t)) else None
               for t in kinds - {"DOUBLE", "FLOAT"}]
    if len(kinds) == 1 and kinds <= {"BOOLEAN", "BIGINT"}:
        return kinds.pop().lower()
    if not kinds or None in numbers:
        return "string"
    scale = max((s for _, s in numbers), default=0)
    digits = max((p - s for p, s in numbers), default=0) + scale
    return "double" if kinds & {"DOUBLE", "FLOAT"} or digits >= 38 else f"decimal({digits},{scale})"


def fields_of(elements: DataFrame) -> DataFrame:
    """FIELDS of some loads' items, with a row of its own for each table and load."""
    key = ["load_id", "_delivery", "table_name"]
    seen = elements.where("item_index is not null").select(*key, F.explode(_fields(F.col("v"))).alias("field", "value"))
    seen = seen.groupBy(*key, "field").agg(F.schema_of_variant_agg("value").alias("seen"))
    return elements.select(*key).distinct().unionByName(seen, allowMissingColumns=True)


def build_typed_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Bring the typed table of each array key up to date with the stored loads and read them
    back. Only names and types of fields reach the driver. Loads are noted as done last, so a
    stopped run is repeated."""
    items = wh.read("raw", "landed_items", ITEM_SCHEMA)
    done = wh.read_or_empty("typed", "_fields", FIELDS)
    new = items.select("load_id", "_delivery").distinct().join(done, ["load_id", "_delivery"], "left_anti").checkpoint()
    fresh = fields_of(items.join(new, ["load_id", "_delivery"], "left_semi")).checkpoint()
    fields = done.join(new, "load_id", "left_anti").unionByName(fresh)  # a new delivery replaces the load's old list

    types: dict[str, dict[str, set]] = {}
    for table, field, seen in fields.where("table_name is not null").select("table_name", "field", "seen").distinct().collect():
        own = types.setdefault(table, {})
        if field not in (None, "load_id", "_delivery"):  # the load's own stamps
            own.setdefault(field, set()).add(seen)
    columns = {table: {field: stored_type(own[field]) for field in sorted(own)} for table, own in sorted(types.items())}
    before: dict[str, dict[str, str]] = {}
    for field, typ, table in wh.read_or_empty("typed", "_columns", COLUMNS).collect():
        before.setdefault(table, {})[field] = typ

    current, tables = fields.select("load_id", "_delivery").distinct().checkpoint(), {}  # the list itself is replaced below
    for table, own in columns.items():
        name, changed = quote(table, safe=""), any(own.get(f) != t for f, t in before.get(table, {}).items())
        rows = items.where((F.col("table_name") == F.lit(table)) & F.col("item_index").isNotNull())
        rows = rows.join(current if changed else new, ["load_id", "_delivery"], "left_semi").withColumn("fields", _fields(F.col("v")))
        values = [F.try_variant_get(F.col("fields")[F.lit(f)], "$", t).alias(f) for f, t in own.items()]
        wh.write_log(rows.select(*values, "_delivery", "load_id"), "typed", name, ["load_id"])
        schema = T.StructType([*(T.StructField(f, T.DataType.fromDDL(t)) for f, t in own.items()), FIELDS["_delivery"], FIELDS["load_id"]])
        stored = wh.read_or_empty("typed", name, schema)
        tables[table] = stored.join(current, ["load_id", "_delivery"], "left_semi").drop("_delivery")
    known = [(field, typ, table) for table, own in columns.items() for field, typ in own.items()]
    wh.write_log(wh.spark.createDataFrame(known, COLUMNS), "typed", "_columns", ["table_name"])
    wh.write_log(fresh, "typed", "_fields", ["load_id"])
    return tables


def filled_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, column_type, rows, filled) of each column but the load."""
    parts = []
    for table, df in tables.items():
        types = [(name, t) for name, t in df.dtypes if name != "load_id"]
        if types:
            counts = [F.count(F.col("`" + name.replace("`", "``") + "`")).alias(f"c{i}") for i, (name, _) in enumerate(types)]
            lines = [
                F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(t).alias("column_type"),
                         F.col("rows"), F.col(f"c{i}").alias("filled"))
                for i, (name, t) in enumerate(types)
            ]
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"), *counts).select(F.inline(F.array(*lines))))
    return reduce(DataFrame.unionByName, parts)
