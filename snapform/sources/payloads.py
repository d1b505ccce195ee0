"""Landed API documents: parsing, validation, routing of top-level keys into
tables, flattening of match and standings documents, nested normalisation and
schema drift.

Documents are parsed once into Spark's VARIANT type with `try_parse_json`, so an
invalid body gives NULL instead of failing the job, and every later step reads
paths from the parsed value. All work is per document row: documents are spread
over tasks and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.numeric import load_order
from snapform.session import shared_dir

# The data key each endpoint's document must carry.
ENDPOINT_DATA_KEYS = {"bootstrap": "elements", "matches": "matches", "standings": "standings"}

# A body is a JSON object when it parses and its first non-blank character is '{'.
_OBJECT_START = r"^\s*\{"


# Bytes that a parsed document may take.
LARGEST_BODY = 128 * 1024 * 1024 - 1024


def parsed(landed: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Landed rows with `doc` (VARIANT, NULL when the body is not valid JSON) and
    `is_object` (valid JSON whose top level is an object). A body beyond the parser's
    size limit fails the job; it is not invalid, and its rows must not be lost."""
    rows = landed if endpoint is None else landed.where(F.col("endpoint") == F.lit(endpoint))
    # The parser stops after the first value. The body is parsed as the first of two
    # array elements, the second being its hash, so nothing may follow the document.
    mark = F.sha2("body", 256)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')))
    whole = (F.try_variant_get(F.col("pair"), "$[1]", "string") == mark) & F.variant_get(F.col("pair"), "$[2]", "variant").isNull()
    too_large = F.raise_error(F.concat(F.lit("document too large to parse, load "), F.col("load_id"))).cast("variant")
    doc = F.when(whole, F.variant_get(F.col("pair"), "$[0]", "variant")).when(
        F.col("pair").isNull() & (F.octet_length("body") > LARGEST_BODY), too_large
    )
    return rows.withColumn("pair", pair).withColumn("doc", doc).drop("pair").withColumn(
        "is_object", F.col("doc").isNotNull() & F.col("body").rlike(_OBJECT_START)
    )


def has_key(doc: Column, key: str) -> Column:
    """True when the object holds the key, even with a JSON null value."""
    return F.variant_get(doc, f"$.{key}", "variant").isNotNull()


def as_array(v: Column, path: str = "$") -> Column:
    """The value at `path` as an array of VARIANT, or NULL when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("number"))
    )


def validate(landed: DataFrame) -> DataFrame:
    """One row per landed document: does it parse as a JSON object, does it hold
    its endpoint's data key, and how many items that key holds when an array."""
    docs = parsed(landed)
    key_present = F.lit(False)
    items = F.lit(None).cast("int")
    for endpoint, key in ENDPOINT_DATA_KEYS.items():
        is_ep = F.col("endpoint") == F.lit(endpoint)
        key_present = F.when(is_ep, has_key(F.col("doc"), key)).otherwise(key_present)
        items = F.when(is_ep, F.array_size(as_array(F.col("doc"), f"$.{key}"))).otherwise(items)
    ok = F.col("is_object")
    return docs.select(
        "payload_id",
        "endpoint",
        "load_id",
        ok.alias("parses"),
        (ok & F.coalesce(key_present, F.lit(False))).alias("has_data"),
        F.when(ok, items).cast("int").alias("data_items"),
    )


def top_level_entries(docs: DataFrame) -> DataFrame:
    """One row per top-level key of each object document: `key`, `value` (VARIANT),
    `arr` (the value as an array, NULL if it is not one). Key order and case kept."""
    spark = docs.sparkSession
    exploded = docs.where(F.col("is_object")).lateralJoin(
        spark.tvf.variant_explode(F.col("doc").outer())
    )
    return exploded.withColumn("arr", as_array(F.col("value")))


def route_arrays(docs: DataFrame, carry: Sequence[str] = ("load_id",)) -> DataFrame:
    """Each element of each top-level array as a row tagged with the array's key:
    (carry..., table_name, item_index, item_id, item). `item_id` is the element's
    top-level integer `id`, else NULL; `item` is the element as JSON text."""
    entries = top_level_entries(docs).where(F.col("arr").isNotNull())
    items = entries.select(*carry, F.col("key").alias("table_name"), F.posexplode("arr").alias("item_index", "v"))
    id_value = F.variant_get(F.col("v"), "$.id", "variant")
    is_int = F.schema_of_variant(id_value) == F.lit("BIGINT")
    return items.select(
        *carry,
        "table_name",
        F.col("item_index").cast("int"),
        F.when(is_int, F.try_variant_get(F.col("v"), "$.id", "bigint")).alias("item_id"),
        F.to_json(F.col("v")).alias("item"),
    )


def route_metadata(docs: DataFrame, carry: Sequence[str] = ("load_id",)) -> DataFrame:
    """Each non-array top-level key as a long-form row: (carry..., key, value_type, value)."""
    entries = top_level_entries(docs).where(F.col("arr").isNull())
    return entries.select(*carry, "key", json_type(F.col("value")).alias("value_type"), F.to_json("value").alias("value"))


def routed_counts(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Items per top-level array key, plus one `metadata` row counting the
    non-array keys (none when there are none)."""
    entries = top_level_entries(docs)
    is_arr = F.col("arr").isNotNull()
    arrays = entries.where(is_arr).select(
        *carry, F.col("key").alias("table_name"), F.array_size("arr").cast("bigint").alias("items")
    )
    meta = (
        entries.where(~is_arr)
        .groupBy(*carry)
        .agg(F.count(F.lit(1)).cast("bigint").alias("items"))
        .select(*carry, F.lit("metadata").alias("table_name"), "items")
    )
    return arrays.unionByName(meta)


def newest_document_per_scope(docs: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Per scope, the valid object document with the greatest numeric load id
    (latest payload id breaks ties). A grouped `max_by`, one row per scope."""
    valid = docs.where(F.col("is_object"))
    pick = F.max_by(F.struct(*[c for c in valid.columns if c not in scope]),
                    F.struct(load_order(F.col("load_id")), F.col("payload_id")))
    return valid.groupBy(*scope).agg(pick.alias("d")).select(*scope, "d.*")


def newest_document_per_load(docs: DataFrame) -> DataFrame:
    """One valid object document per scope and load id: the last one fetched (greatest
    payload id on a tie)."""
    valid, key = docs.where(F.col("is_object")), [*SCOPE, "load_id"]
    pick = F.max_by(F.struct(*[c for c in valid.columns if c not in key]), F.struct("fetched_at", "payload_id"))
    return valid.groupBy(*key).agg(pick.alias("d")).select(*key, "d.*")


def _required(v: Column, path: str, where: str) -> Column:
    """The VARIANT at `path`, failing the job when the key is missing."""
    got = F.variant_get(v, path, "variant")
    return F.when(
        got.isNull(),
        F.raise_error(F.concat(F.lit(f"missing required key {path[2:]} in {where} document, load "), F.col("load_id"))),
    ).otherwise(got)


def _get(v: Column, path: str, typ: str, required: bool, where: str) -> Column:
    if required:
        return F.variant_get(_required(v, path, where), "$", typ)
    return F.variant_get(v, path, typ)


# Match fields: (output column, path in a match element, type, required).
MATCH_FIELDS = (
    ("fixture_id", "$.id", "bigint", True),
    ("season", "$.season.id", "bigint", True),
    ("season_start_date", "$.season.startDate", "string", True),
    ("season_end_date", "$.season.endDate", "string", True),
    ("matchday", "$.matchday", "int", True),
    ("stage", "$.stage", "string", True),
    ("group", "$.group", "string", False),
    ("utc_date", "$.utcDate", "string", True),
    ("status", "$.status", "string", True),
    ("minute", "$.minute", "int", False),
    ("home_team_id", "$.homeTeam.id", "bigint", True),
    ("home_team_name", "$.homeTeam.name", "string", True),
    ("home_team_short_name", "$.homeTeam.shortName", "string", True),
    ("home_team_tla", "$.homeTeam.tla", "string", True),
    ("home_team_crest", "$.homeTeam.crest", "string", True),
    ("away_team_id", "$.awayTeam.id", "bigint", True),
    ("away_team_name", "$.awayTeam.name", "string", True),
    ("away_team_short_name", "$.awayTeam.shortName", "string", True),
    ("away_team_tla", "$.awayTeam.tla", "string", True),
    ("away_team_crest", "$.awayTeam.crest", "string", True),
    ("home_score_full_time", "$.score.fullTime.home", "int", True),
    ("away_score_full_time", "$.score.fullTime.away", "int", True),
    ("home_score_half_time", "$.score.halfTime.home", "int", True),
    ("away_score_half_time", "$.score.halfTime.away", "int", True),
    ("winner", "$.score.winner", "string", False),
    ("duration", "$.score.duration", "string", False),
)

MATCH_COLUMNS = (*[f[0] for f in MATCH_FIELDS], "venue", "competition", "season_year", "load_id")


def flatten_matches(docs: DataFrame) -> DataFrame:
    """One row per element of each document's `matches` array; a document without
    the key gives no rows. A missing required key fails the job, naming the key;
    JSON null values stay NULL and optional keys may be absent."""
    items = docs.select(*SCOPE, "load_id", "fetched_at", F.explode(as_array(F.col("doc"), "$.matches")).alias("m"))
    m = F.col("m")
    return items.select(
        *[_get(m, path, typ, req, "matches").alias(name) for name, path, typ, req in MATCH_FIELDS],
        F.lit(None).cast("string").alias("venue"),
        *SCOPE,
        "load_id",
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("extracted_at"),
    )


# Standings fields of a table line: (output column, path, type, required).
STANDING_FIELDS = (
    ("position", "$.position", "int", True),
    ("team_id", "$.team.id", "bigint", True),
    ("team_name", "$.team.name", "string", True),
    ("team_short_name", "$.team.shortName", "string", True),
    ("team_tla", "$.team.tla", "string", True),
    ("team_crest", "$.team.crest", "string", True),
    ("played_games", "$.playedGames", "int", True),
    ("form", "$.form", "string", False),
    ("won", "$.won", "int", True),
    ("draw", "$.draw", "int", True),
    ("lost", "$.lost", "int", True),
    ("points", "$.points", "int", True),
    ("goals_for", "$.goalsFor", "int", True),
    ("goals_against", "$.goalsAgainst", "int", True),
    ("goal_difference", "$.goalDifference", "int", True),
)

STANDING_COLUMNS = ("season", "stage", "type", *[f[0] for f in STANDING_FIELDS], "competition", "season_year", "load_id")


def flatten_standings(docs: DataFrame) -> DataFrame:
    """One row per table type and team: the `standings` array, then each element's
    `table` array, carrying the root season id and the element's stage and type.
    Missing arrays give no rows; every table type is kept."""
    tables = docs.select(
        *SCOPE, "load_id", "fetched_at",
        _get(F.col("doc"), "$.season.id", "bigint", True, "standings").alias("season"),
        F.explode(as_array(F.col("doc"), "$.standings")).alias("s"),
    )
    lines = tables.select(
        *SCOPE, "load_id", "fetched_at", "season",
        _get(F.col("s"), "$.stage", "string", True, "standings").alias("stage"),
        _get(F.col("s"), "$.type", "string", True, "standings").alias("type"),
        F.explode(as_array(F.col("s"), "$.table")).alias("t"),
    )
    t = F.col("t")
    return lines.select(
        "season", "stage", "type",
        *[_get(t, path, typ, req, "standings").alias(name) for name, path, typ, req in STANDING_FIELDS],
        *SCOPE, "load_id",
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("extracted_at"),
    )


def schema_drift(items: DataFrame) -> DataFrame:
    """Per routed table and field: documents holding it, the first load holding it
    and the JSON types of its non-null values. `items` carries payload_id,
    load_id, table_name and the item as VARIANT `v`. Fields are exploded per item
    and reduced to distinct (table, field, document, type) before the final group."""
    spark = items.sparkSession
    objects = items.where(F.schema_of_variant(F.col("v")).startswith("OBJECT"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        "table_name", F.col("key").alias("field"), "payload_id", "load_id", json_type(F.col("value")).alias("t")
    )
    typed = fields.withColumn("t", F.when(F.col("t") != F.lit("null"), F.col("t")))
    distinct = typed.distinct()
    return distinct.groupBy("table_name", "field").agg(
        F.count_distinct("payload_id").cast("bigint").alias("documents"),
        F.min_by("load_id", load_order(F.col("load_id"))).alias("first_load_id"),
        F.array_join(F.array_sort(F.collect_set("t")), ",").alias("json_types"),
    )


def normalize_items(items: DataFrame) -> DataFrame:
    """Flatten routed items into long-form normalised tables.

    `items` carries load_id, table_name, item_index and the item as VARIANT `v`.
    Nested objects become columns named by their path joined with `__`; each inner
    array becomes a child table `<table>__<path>` whose rows link to their parent
    by `parent_row_id` and keep their position as `list_index`. Row ids are
    deterministic hashes of the load, table and position path. Output rows are
    (load_id, table_name, row_id, parent_row_id, list_index, column_name, value),
    with `value` as JSON text; a scalar array element is stored in column `value`.
    Levels are flattened until none is left; an empty object is kept as `{}`.
    """
    spark = items.sparkSession
    # Every depth level reads the parsed items: write them once to the shared
    # checkpoint folder, so documents are parsed once and a lost executor does
    # not send the levels back to the documents.
    shared_dir(spark)
    items = items.checkpoint()
    own = [c for c in ("payload_id", "load_id") if c in items.columns]
    row_id = F.sha2(F.concat_ws("/", *own, "table_name", F.col("item_index").cast("string")), 256)
    frontier = items.select(
        "load_id", "table_name", row_id.alias("row_id"), F.lit(None).cast("string").alias("parent_row_id"),
        F.col("item_index").cast("int").alias("list_index"), F.lit("").alias("prefix"), F.col("v"),
    )
    outputs = []
    while True:
        t = F.schema_of_variant(F.col("v"))
        is_obj = t.startswith("OBJECT") & (t != "OBJECT<>")
        is_arr = t.startswith("ARRAY")
        name = F.when(F.col("prefix") == "", F.lit("value")).otherwise(F.col("prefix"))
        scalars = frontier.where(F.col("v").isNull() | ~(is_obj | is_arr))
        outputs.append(
            scalars.select("load_id", "table_name", "row_id", "parent_row_id", "list_index",
                           name.alias("column_name"), F.to_json("v").alias("value"))
        )
        if frontier.where(is_obj | is_arr).isEmpty():
            break
        objects = frontier.where(is_obj).lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
            "load_id", "table_name", "row_id", "parent_row_id", "list_index",
            F.when(F.col("prefix") == "", F.col("key")).otherwise(F.concat_ws("__", "prefix", "key")).alias("prefix"),
            F.col("value").alias("v"),
        )
        arrays = frontier.where(is_arr).select(
            "load_id",
            F.when(F.col("prefix") == "", F.col("table_name")).otherwise(
                F.concat_ws("__", "table_name", "prefix")).alias("table_name"),
            F.col("row_id").alias("parent_row_id"),
            F.posexplode(as_array(F.col("v"))).alias("list_index", "v"),
        ).select(
            "load_id", "table_name",
            F.sha2(F.concat_ws("/", F.col("parent_row_id"), F.col("table_name"), F.col("list_index").cast("string")),
                   256).alias("row_id"),
            "parent_row_id", F.col("list_index").cast("int"), F.lit("").alias("prefix"), "v",
        )
        frontier = objects.unionByName(arrays).checkpoint()
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
