"""Incremental jobs on Structured Streaming.

Each job reads a raw table as a file stream, so files that land in the table's
folder are picked up in micro-batches, in any order and batch size. Progress is
kept in a checkpoint folder under the warehouse, so a restart resumes after the
last committed batch. Every sink write is a partition keyed by the batch id,
never a blind append: a file source replays a failed batch with the same files,
so the replay rewrites exactly the partition the failed attempt left.

Results are merged on read: each batch writes what it learned (running maxima,
new versions, per-document counts), and the current table is a grouped pick over
those writes. The pick is the same rule the batch jobs use, so the stream's final
state equals the batch job over the whole input, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform import SCOPE
from snapform.functions.numeric import load_order
from snapform.operators.snapshots import chosen_loads
from snapform.plans import teams as team_plans
from snapform.plans.models import Models
from snapform.plans.refreshes import ScopesOf
from snapform.sources import payloads
from snapform.sources.scoped_tables import ScopedTable, content_mark
from snapform.sources.tables import RawTables
from snapform.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]


def run_available(stream: DataFrame, wh: Warehouse, name: str, write: BatchWriter,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches and stop; the checkpoint
    under the warehouse lets the next run resume where this one ended."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", wh.path("_checkpoints", name))
        .queryName(f"{name}_{abs(hash(wh.root)) % 10**8}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# -- gameweek calendar ---------------------------------------------------------

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def maintain_calendar(gameweek_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep the chosen load per gameweek as gameweek snapshot rows stream in.

    The stream is the calendar's grouped `max_by` run as a stateful aggregation
    in update mode: the state holds one running maximum per (scope, gameweek),
    a bounded set, and each batch emits the keys whose maximum changed. Those are
    written per batch id; the current calendar is the greatest emitted load per
    key, so a late smaller load id never replaces a greater one.
    """

    def write(updates: DataFrame, batch_id: int) -> None:
        wh.write_log(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     "stream", "calendar_updates", ["batch_id"])

    run_available(chosen_loads(gameweek_rows), wh, "calendar", write, output_mode="update")
    emitted = wh.read_or_empty("stream", "calendar_updates", CALENDAR_SCHEMA)
    return chosen_loads(
        emitted.withColumn("current", F.lit(True)), period="gameweek", flag="current"
    ).select(*SCOPE, "gameweek", "load_id")


# -- fixture upserts -------------------------------------------------------------


def maintain_fixture_state(docs_stream: DataFrame, fixture_feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Upsert matches of landed documents into the match table by fixture id.

    The provider's table is stored once as the initial versions. Each batch
    quarantines invalid documents and stores the matches of the valid ones. The
    current table is the newest version per fixture (greatest numeric load id,
    landed before table rows on a tie), merged on read with the same grouped
    `max_by` as the batch upsert, so a late document with an older load id never
    wins and a document seen twice changes nothing.
    """
    from snapform.jobs.ingest import current_fixtures, fixture_versions

    spark = docs_stream.sparkSession
    no_docs = payloads.parsed(spark.createDataFrame([], docs_stream.schema))
    initial = fixture_versions(fixture_feed, no_docs).withColumn("batch_id", F.lit(-1).cast("bigint"))
    if not wh.complete("stream", "fixture_versions"):
        wh.write_log(initial, "stream", "fixture_versions", ["batch_id"])
    no_feed = fixture_feed.limit(0)

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = payloads.parsed(batch, "matches")
        bad = docs.where(~F.col("is_object")).select("payload_id", *SCOPE, "endpoint", "load_id", "body")
        tag = F.lit(batch_id).cast("bigint")
        wh.write_log(bad.withColumn("batch_id", tag), "quarantine", "matches", ["batch_id"])
        versions = fixture_versions(no_feed, docs).withColumn("batch_id", tag)
        wh.write_log(versions, "stream", "fixture_versions", ["batch_id"])

    run_available(docs_stream, wh, "fixtures", write)
    stored = wh.read("stream", "fixture_versions", initial.schema)
    return current_fixtures(stored.drop("batch_id"))


# -- team form --------------------------------------------------------------------


def maintain_team_form(match_stream: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep team form and schedule current as match rows arrive or change.

    Each batch stores its rows as new versions; a later batch's row for a fixture
    replaces earlier ones. The form of a team depends on all its matches of the
    season, so the batch recomputes the form of every scope whose matches it
    touched, over the current matches of those scopes only, and replaces those
    scopes' partitions of the form table. Untouched scopes keep their rows.
    """
    match_schema = T.StructType(
        [f for f in match_stream.schema.fields if f.name not in SCOPE]
        + [match_stream.schema[c] for c in SCOPE]
        + [T.StructField("batch_id", T.LongType())]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Partitioned by scope first, so reading the touched scopes prunes the
        # versions of all other scopes instead of scanning the whole history.
        wh.write_log(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     "stream", "match_versions", [*SCOPE, "batch_id"])
        touched = batch.select(*SCOPE).distinct()
        stored = wh.read("stream", "match_versions", match_schema).join(touched, list(SCOPE), "left_semi")
        newest = F.max_by(F.struct(*[c for c in stored.columns if c != "fixture_id"]),
                          F.struct(F.col("batch_id"), load_order(F.col("load_id"))))
        current = stored.groupBy("fixture_id").agg(newest.alias("v")).select("fixture_id", "v.*").drop("batch_id")
        form = team_plans.team_fixture_form(team_plans.reconcile_fixture_codes(current))
        wh.write_log(form, "stream", "team_form", list(SCOPE))

    run_available(match_stream, wh, "team_form", write)
    return wh.read("stream", "team_form").select(*SCOPE, *team_plans.TEAM_FORM_COLUMNS)


# -- player metrics ---------------------------------------------------------------


class StreamedSnapshots(RawTables):
    """The snapshot rows that streams have stored. A load may have arrived more than once; of
    equal rows one is read."""

    def __init__(self, wh: Warehouse, schemas: Mapping[str, T.StructType]):
        self.spark, self.wh, self.schemas = wh.spark, wh, schemas

    def read(self, name: str) -> DataFrame:
        rows = self.wh.read_or_empty("stream", name, self.schemas[name])
        return rows.dropDuplicates([*SCOPE, "load_id", "id"])


def maintain_player_metrics(snapshot_streams: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Keep the player metrics current as rows of the four snapshot tables land.

    Each stream stores its rows by scope and batch. Then the scopes that got any since their
    metrics were written are computed again from all their stored rows, which other scopes'
    rows are not read for, and replaced one by one. So the streams may be ahead of each other,
    loads may arrive late, twice or in pieces, and a run that stopped anywhere is caught up
    with by the next."""
    schemas = {name: stream.schema for name, stream in snapshot_streams.items()}
    for name, stream in snapshot_streams.items():
        def write(batch: DataFrame, batch_id: int, name: str = name) -> None:
            wh.write_log(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "stream", name, [*SCOPE, "batch_id"])

        run_available(stream, wh, name, write)

    arrived = [
        wh.read_or_empty("stream", name, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        .select(*SCOPE, F.lit(name).alias("source"), "batch_id").distinct()
        for name, schema in schemas.items()
    ]
    marks = reduce(DataFrame.unionByName, arrived).groupBy(*SCOPE).agg(content_mark("source", "batch_id").alias("mark"))
    stored = StreamedSnapshots(wh, schemas)
    table = ScopedTable(wh, "stream", "player_metrics")
    table.refresh(marks, lambda scopes: Models(wh.spark, raw=ScopesOf(stored, scopes)).player_metrics)
    return table.read(Models(wh.spark, raw=stored).player_metrics.schema)


# -- bootstrap documents ------------------------------------------------------------

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("items", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def maintain_bootstrap_tables(docs_stream: DataFrame, wh: Warehouse) -> DataFrame:
    """Route bootstrap documents into item and metadata tables as they land.

    Each batch quarantines invalid bodies and writes the routed items, the metadata and
    the per-document item counts of valid ones. A load's table is the one of the last
    document fetched (greatest payload id on a tie), the batch job's rule, picked on read, so neither arrival order nor a repeated delivery changes the result.
    Returns one row per load and table with its item count.
    """
    carry = (*SCOPE, "load_id", "fetched_at", "payload_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = payloads.parsed(batch, "bootstrap").persist()
        tag = F.lit(batch_id).cast("bigint")
        bad = docs.where(~F.col("is_object")).select("payload_id", *SCOPE, "endpoint", "load_id", "body")
        wh.write_log(bad.withColumn("batch_id", tag), "quarantine", "bootstrap", ["batch_id"])
        valid = docs.where(F.col("is_object"))
        wh.write_log(payloads.route_arrays(valid, carry).withColumn("batch_id", tag), "stream", "items", ["batch_id"])
        wh.write_log(payloads.route_metadata(valid, carry).withColumn("batch_id", tag), "stream", "metadata", ["batch_id"])
        wh.write_log(payloads.routed_counts(valid, carry).withColumn("batch_id", tag), "stream", "manifest", ["batch_id"])
        docs.unpersist()

    run_available(docs_stream, wh, "bootstrap", write)
    manifest = wh.read_or_empty("stream", "manifest", MANIFEST_SCHEMA)
    load = [*SCOPE, "load_id"]
    latest = manifest.groupBy(*load).agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    return (
        manifest.join(latest, [*load, "payload_id"], "left_semi")
        .dropDuplicates([*load, "payload_id", "table_name"])
        .select(*SCOPE, "load_id", "table_name", "items")
    )
