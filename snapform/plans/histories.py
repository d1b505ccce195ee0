"""Histories over all loads: how teams are re-rated from load to load, the periods in which a
player's state stays the same, and how matches were rescheduled and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.functions.numeric import load_order
from snapform.plans.staging import TEAM_RATINGS, typed_teams
from snapform.sources import payloads

# A player's state: (snapshot column, name, type).
STATE_FIELDS = (
    ("team", "team_id", "int"),
    ("element_type", "position_id", "int"),
    ("status", "status", "string"),
    ("now_cost", "cost", "int"),
    ("chance_of_playing_next_round", "availability_next", "int"),
)


def team_strength_drift(team_snapshots: DataFrame) -> DataFrame:
    """Per team and load, the change of each strength rating since the load before it
    that holds the team (NULL on the team's first load), whatever order loads arrived in."""
    w = Window.partitionBy(*SCOPE, "team_id").orderBy(load_order(F.col("load_id")))
    changes = {f"{name}_change": F.col(name) - F.lag(name).over(w) for name in TEAM_RATINGS}
    out = typed_teams(team_snapshots, "load_id").withColumns(
        {"previous_load_id": F.lag("load_id").over(w), **changes}
    )
    moved = F.lit(False)
    for name in changes:
        moved = moved | F.coalesce(F.col(name) != 0, F.lit(False))
    return out.select(*SCOPE, "load_id", "team_id", "team_abbreviation", "previous_load_id", *changes,
                      moved.alias("rerated"))


def player_state_history(player_snapshots: DataFrame) -> DataFrame:
    """One row per player and longest run of the scope's consecutive loads that hold the
    player in the same state; a load without the player ends the run.

    Loads are numbered once per scope (a window over one row per load). The rows are
    shuffled once by player; finding the runs and grouping them reuse that exchange."""
    loads = player_snapshots.select(*SCOPE, "load_id").distinct()
    in_scope = Window.partitionBy(*SCOPE)
    numbered = loads.withColumns(
        {
            "n": F.row_number().over(in_scope.orderBy(load_order(F.col("load_id")))),
            "n_loads": F.count(F.lit(1)).over(in_scope),
        }
    )
    state = [name for _, name, _ in STATE_FIELDS]
    rows = player_snapshots.select(
        *SCOPE, "load_id", F.col("id").cast("bigint").alias("player_id"),
        *[F.col(source).cast(typ).alias(name) for source, name, typ in STATE_FIELDS],
    ).join(numbered, [*SCOPE, "load_id"])
    player = Window.partitionBy(*SCOPE, "player_id").orderBy("n")
    before = F.lag(F.struct("n", *state)).over(player)
    same = F.lit(True)
    for name in state:
        same = same & F.col(name).eqNullSafe(F.col("before")[name])
    # Repeated rows of a load continue the run they repeat.
    follows = same & (F.col("n") - F.col("before")["n"] <= 1)
    runs = rows.withColumn("before", before).withColumn(
        "run", F.count_if(~F.coalesce(follows, F.lit(False))).over(player.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*SCOPE, "player_id", "run").agg(
        F.min_by("load_id", "n").alias("first_load_id"),
        F.max_by("load_id", "n").alias("last_load_id"),
        (F.max("n") - F.min("n") + 1).cast("int").alias("loads"),
        *[F.first(name).alias(name) for name in state],
        (F.max("n") == F.max("n_loads")).alias("is_open"),
    ).select(*SCOPE, "player_id", "first_load_id", "last_load_id", "loads", "team_id", "position_id", "status", "cost",
             "availability_next", "is_open")


# A match's state in a document: (name, path, type).
MATCH_STATE = (
    ("matchday", "$.matchday", "int"),
    ("utc_date", "$.utcDate", "string"),
    ("status", "$.status", "string"),
    ("home_goals", "$.score.fullTime.home", "int"),
    ("away_goals", "$.score.fullTime.away", "int"),
)


def match_change_history(archive: DataFrame) -> DataFrame:
    """One row per match and longest run of a scope's archived match documents that show it in
    the same state, with marks where it was rescheduled or its result corrected.

    Of several documents of a load the last delivered counts; documents without the match are
    skipped. Only the matches leave a document, and each match is followed by itself."""
    docs = payloads.parsed(archive, "matches").select(
        *SCOPE, "load_id", "fetched_at", F.col("delivery_id").alias("payload_id"), "is_object",
        payloads.as_array(F.col("doc"), "$.matches").alias("matches"),
    ).where("matches is not null")
    shown = payloads.newest_document_per_load(docs).select(*SCOPE, "load_id", F.explode("matches").alias("m"))
    state = [name for name, _, _ in MATCH_STATE]
    rows = shown.select(
        *SCOPE, "load_id", F.variant_get("m", "$.id", "bigint").alias("fixture_id"),
        *[F.variant_get("m", path, typ).alias(name) for name, path, typ in MATCH_STATE],
    )
    match = Window.partitionBy(*SCOPE, "fixture_id")
    in_order = match.orderBy(load_order(F.col("load_id")))
    changed = ~F.struct(*state).eqNullSafe(F.lag(F.struct(*state)).over(in_order))
    runs = rows.withColumn("changed", changed).withColumn(
        "run", F.count_if("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(*SCOPE, "fixture_id", "run", *state).agg(
        F.min_by("load_id", load_order(F.col("load_id"))).alias("first_load_id"),
        F.max_by("load_id", load_order(F.col("load_id"))).alias("last_load_id"),
    )
    before = runs.withColumn("before", F.lag(F.struct(*state)).over(match.orderBy("run")))

    def differs(*names: str):
        return ~F.struct(*names).eqNullSafe(F.struct(*[F.col("before")[n] for n in names]))

    known = F.col("before").isNotNull()
    both_finished = F.coalesce((F.col("status") == "FINISHED") & (F.col("before")["status"] == "FINISHED"), F.lit(False))
    return before.select(
        *SCOPE, "fixture_id", "first_load_id", "last_load_id", *state,
        (known & differs("matchday", "utc_date")).alias("rescheduled"),
        (known & both_finished & differs("home_goals", "away_goals")).alias("result_corrected"),
    )
