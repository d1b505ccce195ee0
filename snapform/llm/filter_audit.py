"""Shows how document filters take each other's work, over every order to apply them in.

A document is removed by the first filter it fails, so only the set of filters it fails
matters. For such a set, the orders in which a given step removes the document share a
beginning, and orders with the same beginning follow each other when all are sorted: they
are a range of ranks. So each set adds its number of documents where such a range begins and
takes it away where the range ends, and running sums over the ranks give the removals of
every order. The documents are counted once, whatever the number of orders.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, IntegerType, StructType

FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
INSIDE_A_CHARACTER = bytes(range(0x80, 0xC0))  # all bytes of a character but its first


def failed_rules(text: bytes) -> int:
    """Bits of the filters A to D that a text fails, read from its UTF-8 bytes.

    A: under 50 words. B: under 65 % of its words are different. C: over 5 % of its
    characters are capitals A to Z. D: it holds one of `#$%&*|`."""
    words = text.split()  # at ASCII white space, as these are bytes
    size, characters = len(text), len(text.translate(None, INSIDE_A_CHARACTER))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * (size - len(text.translate(None, CAPITALS))) > 5 * characters) << 2
        | (size > len(text.translate(None, SYMBOLS))) << 3
    )


@arrow_udf(StructType().add("failed", IntegerType()).add("digest", BinaryType()))
def examined(texts: pa.Array) -> pa.Array:
    """Failed filters and a digest of each text; a null text counts as an empty one."""
    rows = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array(map(failed_rules, rows), pa.int32()), pa.array((hashlib.sha256(t).digest() for t in rows), pa.binary())],
        ["failed", "digest"],
    )


def removal_ranges(filters: int) -> list[tuple[int, int, int, int]]:
    """(failed, step, start, end): the ranks of all orders, sorted by their letters, in which
    that step removes the documents that fail the set of filters `failed`."""
    out = []

    def walk(failed: int, passed: list[int], left: list[int], start: int) -> None:
        size = factorial(len(left) - 1)  # orders that go on with any one of those left
        for i, one in enumerate(left):
            at = start + i * size
            if failed >> one & 1:
                out.append((failed, len(passed) + 1, at, at + size))
            else:
                walk(failed, [*passed, one], left[:i] + left[i + 1 :], at)

    for failed in range(1, 1 << filters):
        walk(failed, [], list(range(filters)), 0)
    return out


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`part`, `failed` (bits of all five filters) and how many documents: `docs`, `good` and
    `toxic`. E: the text equals that of a smaller doc_id.

    Copies meet only as a smallest id per text, found by partial aggregation, and each
    document then looks for its own id, so a text with many copies makes no large group."""
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), examined("text").alias("x")
    ).select("doc_id", "part", "x.*").checkpoint()
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marks = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("is_good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("is_toxic"),
    )
    original = rows["doc_id"].eqNullSafe(first["first_id"]) & (rows["digest"] == first["first_digest"])
    copied = F.when(F.col("first_digest").isNull(), F.lit(1 << 4)).otherwise(F.lit(0))
    return (
        rows.join(first, original, "left").join(marks, F.col("doc_id") == F.col("label_id"), "left")
        .groupBy("part", F.col("failed").bitwiseOR(copied).alias("failed"))
        .agg(F.count("*").alias("docs"), F.sum(F.coalesce("is_good", F.lit(0))).alias("good"), F.sum(F.coalesce("is_toxic", F.lit(0))).alias("toxic"))
    )


def filter_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per `part`, `filter_order` and `step` from counts per set of failed filters,
    with `kept` (after the step), `removed` (by it), `redundant` (failing its filter but
    removed before), `unique_fails` (failing no other), `good_lost`, `toxic_lost` and
    `shapley` (removals of the step's filter over all orders)."""
    spark = counts.sparkSession
    n, orders = len(filters), ["".join(p) for p in permutations(filters)]
    counts = counts.checkpoint()  # one row per part and set of filters
    ranges = spark.createDataFrame(removal_ranges(n), "failed int, step int, start int, end int")
    hit = counts.join(F.broadcast(ranges), "failed")
    ends = F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))
    edges = hit.select("part", "step", "docs", "good", "toxic", F.inline(ends)).groupBy("part", "step", "rank").agg(
        *(F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("docs", "good", "toxic"))
    )

    def failing(which: Column) -> list[Column]:
        return [F.sum(F.when(which(i), F.col("docs")).otherwise(0)) for i in range(n)]

    parts = counts.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*failing(lambda i: F.col("failed").bitwiseAND(F.lit(1 << i)) != 0)).alias("failing"),
        F.array(*failing(lambda i: F.col("failed") == (1 << i))).alias("failing_alone"),
    )
    places = parts.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    along = Window.partitionBy("part", "step").orderBy("rank")
    order = F.array(*map(F.lit, orders))[F.col("rank")]
    removed = places.join(edges, ["part", "rank", "step"], "left").select(
        "part", "rank", "step", "total", "failing", "failing_alone", order.alias("filter_order"),
        *(F.sum(F.coalesce(c, F.lit(0))).over(along).alias(name) for c, name in (("docs", "removed"), ("good", "good_lost"), ("toxic", "toxic_lost"))),
    )
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    removed = removed.withColumn("own", F.instr(F.lit(filters), letter) - 1)
    return removed.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))).alias("kept"),
        "removed", (F.col("failing")[F.col("own")] - F.col("removed")).alias("redundant"),
        F.col("failing_alone")[F.col("own")].alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each of the 120 orders, per source of the documents.

    A null source is the part named by an empty string. A null text is empty. Documents
    without an id come after all others, so one of them is a copy if an id has its text, and
    rows that repeat an id are no copies of each other. Labels without an id or document
    count for nothing; an empty table of documents gives an empty result."""
    return filter_orders(failures(docs, labels))
