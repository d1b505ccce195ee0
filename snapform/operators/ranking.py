"""Skew-safe ranking: top-k per group and rank by strictly greater values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    tiebreak: Sequence[str],
    k: int,
    rank_name: str = "rank",
    salts: int = 32,
) -> DataFrame:
    """The first k rows of each group under a total order, numbered 1..k.

    Two phases keep a hot group from landing in one task: rows are first split
    into `salts` sub-groups by a hash of the tie-break key and cut to k rows per
    sub-group, then the at most k * salts survivors of a group are ranked. The
    result is exact because the global top k lies within the union of the
    sub-group top k's.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(w2))
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_r1")
    )


def rank_by_greater(df: DataFrame, group: Sequence[str], value: str, rank_name: str = "rank") -> DataFrame:
    """Adds rank = 1 + number of rows of the group with a strictly greater value.

    NaN counts as greater than every number and equal values tie. Rows are first
    reduced to (group, value, count) with a map-side partial count, so the window
    runs over distinct values only and a hot group's duplicates never reach it.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    ranked = counts.select(
        *group,
        F.col(value).alias("_v"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .cast("int")
        .alias(rank_name),
    )
    cond = [df[g].eqNullSafe(ranked[g]) for g in group] + [df[value].eqNullSafe(ranked["_v"])]
    return df.join(ranked, cond, "left").select(df["*"], ranked[rank_name])
