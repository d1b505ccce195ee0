"""Data-quality operators: duplicate keys, values that would fail a cast,
digests of row groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits, optional '.' and digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def non_decimal_values(df: DataFrame, cols: Sequence[str], carry: Sequence[Column]) -> DataFrame:
    """One row per (row, column) whose non-null text is not a plain decimal number,
    in long form (carry..., column_name, value)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return (
        df.select(*carry, F.inline(cells))
        .where(F.col("value").isNotNull() & ~F.col("value").rlike(DECIMAL_TEXT))
    )


# How `to_json` has to write values so that different ones give different texts.
EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """SHA-256, as hexadecimal text, of a row written as JSON. Names and quotes keep the values
    apart, and NULL differs from empty text."""
    def value(name: str) -> Column:
        floating = isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))
        return (F.col(name) + F.lit(0) if floating else F.col(name)).alias(name)  # -0.0 equals 0.0

    return F.sha2(F.to_json(F.struct(*[value(c) for c in cols]), EXACT_JSON), 256)


def multiset_digest(df: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Each group's row count (`rows`) and a digest of its multiset of rows (`digest`).

    The digest holds the sums of the eight 32-bit parts of the rows' SHA-256, so the order of
    rows does not matter and repeated rows count as often as they occur. Sums are formed where
    the rows are read: one row per group is shuffled, never the rows."""
    rows = df.select(*group, row_digest(df, cols).alias("_digest"))
    parts = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(8)]
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(part).alias(f"_sum{i}") for i, part in enumerate(parts)]
    ).select(*group, "rows", F.struct(*[f"_sum{i}" for i in range(8)]).alias("digest"))
