"""Numeric helpers that pin down division, rounding and load-id ordering.

Spark's ANSI division raises on a zero divisor and `try_divide` returns NULL,
but the metrics here are defined with IEEE results: x/0 is a signed infinity
and 0/0 is NaN. Casting a double to int truncates in Spark while the metrics
round half to even. Load ids are epoch seconds written as text with a fraction
and must be ordered by their numeric value without losing digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Load ids carry up to 10 integer and 7+ fractional digits; a double would
# merge ids that differ only in the last fractional digits.
LOAD_ID_DECIMAL = "decimal(38,12)"


def div(a: Column, b: Column) -> Column:
    """IEEE division on doubles: x/0 -> +-inf, 0/0 -> NaN, NULL stays NULL."""
    a = a.cast("double")
    b = b.cast("double")
    return F.when(b == 0, a * F.lit(_INF)).otherwise(a / b)


def round_half_even_int(x: Column) -> Column:
    """Round a double to the nearest int, halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(x, 0).cast("int")


def load_number(load_id: Column) -> Column:
    """Exact numeric value of a load id text."""
    return load_id.cast(LOAD_ID_DECIMAL)


def load_order(load_id: Column) -> Column:
    """Sort key for load ids: numeric value first, then the text to break ties."""
    return F.struct(load_number(load_id).alias("n"), load_id.alias("t"))


def strict_float(c: Column, name: str) -> Column:
    """Cast decimal text to a 32-bit float; a value that does not parse fails the job
    with an error naming the column."""
    parsed = c.try_cast("float")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot cast column {name} to float: value "), c)),
    ).otherwise(parsed)
