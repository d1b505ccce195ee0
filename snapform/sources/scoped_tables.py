"""Derived tables whose competition-seasons are replaced one at a time.

Every scope's rows lie in a folder of their own for each version. A list of versions, to
which a scope's new version is added after its rows are written, says which one counts. So a
scope is read either as it was or as it is now, the files of other scopes are never touched,
and a write that stopped is repeated under the same version.

Beside the version the list keeps a mark of the input that the rows were made from. A scope
whose input has the same mark is up to date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform import SCOPE
from snapform.sources.warehouse import Warehouse

VERSIONS = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("mark", T.StringType()),
        T.StructField("version", T.IntegerType()),
    ]
)


def content_mark(*columns: str | Column) -> Column:
    """A mark of a group's rows, whatever their order: their number and a sum of hashes."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))


class ScopedTable:
    """One derived table of a warehouse."""

    def __init__(self, wh: Warehouse, layer: str, name: str):
        self.wh, self.layer, self.name = wh, layer, name

    def versions(self) -> DataFrame:
        """(scope, mark, version) of every scope's rows that count."""
        all_versions = self.wh.read_or_empty(self.layer, f"{self.name}_versions", VERSIONS)
        newest = F.max_by(F.struct("mark", "version"), "version").alias("v")
        return all_versions.groupBy(*SCOPE).agg(newest).select(*SCOPE, "v.*")

    def refresh(self, marks: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Brings the table up to date with its input and returns the scopes that changed.

        `marks` has a `mark` of the input of every scope; `build` makes the rows of the scopes
        it is given. It is called once, with the scopes that are new or have another mark."""
        before = self.versions().select(*SCOPE, F.col("mark").alias("before"), "version")
        changed = marks.join(before, list(SCOPE), "left").where(~F.col("mark").eqNullSafe(F.col("before")))
        changed = changed.select(*SCOPE, "mark").checkpoint()  # one row per scope
        if not changed.isEmpty():
            last = before.agg(F.max("version")).first()[0] or 0
            version = F.lit(last + 1).alias("version")
            rows = build(changed.select(*SCOPE)).select("*", version)
            self.wh.write_log(rows, self.layer, self.name, [*SCOPE, "version"])
            self.wh.write_log(changed.select(*SCOPE, "mark", version), self.layer, f"{self.name}_versions", ["version"])
        return changed.select(*SCOPE)

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows that count. `schema` is that of the rows, scope included."""
        stored = T.StructType([*schema.fields, VERSIONS["version"]])
        rows = self.wh.read_or_empty(self.layer, self.name, stored)
        return rows.join(self.versions(), [*SCOPE, "version"], "left_semi").select(*schema.names)
