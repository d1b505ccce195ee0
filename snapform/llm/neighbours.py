"""Finds the nearest vectors by vantage-point trees, one for each shard of the table.

A tree splits its vectors again and again by their distance to one of them, the vantage
point. By the triangle inequality, a query's distance to that point bounds its distance to
each half from below, and a half that cannot hold anything nearer than what is found is left
out. Bounds may be multiplied by a factor above one, which leaves out more and may miss
neighbours; a factor of one finds them all.

Queries go in blocks, and every block meets every shard, so a task holds one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
ROWS_AT_ONCE = 256
LEAF_ROWS = 256
TRIED_POINTS = 8
#: Share by which bounds give way to rounding.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Squared distances by a matrix product: fast, right up to rounding."""
    found = (queries * queries).sum(1)[:, None] - 2 * (queries @ vectors.T) + (vectors * vectors).sum(1)
    return np.maximum(found, 0)


class Tree:
    """Vectors in the order of the leaves, and for each split the vantage point, the leaves on
    either side and the range of distances from the point to the vectors of that side."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.splits: list[tuple[int, int, int, float, float]] = []  # row, first leaf, end leaf, least, most
        self.ends = [0]
        dice = np.random.default_rng(len(ids))
        order = self._grow(vectors, np.arange(len(ids)), dice)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.splits = [(int(place[p]), a, b, least, most) for p, a, b, least, most in self.splits]
        self.ids, self.vectors = ids[order], vectors[order]

    def _grow(self, vectors: np.ndarray, rows: np.ndarray, dice: np.random.Generator) -> np.ndarray:
        if len(rows) <= LEAF_ROWS:
            self.ends.append(self.ends[-1] + len(rows))
            return rows
        tried = dice.choice(rows, min(TRIED_POINTS, len(rows)), replace=False)
        sample = dice.choice(rows, min(LEAF_ROWS, len(rows)), replace=False)
        point = tried[distances(vectors[tried], vectors[sample]).std(1).argmax()]
        away = np.sqrt(((vectors[rows] - vectors[point]) ** 2).sum(1))
        order, out = np.argsort(away, kind="stable"), []
        for half in np.array_split(order, 2):
            first = len(self.ends) - 1
            out.append(self._grow(vectors, rows[half], dice))
            self.splits.append((int(point), first, len(self.ends) - 1, float(away[half].min()), float(away[half].max())))
        return np.concatenate(out)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf a distance that no vector of the leaf is nearer than."""
        out = np.zeros((len(queries), len(self.ends) - 1))
        points = sorted({s[0] for s in self.splits})
        away = dict(zip(points, np.sqrt(distances(queries, self.vectors[points])).T, strict=True)) if points else {}
        for point, first, end, least, most in self.splits:
            far = np.maximum(least - away[point], away[point] - most)
            np.maximum(out[:, first:end], far[:, None], out=out[:, first:end])
        return out

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, distance) of the k nearest vectors of each query.

        The leaf that looks nearest comes first. Any other is left out for the queries whose
        bound, times the factor, lies beyond the k-th distance found so far."""
        slack = SLACK * (1 + (queries * queries).sum(1) + float((self.vectors * self.vectors).sum(1).max()))
        bound = np.maximum(self.bounds(queries) - np.sqrt(slack)[:, None], 0)
        home, leaves = bound.argmin(1), range(bound.shape[1])
        worst = np.full((len(queries), k), np.inf)  # squared distances of the k best, ascending
        found = []
        for leaf, wanted in chain(((i, home == i) for i in leaves), ((i, home != i) for i in leaves)):
            asks = np.flatnonzero(wanted & ((factor * bound[:, leaf]) ** 2 <= worst[:, -1] + slack))
            rows = np.arange(self.ends[leaf], self.ends[leaf + 1])
            near = distances(queries[asks], self.vectors[rows])
            near[ids[asks][:, None] == self.ids[rows]] = np.inf
            worst[asks] = np.sort(np.concatenate([worst[asks], near], 1), 1)[:, :k]
            a, b = np.nonzero((near <= worst[asks, -1:] + slack[asks, None]) & np.isfinite(near))
            found.append(self._nearest(queries, asks[a], rows[b], k))
        asks, rows, exact = self._nearest(queries, *(np.concatenate([x[i] for x in found]) for i in (0, 1)), k)
        return asks, self.ids[rows], exact

    def _nearest(self, queries: np.ndarray, asks: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of pairs of a query and a row, the k nearest of each query by exact distance and id."""
        exact = np.sqrt(((queries[asks] - self.vectors[rows]) ** 2).sum(1))
        order = np.lexsort((self.ids[rows], exact, asks))
        asks = asks[order]
        best = np.arange(len(asks)) - np.searchsorted(asks, asks) < k
        return asks[best], rows[order][best], exact[order][best]


TREE_ARROW = pa.schema([
    ("shard", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("ends", pa.list_(pa.int64())), ("splits", pa.binary())
])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def build_shards(vectors: DataFrame, shards: int) -> DataFrame:
    """One tree for each of so many equal shares of the rows `id`, `v`: its `shard` and the
    tree's parts. Every row is in one."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("id").to_numpy(zero_copy_only=False), _matrix(b.column("v"))) for b in batches if b.num_rows]
        if parts:
            tree = Tree(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            row = {
                "shard": TaskContext.get().partitionId(), "ids": tree.ids.tobytes(), "vectors": tree.vectors.tobytes(),
                "ends": tree.ends, "splits": np.array(tree.splits, np.float64).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], TREE_ARROW)

    return vectors.repartition(shards).mapInArrow(build, "shard int, ids binary, vectors binary, ends array<long>, splits binary")


def stored_tree(row: dict) -> Tree:
    """A tree from its stored parts."""
    tree = object.__new__(Tree)
    tree.ids = np.frombuffer(row["ids"], np.int64)
    tree.vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(tree.ids), -1)
    tree.ends = row["ends"]
    tree.splits = [(int(p), int(a), int(b), x, y) for p, a, b, x, y in np.frombuffer(row["splits"], np.float64).reshape(-1, 5).tolist()]
    return tree


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` (Euclidean distance) of the k nearest
    rows of `vectors` to each of the `queries`; both have `vec_id` and `embedding`.

    Equally near rows come by id. Rows with a query's id are never its neighbours. Without an
    id, or with a vector that is null, empty, zero or holds a null or non-finite component, a
    row takes no part; nor does one whose vector has not the usual length, that of most rows.
    Repeated rows are neighbours each; of several queries with one id the smallest vector
    asks. Fewer than k candidates are all listed; without any the result is empty."""
    def prepared(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return kept.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))

    rows, asked = prepared(vectors), prepared(queries)
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").take(2)
    size, count = (sizes[0]["size"], sizes[0]["count"]) if sizes else (0, 0)
    shards = max(1, -(-count // shard_rows))
    trees = build_shards(rows.where(F.size("v") == size), shards).checkpoint()

    # Each block of queries is sent to every shard, and each shard to every block.
    asked = asked.where(F.size("v") == size).groupBy("id").agg(F.min("v").alias("v")).checkpoint()
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def meet(tree_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if tree_rows.num_rows and query_rows.num_rows:
            tree = stored_tree(tree_rows.to_pylist()[0])
            for part in query_rows.to_batches(ROWS_AT_ONCE):
                ids = part.column("id").to_numpy()
                asks, near, exact = tree.search(ids, _matrix(part.column("v")), k, factor)
                found.append((ids[asks], near, exact))
        return pa.table([np.concatenate([x[i] for x in found]) for i in range(3)], ["query_id", "vec_id", "score"])

    found = trees.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        meet, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
