"""Clusters integer vectors around moving centroids, looking again only at vectors whose
nearest centroid may have changed.

Vectors lie in blocks. For each cluster a block keeps a heap of its vectors' gaps: how
much farther the second nearest centroid is than the nearest. When centroids move, a gap
shrinks by no more than the cluster's own move and the largest move of any other. These
drifts add up per cluster, and a gap enters the heap raised by the drift so far, so the
vectors to look at are those at the top of the heap that lie below the drift of now. Only
they are compared with all centroids again.

Each block also keeps the sums of its clusters, so a round adds up sums, not vectors, and
only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components from here on, in either direction, would not leave squared distances exact.
LARGEST = 1 << 28
#: Below this, sums of products are exact in floating point, which is faster.
EXACT_AS_FLOAT = 1 << 22
#: Share by which bounds are widened against rounding.
SLACK = 1e-9

BLOCK_TYPE = "ids array<long>, vectors binary, cluster binary, keys binary, members binary, ends array<int>, sums binary, counts array<long>"
BLOCK_ARROW = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("cluster", pa.binary()), ("keys", pa.binary()),
    ("members", pa.binary()), ("ends", pa.list_(pa.int32())), ("sums", pa.binary()), ("counts", pa.list_(pa.int64())),
])


def scaled(vector: Column, size: int, scale: int) -> Column:
    """floor(scale * x) of each component as longs; null unless the vector has exactly `size`
    components, all of them finite and small enough for exact distances."""
    numbers = F.transform(vector, lambda x: x.cast("double") * F.lit(float(scale)))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float(LARGEST))))
    return F.when((F.size(vector) == size) & usable, F.transform(numbers, lambda x: F.floor(x).cast("long")))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if largest < EXACT_AS_FLOAT else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


class Block:
    """Some vectors, each in the heap of its cluster, and the sums of the clusters."""

    def __init__(self, ids: list, vectors: np.ndarray, clusters: int):
        self.ids, self.vectors = ids, vectors
        self.cluster = np.full(len(vectors), -1, np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        self.sums = np.zeros((clusters, vectors.shape[1]), np.int64)
        self.counts = np.zeros(clusters, np.int64)

    def assign(self, rows: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Compares vectors with all centroids and puts each into the heap of the nearest;
        of equally near ones that with the smallest number."""
        squares = squared_distances(self.vectors[rows], centroids)
        nearest = squares.argmin(1)
        near = np.sqrt(squares[np.arange(len(rows)), nearest].astype(float))
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        second = np.sqrt(squares.min(1).astype(float))  # without another centroid it stays far beyond all moves
        keys = second - near - SLACK * (1 + second + near) + drift[nearest]
        for row, to, key in zip(rows.tolist(), nearest.tolist(), keys.tolist(), strict=True):
            heappush(self.heaps[to], (key, row))
        before = self.cluster[rows]
        moved = before != nearest
        old = moved & (before >= 0)
        np.subtract.at(self.sums, before[old], self.vectors[rows[old]])
        np.subtract.at(self.counts, before[old], 1)
        np.add.at(self.sums, nearest[moved], self.vectors[rows[moved]])
        np.add.at(self.counts, nearest[moved], 1)
        self.cluster[rows] = nearest

    def follow(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Assigns again the vectors whose gap is used up by the drift, and says how many."""
        expired = []
        for heap, reached in zip(self.heaps, drift.tolist(), strict=True):
            while heap and heap[0][0] <= reached:
                expired.append(heappop(heap)[1])
        if expired:
            self.assign(np.array(expired), centroids, drift)
        return len(expired)

    def pack(self) -> pa.RecordBatch:
        flat = [pair for heap in self.heaps for pair in heap]
        columns = {
            "ids": self.ids, "vectors": self.vectors.astype("<i4").tobytes(), "cluster": self.cluster.astype("<i4").tobytes(),
            "keys": np.array([k for k, _ in flat], "<f8").tobytes(), "members": np.array([r for _, r in flat], "<i4").tobytes(),
            "ends": np.cumsum([len(h) for h in self.heaps]).tolist(), "sums": self.sums.astype("<i8").tobytes(),
            "counts": self.counts.tolist(),
        }
        return pa.RecordBatch.from_pylist([columns], BLOCK_ARROW)

    @staticmethod
    def unpack(row: dict) -> Block:
        clusters = len(row["counts"])
        block = Block(row["ids"], np.frombuffer(row["vectors"], "<i4").reshape(len(row["ids"]), -1).astype(np.int64), clusters)
        block.cluster = np.frombuffer(row["cluster"], "<i4").copy()
        pairs = list(zip(np.frombuffer(row["keys"], "<f8").tolist(), np.frombuffer(row["members"], "<i4").tolist(), strict=True))
        block.heaps = [pairs[a:b] for a, b in zip([0, *row["ends"]], row["ends"], strict=False)]
        block.sums = np.frombuffer(row["sums"], "<i8").reshape(clusters, -1).copy()
        block.counts = np.array(row["counts"], np.int64)
        return block


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each holds a whole block."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def first_blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The rows `id`, `v` in blocks, every vector assigned to its nearest centroid."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = np.asarray(batch.column("v").flatten()).reshape(batch.num_rows, -1)
                block = Block(batch.column("id").to_pylist(), numbers, len(centroids))
                block.assign(np.arange(batch.num_rows), centroids, np.zeros(len(centroids)))
                yield block.pack()

    return vectors.mapInArrow(build, BLOCK_TYPE)


def followed(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks after the centroids moved; `drift` sums up the moves of all rounds."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block.unpack(row)
            block.follow(centroids, drift)
            yield block.pack()

    return blocks.mapInArrow(update, BLOCK_TYPE)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors, component by
    component; one without vectors stays. Sums are added up per cluster and component."""
    size = centroids.shape[1]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            sums = np.frombuffer(row["sums"], "<i8")
            numbers = np.arange(len(sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers // size), pa.array(numbers % size), pa.array(sums), pa.array(np.repeat(row["counts"], size))],
                ["cluster", "component", "total", "members"],
            )

    found = blocks.select("sums", "counts").mapInArrow(parts, "cluster long, component long, total long, members long")
    sums = found.groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")
    )
    moved = centroids.copy()
    for r in sums.where("members > 0").collect():  # one row per centroid and component at most
        moved[r["cluster"], r["component"]] = int(r["total"]) // r["members"]
    return moved


def with_moves(drift: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The drift of each cluster raised by its own move and the largest of any other."""
    moves = np.sqrt(((after - before).astype(float) ** 2).sum(1))
    others = np.array([max([0.0, *np.delete(moves, i)]) for i in range(len(moves))])
    return drift + (moves + others) * (1 + SLACK)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in this order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "v").limit(clusters).collect()
    return np.array([r["v"] for r in rows], np.int64)


def cluster_vectors(
    rows: DataFrame, id_column: str, vector_column: str, size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """`id`, `cluster` and `distance` (squared, to the final centroid) of every vector, with
    `centroid`, the components of that centroid.

    A component x counts as floor(scale * x). Centroids start as the vectors with the
    smallest hashes; each of the rounds assigns all vectors and then moves the centroids,
    and the vectors are assigned once more at the end.

    Rows whose vector is null, has another size, or holds a null, non-finite or huge
    component (`LARGEST` after scaling) are left out. Repeated rows each count. With fewer
    vectors than clusters every vector starts one; an empty table gives an empty result."""
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), scaled(F.col(vector_column), size, scale).alias("v")).where("v is not null")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("v").alias("centroid"))
    drift = np.zeros(len(centroids))
    blocks = first_blocks(vectors, centroids).checkpoint()
    for _ in range(rounds):
        moved = moved_centroids(blocks, centroids)
        drift = with_moves(drift, centroids, moved)
        centroids = moved
        blocks = followed(blocks, centroids, drift).checkpoint()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            vectors = np.frombuffer(row["vectors"], "<i4").reshape(len(row["ids"]), -1).astype(np.int64)
            cluster = np.frombuffer(row["cluster"], "<i4")
            distance = ((vectors - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"]
            )

    found = blocks.select("ids", "vectors", "cluster").mapInArrow(members, "id long, cluster int, distance long")
    final = F.array(*(F.array(*(F.lit(x).cast("long") for x in c)) for c in centroids.tolist()))
    return found.select("id", "cluster", "distance", final[F.col("cluster")].alias("centroid"))

