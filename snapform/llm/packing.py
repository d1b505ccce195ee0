"""Packs tokenised documents into as few sequences of a fixed length as it can.

Which lengths go together depends only on how many pieces of each length there are, a
table of at most `capacity` rows. It is planned on the driver: for the largest length
left, the gap is filled exactly by one, two or three lengths that are still available,
and where no such combination exists by the largest length that fits. A combination is
used as often as its scarcest length allows. The pieces, wherever they are, then take
the places of the plan by their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from snapform.llm.word_tokens import WordEncoder

PIECE_TYPE = ArrayType(
    StructType().add("piece", IntegerType()).add("start", LongType()).add("length", LongType()).add("ids_crc32", LongType())
)
PIECES_PER_BUCKET = 20_000
WORD_BYTES = 192 << 20


def cut(text: Column, tokenizer_file: str, capacity: int, word_bytes: int) -> Column:
    """Pieces of each text's token ids with the closing id 0, cut every `capacity` ids."""

    @arrow_udf(PIECE_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        step = 4 * capacity
        out = []
        for ids in WordEncoder.of(tokenizer_file, word_bytes).encoded(texts.to_pylist()):
            ids += b"\0\0\0\0"
            out.append([
                {"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                for i, part in enumerate(ids[at : at + step] for at in range(0, len(ids), step))
            ])
        return pa.array(out, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())
        ])))

    return pieces(text)


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to `gap`, the largest first.

    left[i]: pieces of length i that are still available."""

    def single(gap: int) -> list[int] | None:
        return [gap] if left[gap] else None

    def pair(gap: int, most: int) -> list[int] | None:
        """Both at most `most`."""
        low, high = (gap + 1) // 2, min(gap - 1, most)
        if high < low:
            return None
        a = np.arange(high, low - 1, -1)
        found = a[(left[a] > 0) & (left[gap - a] > (a == gap - a))]
        return [int(found[0]), gap - int(found[0])] if len(found) else None

    if fill := single(gap) or pair(gap, gap):
        return fill
    for a in (np.flatnonzero(left[: gap - 1])[::-1]).tolist():
        if 3 * a < gap:
            break
        left[a] -= 1
        rest = pair(gap - a, a)
        left[a] += 1
        if rest:
            return [a, *rest]
    return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used; together all counts."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                fill = exact_fill(left, gap)
                if not fill:
                    fits = np.flatnonzero(left[: gap + 1])
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for x in fill:
                    left[x] -= 1
                chosen += fill
                gap -= sum(fill)
            need = Counter(chosen)
            more = min(int(left[x]) // n for x, n in need.items())
            for x, n in need.items():
                left[x] -= more * n
            out.append((chosen, more + 1))
    return out


def places(combinations: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) sorted by length and rank: the
    piece of this length with a rank from there on goes to the sequence as far on."""
    rank, rows, sequence = Counter(), [], 0
    for chosen, times in combinations:
        at = 0
        for length in chosen:
            rows.append((length, rank[length], sequence, at))
            rank[length] += times
            at += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def best_fit_pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, word_bytes: int = WORD_BYTES) -> DataFrame:
    """One row per piece of each document: `doc_id`, `piece`, `start`, `length`,
    `ids_crc32`, `sequence_id` and `offset`.

    Each Python worker remembers the ids of words in up to `word_bytes` of memory, also for
    tasks that follow; more memory saves time.

    A null or empty text is one piece that holds the closing id alone. Repeated rows are
    packed as often as they occur; an empty table gives an empty result."""
    pieces = docs.select("doc_id", F.explode(cut(F.col("text"), tokenizer_file, capacity, word_bytes)).alias("p"))
    pieces = pieces.select("doc_id", "p.*").checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    table = places(plan(counts, capacity))
    keys, width = table[:, 0], max([1, *counts.values()]) + 1
    starts = keys * width + table[:, 1]

    @arrow_udf(StructType().add("sequence_id", LongType()).add("offset", LongType()))
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = table[np.searchsorted(starts, length * width + rank, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"]
        )

    # Ranks within a length: numbered inside buckets, whose sizes are then added up.
    buckets = max(1, sum(counts.values()) // PIECES_PER_BUCKET)
    own = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int")
    spread = pieces.withColumn("bucket", own)
    before = spread.groupBy("length", "bucket").count().select(
        "length", "bucket",
        (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"),
    )
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = spread.withColumn("inside", inside).join(before, ["length", "bucket"])
    place = placed("length", F.col("before") + F.col("inside") - 1).alias("place")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", place).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*"
    )
