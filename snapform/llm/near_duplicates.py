"""Groups documents whose SimHash fingerprints differ in few bits.

A fingerprint takes the majority of each bit over the hashes of all word shingles. The
search is a pigeonhole one: a fingerprint is split into more blocks than bits may
differ, so two close ones agree in at least `BLOCKS - max_bits` whole blocks. Distinct
fingerprints are joined on every such choice of blocks and the bits then counted.
A bucket of any size is compared in bounded pieces, each of which reports a spanning
forest of its links and never its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructType

from snapform.llm.components import connected_components

SEED = 42
BLOCKS = 6
PIECE = 4096
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as an unsigned number; zero if it has no word.

    Words are split at ASCII white space after lower-casing A to Z; a text shorter than
    a shingle is one shingle. A bit is set if it is set in over half of the hashes."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + size - 1]
        hashes = np.array([digest(join(s), SEED) for s in zip(*(part[i:] for i in range(size)))], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprints of a text column, as longs of the same bits."""

    @arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64), pa.int64())

    return simhash(text)


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs within `max_bits` would connect."""
    left, links = values.view(np.uint64), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            if close.any():
                links += [(one, x) for x in left[close]]
                reached += list(left[close])
                left = left[~close]
    return links


def close_links(max_bits: int):
    @arrow_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
    def links(buckets: pa.Array) -> pa.Array:
        out, ends = [0], []
        for bucket in buckets:
            ends += spanning_links(np.array(bucket.values, np.int64), max_bits)
            out.append(len(ends))
        flat = np.array(ends, np.uint64).reshape(-1, 2).view(np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(out, pa.int32()), pairs)

    return links


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of `blocks - max_bits` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(own, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_between(prints: DataFrame, max_bits: int, blocks: int = BLOCKS, piece: int = PIECE) -> DataFrame:
    """Links `a`, `b` that connect all distinct values of `print` within `max_bits`.

    A bucket larger than `piece` is cut into parts by hash, and every two parts meet in
    a group of their own, so no task holds more than two parts."""
    keys = prints.select(
        "print",
        F.explode(
            F.array(*(
                F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                for i, m in enumerate(block_masks(max_bits, blocks))
            ))
        ).alias("key"),
    ).select("print", "key.choice", "key.bits").repartition("choice", "bits")
    shared = keys.groupBy("choice", "bits").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / piece).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    grouped = (
        keys.join(shared, ["choice", "bits"])
        .select("print", "choice", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )
    return grouped.select(F.explode(close_links(max_bits)("prints")).alias("link")).select("link.a", "link.b").distinct()


def grouped_prints(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """`print`, `first` (the smallest among its rows) and `component` of every distinct
    fingerprint `print`; a component is named by one of its fingerprints."""
    own = rows.groupBy("print").agg(F.min(first).alias("first")).checkpoint()
    reached = connected_components(links_between(own, max_bits))
    return own.join(reached.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`doc_id`, `print` (the fingerprint's bits as a long) and `component_id`, the
    smallest doc_id that can be reached over links, for every row of `docs`.

    Null, empty and wordless texts have fingerprint zero and link like any other.
    Repeated rows give repeated results; an empty table gives an empty result."""
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    groups = grouped_prints(prints, F.col("doc_id"), max_bits)
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of `docs` from each group of near duplicates: that with the smallest
    doc_id, where null comes last.

    Rows are told apart by doc_id and text, so an id may repeat or be null."""
    text_hash = F.xxhash64("text")
    rows = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    chosen = grouped_prints(rows, order, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]) & (text_hash == chosen["chosen_hash"]), "left_semi")
    repeated = rows.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
