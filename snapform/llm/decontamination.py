"""Finds passages of benchmark items in documents.

The items' word windows form a hash set that is broadcast while it is small. The
windows of each document are looked up in it, and hits are verified word by word, since
different windows may share a hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 10
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words whose windows are looked up together; a long text is split into such parts.
PART = 256
#: Windows of items; more than this are joined by a shuffle in place of a broadcast.
MOST_BROADCAST = 2_000_000


def words_of(text: Column) -> Column:
    """Runs of letters a to z, digits and characters beyond ASCII, after lower-casing A
    to Z alone. A null text has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(low, F.lit("")), NOT_A_WORD), lambda w: w != "")


def windows(words: Column, size: Column | int) -> Column:
    """Hash of every window of so many words, in order; empty if there are fewer."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))), F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """`item_id`, `size`, `hash` and `item_words` of every window; an item shorter than
    a window is one window, one without words has none."""
    own = items.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    own = own.withColumn("size", F.least(F.size("w"), F.lit(window)))
    return own.select("item_id", "size", "w", F.posexplode(windows(F.col("w"), F.col("size"))).alias("at", "hash")).select(
        "item_id", "size", "hash", F.slice("w", F.col("at") + 1, F.col("size")).alias("item_words")
    )


def window_hits(texts: DataFrame, own: DataFrame, size: int, small: bool) -> DataFrame:
    """The windows of `texts` that equal an item window of so many words in `own`.

    Texts go in parts that share `size - 1` words with the next, so that no window takes its
    whole text along. Small item tables are broadcast, and only hits look at their words.
    Otherwise windows are shuffled, each with its own words alone."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)), F.lit(PART))
    parts = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, PART + size - 1).alias("own")))
    parts = texts.select("doc_id", "text_hash", F.explode(parts).alias("part")).select("doc_id", "text_hash", "part.*")
    found = parts.select("doc_id", "text_hash", "first", "own", F.posexplode(windows(F.col("own"), size)).alias("i", "hash"))
    found = found.select("doc_id", "text_hash", "own", "i", (F.col("first") + F.col("i")).alias("at"), "hash")
    words = F.slice("own", F.col("i") + 1, size)
    own = own.where(F.col("size") == size)
    if small:
        own = F.broadcast(own)
    else:
        found, words = found.select("doc_id", "text_hash", "at", "hash", words.alias("words")), F.col("words")
    return found.join(own, "hash").where(words == F.col("item_words")).select(
        "doc_id", "text_hash", "at", "size", "hash", "item_words"
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id` of every row of `docs` with `n_words`, `n_hit` (words inside any item window),
    `item_ids` (sorted as strings) and `spans` (first word and end of each hit passage).

    Documents are told apart by doc_id and text; rows that agree in both get the same
    result. Null texts have no words; without items nothing is hit."""
    own = item_windows(items, window).checkpoint()
    distinct = own.select("size", "hash", "item_words").distinct()
    small = own.count() <= MOST_BROADCAST
    sizes = [r["size"] for r in own.select("size").distinct().collect()]  # `window` values at most

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    looked_up = [window_hits(texts, distinct, size, small) for size in sizes]
    result = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    if not looked_up:
        none = {"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>"),
                "spans": F.array().cast("array<struct<start:int,end:int>>")}
        return result.withColumns(none).drop("text_hash")
    hits = reduce(DataFrame.unionAll, looked_up).distinct().checkpoint()
    key = ["doc_id", "text_hash"]

    # Words that a hit covers beyond all hits that start before it.
    before = Window.partitionBy(*key).orderBy("at", "size", "hash").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("at") + F.col("size")).over(before), F.lit(0))
    fresh = hits.withColumn("from", F.greatest(covered, F.col("at"))).withColumn("to", F.col("at") + F.col("size"))
    passages = fresh.where("to > from").groupBy(*key).agg(
        F.sum(F.col("to") - F.col("from")).alias("hit"),
        F.sort_array(F.collect_list(F.struct(F.col("from").alias("start"), F.col("to").alias("end")))).alias("found_spans"),
    )
    found = (
        hits.select(*key, "size", "hash", "item_words").distinct()
        .join(own, ["size", "hash", "item_words"])
        .groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("found_ids"))
    )
    marks = passages.join(found, key).select(
        F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), "hit", "found_spans", "found_ids"
    )
    met = result["doc_id"].eqNullSafe(marks["hit_doc"]) & (result["text_hash"] == marks["hit_text"])
    return result.join(marks, met, "left").select(
        result["doc_id"], "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("found_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("found_spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
