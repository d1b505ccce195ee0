"""Token counts of documents that stay right under edits without counting anew.

A document's text is cut into leaves of some hundred characters, at places where the
tokenizer splits whatever stands around: a space between two characters that are not
white space. A segment tree over the leaves holds sums of characters and of tokens.
An edit finds its leaves by walking down the character sums. They are encoded again,
with the neighbour if the edit comes close to the border between them, and only the
sums above them change.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

LEAF_CHARS = 256
BORDER = re.compile(r"(?<=\S) (?=\S)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = StructType().add("chars", ArrayType(IntegerType())).add("tokens", ArrayType(IntegerType()))
UPDATED = StructType().add("text", StringType()).add("tree", TREE).add("encoded_chars", LongType())


@lru_cache(maxsize=2)
def encoding(rank_file: str):
    """Byte-pair encoding of a file with one base64 token and its rank per line."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def leaves_of(text: str) -> list[str]:
    out, at = [], 0
    while (found := BORDER.search(text, at + LEAF_CHARS)) is not None:
        out.append(text[at : found.start()])
        at = found.start()
    return [*out, text[at:]]


def tree_of(values: list[int]) -> np.ndarray:
    """Sums over a complete binary tree as an array: node i stands over 2i and 2i + 1,
    leaves fill the second half, node 0 is unused."""
    half = 1 << max(len(values) - 1, 0).bit_length()
    tree = np.zeros(2 * half, np.int64)
    tree[half : half + len(values)] = values
    while half > 1:
        tree[half // 2 : half] = tree[half : 2 * half].reshape(-1, 2).sum(axis=1)
        half //= 2
    return tree


def put(tree: np.ndarray, leaf: int, value: int) -> None:
    """Sets a leaf and adds the change to every sum above it."""
    node = leaf + len(tree) // 2
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def leaf_at(tree: np.ndarray, char: int) -> tuple[int, int]:
    """The leaf that holds a character, and where it starts; the last leaf with text for
    the end of the text."""
    char, half, node, start = min(char, int(tree[1]) - 1), len(tree) // 2, 1, 0
    while node < half:
        node *= 2
        if char >= start + tree[node]:
            start += int(tree[node])
            node += 1
    return node - half, start


def edit(text: str, chars: np.ndarray, tokens: np.ndarray, start: int, end: int, new: str, encode) -> tuple[str, int]:
    """Replaces text[start:end] and updates both trees in place; returns the new text and
    the number of characters encoded again.

    A border between leaves holds as long as the characters next to it stay, so the
    region takes in the leaves of the two characters around the edit."""
    first, from_ = leaf_at(chars, max(start - 2, 0)) if text else (0, 0)
    last, last_from = leaf_at(chars, end + 1) if text else (0, 0)
    to = last_from + int(chars[last + len(chars) // 2])
    region = text[from_:start] + new + text[end:to]
    for leaf in range(first, last + 1):  # the first leaf takes the region, the others are empty from now on
        put(chars, leaf, len(region) if leaf == first else 0)
        put(tokens, leaf, len(encode(region)) if leaf == first else 0)
    return text[:from_] + region + text[to:], len(region)


def _trees(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([r[i].tolist() for r in rows], kind) for i in (0, 1)], ["chars", "tokens"])


def with_token_trees(docs: DataFrame, rank_file: str) -> DataFrame:
    """`docs` with a column `tree`; a null text has the tree of an empty one."""

    @arrow_udf(TREE)
    def built(texts: pa.Array) -> pa.Array:
        encode, rows = encoding(rank_file).encode_ordinary, []
        for text in texts:
            leaves = leaves_of(text.as_py() or "")
            rows.append((tree_of([len(x) for x in leaves]), tree_of([len(encode(x)) for x in leaves])))
        return _trees(rows)

    return docs.withColumn("tree", built("text"))


def n_tokens(tree: str = "tree"):
    """Tokens of the whole text: the sum at the root."""
    return F.get(F.col(f"{tree}.tokens"), 1).cast("long")


def apply_edits(state: DataFrame, edits: DataFrame, rank_file: str) -> DataFrame:
    """`state` (doc_id, text, tree) after its edits, with `encoded_chars`, the characters
    that were encoded again.

    edits: doc_id, start, end and replacement, in characters of the text as it was. Those
    of one document must not overlap, so there are no more than the text has places;
    equal edits count once, ranges beyond the text are cut to it, and where two start at
    one place the shorter goes first. Edits of unknown documents change nothing. A null
    replacement deletes."""
    own = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", F.coalesce("replacement", F.lit("")).alias("new")))).alias("edits")
    )

    @arrow_udf(UPDATED)
    def updated(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encode, out = encoding(rank_file).encode_ordinary, []
        for text, tree, changed in zip(texts, trees, changes, strict=True):
            text, changed, encoded = text.as_py(), changed.as_py() or [], 0
            chars, tokens = (np.array(tree[k].values, np.int64) for k in ("chars", "tokens"))
            for x in reversed(changed):  # from the end, so that earlier places still hold
                text = text or ""
                start = min(max(x["start"], 0), len(text))
                text, n = edit(text, chars, tokens, start, min(max(x["end"], start), len(text)), x["new"], encode)
                encoded += n
            out.append((text, (chars, tokens), encoded))
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in out], pa.string()), _trees([x[1] for x in out]), pa.array([x[2] for x in out], pa.int64())],
            ["text", "tree", "encoded_chars"],
        )

    return state.select("doc_id", "text", "tree").join(own, "doc_id", "left").select(
        "doc_id", updated("text", "tree", "edits").alias("u")
    ).select("doc_id", "u.*")
