"""Quality rules for texts as a short-circuit cascade of column expressions.

Measures of a text (word, symbol and line counts, repeated five-word windows) are built
from Spark's own functions. Rules read measures; a text is kept if no rule fails. The
cascade stops at the first failing rule, so rules that reject much for little time come
first: their order is estimated on a sample of the documents.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_REPEATS = 50


@dataclass(frozen=True)
class Rule:
    """failing: true for a bad text, from the columns `text`, `words` and the measures."""

    name: str
    failing: Column


def let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. They are sorted by hash, those with an equal
    neighbour keep their positions, and each position adds the words that the next one
    does not cover."""
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda s: let(repeats(s), total))

    def repeats(s: Column) -> Column:
        same = F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def total(at: Column) -> Column:
        step = F.transform(at, lambda i, j: F.coalesce(F.least(F.get(at, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(found).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, `words` and the measures `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`. A null text has no words, symbols or lines."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text", words_of(F.col("text")).alias("words")).select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]", ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def default_rules() -> list[Rule]:
    """Rules on top of length and repetition: odd word lengths, symbols in place of
    words, repeated lines, words without letters and shouting."""
    def share(test) -> Column:
        return F.size(F.filter("words", test)) / F.greatest(F.size("words"), F.lit(1))

    return [
        Rule("mean_word_length", ~F.expr("word_chars between 2 * n_words and 15 * n_words")),
        Rule("symbols", F.expr("10 * n_symbols > 3 * n_words")),
        Rule("repeated_lines", F.expr("n_dup_lines > 2") & (10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n")))),
        Rule("without_letters", share(lambda w: w.rlike(r"\p{L}")) < 0.6),
        Rule("shouting", share(lambda w: w.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$")) > 0.7),
    ]


def ordered(rules: list[Rule], sample: DataFrame) -> list[Rule]:
    """The rules by rejected share per second, best first, as measured on a sample that
    has the columns of `measured`. The order changes the time taken, not the verdicts.

    Each row is judged many times over, and the time of a test that costs nothing is taken
    off, so that starting a job does not count as the cost of a rule."""
    sample = sample.persist()
    many = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def tried(failing: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return many.where(failing).count(), time.perf_counter() - began

    try:
        nothing = F.col("n_words") < 0
        tried(nothing)  # fills the cache
        start = tried(nothing)[1]
        gain = {}
        for rule in rules:
            failed, seconds = tried(rule.failing)
            gain[rule.name] = failed / max(seconds - start, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def first_failing(rules: list[Rule]) -> Column:
    """Name of the first rule that fails, or null. Later rules are not evaluated."""
    return F.coalesce(*(F.when(r.failing, r.name) for r in rules)) if rules else F.lit(None).cast("string")


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 1000) -> DataFrame:
    """The measures of every document, `base_failed` (fewer than ten words, or over a
    fifth of them in repeated windows) and `kept`.

    The rules' order is estimated on the first `sample_rows` documents, which are read from as
    few partitions as hold them. Repeated rows are judged each; an empty table gives an empty
    result."""
    rules = default_rules() if rules is None else rules
    measures = measured(docs)
    if len(rules) > 1:
        texts = docs.select("doc_id", "text")
        rules = ordered(rules, measured(docs.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)))
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return measures.withColumn("base_failed", base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & first_failing(rules).isNull()).alias("kept"),
    )
