"""Identifies the language of texts by character language models.

Each language has an interpolated Kneser-Ney model of its runs of four letters. All
models share sorted arrays of packed runs, with one row of log-probabilities per run
and a column per language. A text gets the language with the lowest cross-entropy per
character. It is rejected if that is higher than texts of the language have, given the
text's length; the limits are set on labelled texts that no model has counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

ORDER = 4
BITS = 16
UNKNOWN = "und"
TYPICAL = 0.99
CHARS_AT_ONCE = 1 << 19
LETTER_SHAPES = 1 << BITS

VERDICT_TYPE = (
    StructType().add("lang", StringType()).add("score", DoubleType()).add("entropy", DoubleType()).add("rejected", BooleanType())
)


def letter_table() -> np.ndarray:
    """Code of each character: its small letter, or a space for all but letters. The
    characters beyond the first 65,535 share the last code."""
    small = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(LETTER_SHAPES)]
    small[-1] = LETTER_SHAPES - 1
    return np.array(small, np.uint64)


_letters: list[np.ndarray] = []


def runs(text: str):
    """Packed runs of four letter codes that end at each letter or single space of a
    text, in arrays of bounded size. Three spaces stand before the text."""
    if not _letters:
        _letters.append(letter_table())
    before = np.full(ORDER - 1, 32, np.uint64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        chars = np.frombuffer(text[at : at + CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _letters[0][np.minimum(chars, LETTER_SHAPES - 1)]
        last = np.concatenate([before[-1:], codes[:-1]])
        codes = codes[(codes != 32) | (last != 32)]
        row = np.concatenate([before, codes])
        n = len(codes)
        yield row[:n] << 48 | row[1 : n + 1] << 32 | row[2 : n + 2] << 16 | row[3 : n + 3]
        before = row[-(ORDER - 1) :]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """keys[k], logp[k]: sorted runs of k + 1 letters and their log-probabilities by
    language; contexts[k], backoff[k]: sorted runs of k letters and their log-weights
    for the next shorter run. centre, limit: of the rejection, by language."""

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    centre: np.ndarray
    limit: np.ndarray

    def score(self, run: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probabilities of the last letter of each run, by language."""
        if not order:
            return np.full((len(run), len(self.languages)), -np.log(LETTER_SHAPES), np.float32)
        at, found = _find(self.keys[order - 1], run)
        out = self.logp[order - 1][at]
        if not found.all():
            rest = run[~found]
            shorter = self.score(rest & np.uint64((1 << BITS * (order - 1)) - 1), order - 1)
            place, known = _find(self.contexts[order - 1], rest >> np.uint64(BITS))
            out[~found] = shorter + self.backoff[order - 1][place] * known[:, None]
        return out

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character by language, and the characters counted."""
        total, n = np.zeros(len(self.languages)), 0
        for run in runs(text):
            total -= self.score(run).sum(axis=0, dtype=np.float64)
            n += len(run)
        return total / max(n, 1), n

    def judge(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, share of the likelihood per character, cross-entropy, rejection."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, None, True
        entropy, n = self.entropies(text)
        best = int(entropy.argmin())
        share = 1 / np.exp(entropy[best] - entropy).sum()
        return self.languages[best], float(share), float(entropy[best]), bool(
            (entropy[best] - self.centre[best]) * np.sqrt(n) > self.limit[best]
        )


def fit_models(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModels:
    """Models from each language's runs of four letters and how often they occur.

    Runs below the longest count the different letters seen before them."""
    keys, logp, contexts, backoff = [], [], [], []
    by_order = [counts]
    for order in range(ORDER - 1, 0, -1):
        mask = np.uint64((1 << BITS * order) - 1)
        by_order.insert(0, [np.unique(runs_ & mask, return_counts=True) for runs_, _ in by_order[0]])
    models = LanguageModels(languages, keys, logp, contexts, backoff, np.zeros(len(languages)), np.zeros(len(languages)))
    for order, own in enumerate(by_order, 1):
        union = np.unique(np.concatenate([r for r, _ in own]))
        heads = np.unique(union >> np.uint64(BITS))
        shorter = models.score(union & np.uint64((1 << BITS * (order - 1)) - 1), order - 1)
        rows, weights = np.empty_like(shorter), np.zeros((len(heads), len(languages)), np.float32)
        for i, (seen, n) in enumerate(own):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            head = np.searchsorted(heads, seen >> np.uint64(BITS))
            total = np.bincount(head, n, len(heads))
            weight = np.where(total > 0, discount * np.bincount(head, minlength=len(heads)) / np.maximum(total, 1), 1)
            weights[:, i] = np.log(weight)
            count = np.zeros(len(union))
            count[np.searchsorted(union, seen)] = np.maximum(n - discount, 0)
            at = np.searchsorted(heads, union >> np.uint64(BITS))
            rows[:, i] = np.log(count / np.maximum(total[at], 1) + weight[at] * np.exp(shorter[:, i]))
        keys.append(union)
        logp.append(rows)
        contexts.append(heads)
        backoff.append(weights)
    return models


def _run_counts(batches):
    """Runs of each language in a stream of (lang, text), added up batch by batch."""
    for batch in batches:
        own: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            own.setdefault(lang, []).extend(runs(text.as_py()))
        for lang, parts in ((lang, parts) for lang, parts in own.items() if parts):
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "run", "n"]
            )


def train(labelled: DataFrame, texts_per_language: int = 3000, calibration_texts: int = 1000) -> LanguageModels:
    """Models learned from about so many labelled texts of each language, chosen by a
    hash of their ids, and rejection limits from about so many others. Rows without
    text or label are left out; without any row there are no languages."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = F.broadcast(labelled.groupBy("lang").count())  # a row for each language
    wanted = texts_per_language + calibration_texts
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.greatest("count", F.lit(wanted)) / float(1 << 30)
    chosen = labelled.join(sizes, "lang").withColumn("place", place).where(F.col("place") < wanted)
    # The last part calibrates, a quarter of a small language's texts.
    counted = F.col("place") < texts_per_language
    table = (
        chosen.where(counted).select("lang", "text").mapInArrow(_run_counts, "lang string, run long, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    )
    by_lang = {lang: own.sort_values("run") for lang, own in table.groupby("lang")}
    languages = sorted(by_lang)
    if not languages:
        return LanguageModels([], [], [], [], [], np.zeros(0), np.zeros(0))
    counts = []
    for lang in languages:
        run, n = by_lang[lang]["run"].to_numpy().view(np.uint64), by_lang[lang]["n"].to_numpy()
        order = np.argsort(run)
        counts.append((run[order], n[order]))
    models = fit_models(counts, languages)

    @arrow_udf(StructType().add("entropy", DoubleType()).add("n", DoubleType()))
    def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
        found = [models.entropies(t) for t in texts.to_pylist()]
        own = [float(e[languages.index(lang)]) for (e, _), lang in zip(found, langs.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(own), pa.array([float(n) for _, n in found])], ["entropy", "n"])

    held = chosen.where(~counted & F.col("lang").isin(languages)).select("lang", measured("text", "lang").alias("m"))
    held = held.select("lang", "m.*").toPandas()
    held = held[held["n"] > 0]
    set_limits(models, np.array([languages.index(x) for x in held["lang"]], np.int64), held["entropy"].to_numpy(), held["n"].to_numpy())
    return models


def set_limits(models: LanguageModels, lang: np.ndarray, entropy: np.ndarray, n: np.ndarray) -> None:
    """Sets the rejection by the languages, cross-entropies and lengths of the calibration
    texts. A hundredth of these, or a single one, may have a wrong label: the centre is a
    median, the limit twice a high quantile. As few texts give an unsteady quantile, no
    limit is below that of all languages together."""
    typical = lambda over: float(np.quantile(over, TYPICAL, method="lower"))
    over, own = np.zeros(len(n)), [lang == i for i in range(len(models.languages))]
    for i, rows in enumerate(own):
        if rows.any():
            order = np.argsort(entropy[rows])
            mass = n[rows][order].cumsum()
            models.centre[i] = entropy[rows][order][np.searchsorted(mass, mass[-1] / 2)]
            over[rows] = (entropy[rows] - models.centre[i]) * np.sqrt(n[rows])
    for i, rows in enumerate(own):
        models.limit[i] = 2 * max(typical(over[rows]), typical(over), 1.0) if rows.any() else np.inf


def identify(text: Column, models: LanguageModels) -> Column:
    """`lang`, `score` (0 to 1), `entropy` and `rejected` of a text column.

    A text that is null or has no letter is `und`, with score 0, and rejected. Without
    any learned language every text is."""

    @arrow_udf(VERDICT_TYPE)
    def judged(texts: pa.Array) -> pa.Array:
        rows = [models.judge(t.as_py()) if models.languages else (UNKNOWN, 0.0, None, True) for t in texts]
        kinds = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "entropy", "rejected"])

    return judged(text)
