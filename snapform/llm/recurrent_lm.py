"""Scores whole documents by a gated recurrent language model.

A word's probability has two factors: its class given everything before it, from the
network, and the word given its class, from the counts of all training documents.
Classes hold frequent words of about equal total count; all rarer words share one.

The network is small and learns by truncated backpropagation. It starts on a sample;
then every partition goes on from there over all of its training documents, and the
weights are averaged by the words seen. A document's state is carried from window to
window, both in training and in scoring, so no text is cut. Counts of rare words are
joined by a shuffle, as there is no bound on their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = b""  # no word is empty
CLASSES = 64
STATE = 16
STEPS = 32
FREQUENT_WORDS = 200_000
SAMPLE_DOCUMENTS = 400
WORDS_IN_MEMORY = 1_000_000
SCORED_AT_ONCE = 4_000_000
TEXTS_SIDE_BY_SIDE = 256


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, after lower-casing A to Z."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    """`word` and `n` over all texts; the end of each text counts as a word."""

    def counted(batches):
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                held[END] += 1
                if len(held) >= WORDS_IN_MEMORY:
                    yield table(held)
                    held = Counter()
        if held:
            yield table(held)

    def table(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """index: place of each frequent word; by place: class, log10 of count + 1, and log10
    of the word's share of its class. The last place stands for all rarer words, whose
    counts are joined later."""

    index: dict[bytes, int]
    classes: np.ndarray
    log_count: np.ndarray
    log_share: np.ndarray
    tokens: int
    words: int


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most so many words reach. Counts add up to the number of
    tokens, so there are few different ones."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["words"].cumsum() <= most]
    return int(fits.min()) if len(fits) else int(sizes["n"].max()) + 1 if len(sizes) else 1


def build_lexicon(counts: DataFrame, frequent: int = FREQUENT_WORDS) -> Lexicon:
    """The lexicon of the words that occur most, `frequent` at most. Only these reach the
    driver, whatever the number of partitions."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = counts.where(F.col("word") != END)
    top = words.where(F.col("n") >= least_count(words, frequent)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ends = total[0] and (counts.where(F.col("word") == END).first() or [0, 0])[1]
    n = np.append(top["n"].to_numpy(np.float64), [ends, 0])
    mass = n[:-2].cumsum()
    classes = np.append((mass - n[:-2] / 2) * (CLASSES - 2) // max(mass[-1], 1) if len(mass) else [], [CLASSES - 2, CLASSES - 1])
    classes = classes.astype(np.int64)
    sums = np.bincount(classes, n + 1, CLASSES)
    sums[-1] = total[0] - n.sum() + total[1] - (len(top) + bool(ends)) + 1  # the rarer words and one unknown
    index = {bytes(w): i for i, w in enumerate(top["word"])} | {END: len(top)}
    log_count = np.log10(n + 1)
    return Lexicon(index, classes, log_count, log_count - np.log10(sums[classes]), int(total[0]), int(total[1]))


class Network:
    """A gated recurrent unit over classes: inputs, recurrence and output as one flat
    array of weights."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(CLASSES, 3 * STATE), (STATE, 3 * STATE), (STATE, CLASSES), (1, CLASSES)]
        sizes = [a * b for a, b in shapes]
        if weights is None:
            weights = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.recurrence, self.output, self.bias = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))
        self.mean, self.square, self.updates = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    def run(self, before: np.ndarray, state: np.ndarray):
        """States after each step (steps, texts, STATE) and what backpropagation needs."""
        states, kept = np.empty((before.shape[1], *state.shape), np.float32), []
        given = self.inputs[before.T]
        for t in range(before.shape[1]):
            rec = state @ self.recurrence
            gates = 1 / (1 + np.exp(-(given[t, :, : 2 * STATE] + rec[:, : 2 * STATE])))
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[t, :, 2 * STATE :] + reset * rec[:, 2 * STATE :])
            kept.append((state, keep, reset, new, rec[:, 2 * STATE :]))
            state = new + keep * (state - new)
            states[t] = state
        return states, kept

    def class_odds(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of each class after each state, and their sums. States lie between -1 and
        1, so the exponents stay small and need no shift; the limit guards them."""
        odds = states.reshape(-1, STATE) @ self.output
        odds += self.bias
        np.minimum(odds, 80, out=odds)
        np.exp(odds, out=odds)
        return odds, odds @ np.ones((CLASSES, 1), np.float32)

    def learn(self, before: np.ndarray, after: np.ndarray, real: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One update on a window (texts, steps) by backpropagation within it; returns the
        state to carry on. real: 1 where a text has a word."""
        states, kept = self.run(before, state)
        error, sums = self.class_odds(states)
        error /= sums
        error[np.arange(len(error)), after.T.ravel()] -= 1
        error *= (real.T.ravel() / max(real.sum(), 1))[:, None]
        back = (error @ self.output.T).reshape(states.shape)
        to_gates = np.empty((*states.shape[:2], 3 * STATE), np.float32)
        d_rec, d_state = np.zeros_like(self.recurrence), np.zeros_like(state)
        for t in range(len(kept) - 1, -1, -1):
            old, keep, reset, new, rec = kept[t]
            d_state = d_state + back[t]
            d_new = d_state * (1 - keep) * (1 - new * new)
            g = to_gates[t]
            g[:, :STATE] = d_state * (old - new) * keep * (1 - keep)
            g[:, STATE : 2 * STATE] = d_new * rec * reset * (1 - reset)
            g[:, 2 * STATE :] = d_new * reset
            d_rec += old.T @ g
            d_state = d_state * keep + g @ self.recurrence.T
            g[:, 2 * STATE :] = d_new
        hot = np.zeros((before.size, CLASSES), np.float32)
        hot[np.arange(before.size), before.T.ravel()] = 1
        slope = np.concatenate([
            (hot.T @ to_gates.reshape(-1, 3 * STATE)).ravel(), d_rec.ravel(),
            (states.reshape(-1, STATE).T @ error).ravel(), error.sum(axis=0),
        ])
        self.updates += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        step = self.mean / (1 - 0.9**self.updates) / (np.sqrt(self.square / (1 - 0.99**self.updates)) + 1e-8)
        self.weights -= rate * step
        return states[-1]


def windows(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The texts side by side in windows of STEPS words: classes before and after each
    step, which are real, and how many of the texts, longest first, still run."""
    lengths = np.array([len(t) for t in texts])
    for at in range(0, int(lengths.max(initial=0)), STEPS):
        live = int((lengths > at).sum())
        width = min(STEPS, int(lengths[0]) - at)
        before, after = np.full((live, width), CLASSES - 2), np.zeros((live, width), np.int64)
        real = (np.arange(at, at + width) < lengths[:live, None]).astype(np.float32)
        for i, text in enumerate(texts[:live]):
            own = text[at : at + width]
            after[i, : len(own)] = own
            before[i, 1 : len(own)] = own[:-1]
            if at:
                before[i, 0] = text[at - 1]
        yield before, after, real, live


def side_by_side(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Numbers of texts of like length, longest first, in groups that fit in a cache."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for at in range(0, len(order), TEXTS_SIDE_BY_SIDE):
        yield order[at : at + TEXTS_SIDE_BY_SIDE]


def train_on(network: Network, texts: list[np.ndarray], rate: float) -> None:
    for group in side_by_side(texts):
        state = np.zeros((len(group), STATE), np.float32)
        for before, after, real, live in windows([texts[i] for i in group]):
            state = network.learn(before, after, real, state[:live], rate)


def log_likelihoods(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each text's classes."""
    total = np.zeros(len(texts))
    for group in side_by_side(texts):
        state = np.zeros((len(group), STATE), np.float32)
        for before, after, real, live in windows([texts[i] for i in group]):
            states, _ = network.run(before, state[:live])
            odds, sums = network.class_odds(states)
            chances = odds[np.arange(before.size), after.T.ravel()] / sums[:, 0]
            total[group[:live]] += (np.log10(np.maximum(chances, 1e-30)).reshape(-1, live) * real.T).sum(axis=0)
            state = states[-1]
    return total


def places_of(words: list[bytes], lexicon: Lexicon) -> np.ndarray:
    rare, find = len(lexicon.index), lexicon.index.get
    return np.fromiter(chain(map(find, words, repeat(rare)), [rare - 1]), np.int64, len(words) + 1)


def train(docs: DataFrame, lexicon: Lexicon) -> Network:
    """A network that has learned from every text of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    first = Network()
    sample = [lexicon.classes[places_of(words_of(r["text"]), lexicon)] for r in docs.select("text").limit(SAMPLE_DOCUMENTS).collect()]
    for rate in (0.02, 0.01):
        for at in range(0, len(sample), 50):
            train_on(first, sample[at : at + 50], rate)
    start = first.weights

    def learned(batches):
        network, held, size, seen = Network(start), [], 0, 0
        for batch in batches:
            for text in batch["text"]:
                held.append(shared.value.classes[places_of(words_of(text.as_py()), shared.value)])
                size += len(held[-1])
                if size >= WORDS_IN_MEMORY:
                    train_on(network, held, 0.003)
                    seen, held, size = seen + size, [], 0
        if held:
            train_on(network, held, 0.003)
        if seen := seen + size:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(start))), pa.array(network.weights.astype(np.float64) * seen), pa.array([float(seen)] * len(start))
            ], ["at", "weight", "seen"])

    sums = docs.select("text").mapInArrow(learned, "at long, weight double, seen double").groupBy("at")
    rows = sums.agg((F.sum("weight") / F.sum("seen")).alias("weight")).orderBy("at").toPandas()
    return Network(rows["weight"].to_numpy()) if len(rows) else first


SCORED = "doc_id long, text_hash long, word binary, times long, copies long, n_tokens long, n_known long, base double, score double"


def score_documents(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` (words independent,
    counts plus one) and `score` (the network's) for every row of `docs`, in log10.

    A null or empty text has its end alone. Repeated rows give repeated results. With
    nothing to learn from, all words are unknown."""
    counts = word_counts(learn_from).checkpoint()
    lexicon = build_lexicon(counts)
    weights = train(learn_from, lexicon).weights
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    rare = len(lexicon.index)

    def scored(batches):
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = words_of(text := text.as_py())
                places = places_of(words, shared.value)
                others = Counter(words[i] for i in np.flatnonzero(places == rare).tolist())
                mark = xxhash.xxh64_intdigest((text or "").encode("utf-8", "replace")) - (1 << 63)
                held.append((doc_id.as_py(), mark, places.astype(np.int32), others))
                size += len(places)
                if size >= SCORED_AT_ONCE:
                    yield from results(held)
                    held, size = [], 0
        if held:
            yield from results(held)

    def results(held):
        lex = shared.value
        found = log_likelihoods(Network(weights), [lex.classes[p] for _, _, p, _ in held])
        for at in range(0, len(held), 500):
            rows = []
            for (doc_id, mark, places, others), chance in zip(held[at : at + 500], found[at : at + 500], strict=True):
                # No word begins with a blank, so this key joins nothing and spreads the rows.
                rows.append((doc_id, mark, b" %d" % mark, 0, 1, len(places), len(places) - sum(others.values()),
                             lex.log_count[places].sum(), chance + lex.log_share[places].sum()))
                rows += [(doc_id, mark, w, n, 0, 0, 0, 0.0, 0.0) for w, n in others.items()]
            names = [x.split()[0] for x in SCORED.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.float64(), pa.float64()]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select("doc_id", "text").mapInArrow(scored, SCORED).join(counts, "word", "left")
    log_count = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = rows.groupBy("doc_id", "text_hash").agg(
        F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + log_count).alias("base"), F.sum(F.col("score") + log_count).alias("score"),
    )
    whole = lambda name: (F.col(name) / F.col("copies")).cast("long").alias(name)
    mass = np.log10(lexicon.tokens + lexicon.words + 1)
    return sums.withColumn("one", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", whole("n_tokens"), whole("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies") - whole("n_tokens") * float(mass)).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
