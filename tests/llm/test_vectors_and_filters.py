"""Clusters, neighbours and filter orders on small tables with odd rows, against brute force.
All texts and vectors are made up for the test."""

import hashlib
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from snapform.llm import clustering, filter_audit, neighbours, queries

dice = np.random.default_rng(3)
NAN, INF = float("nan"), float("inf")
CENTRES = dice.normal(size=(6, 64))
VECTORS = [(CENTRES[i % 6] + 0.3 * dice.normal(size=64)).astype("f4").tolist() for i in range(700)]
VECTORS[300:420] = [VECTORS[0]] * 120  # copies
ODD = [None, [], [1.0] * 63, [None] + [1.0] * 63, [NAN] + [1.0] * 63, [INF] + [1.0] * 63, [0.0] * 64]


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("vectors"))
    rows = [(i, v, i) for i, v in enumerate(VECTORS + ODD)] + [(5, VECTORS[5], 0)]  # a repeated row
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3).write.parquet(f"{out}/embeddings.parquet")
    return out


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    numbers = np.array([v for _, v in kept])
    centroids = numbers[:clusters].copy()
    for turn in range(rounds + 1):
        squares = ((numbers[:, None] - centroids) ** 2).sum(2)
        cluster = squares.argmin(1)
        if turn < rounds:
            for c in set(cluster.tolist()):
                own = numbers[cluster == c]
                centroids[c] = own.sum(0) // len(own)
    distance = squares.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, c, d, int(distance[cluster == c].sum()), int(distance.sum()), digests[c])
                  for (i, _), c, d in zip(kept, cluster.tolist(), distance.tolist(), strict=True))


def test_clusters(spark, embeddings):
    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, embeddings, "embeddings").collect()]
    found = sorted(tuple(r) for r in queries.clustered_embeddings(spark, embeddings).collect())
    assert found == plain_clusters(rows)


def test_few_vectors_and_huge_components(spark):
    rows = [(1, [3.0, 1e6]), (2, [3.0, 1e6]), (3, [-5e5, 0.5]), (4, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = clustering.cluster_vectors(table, "id", "v", size=2, clusters=5).collect()
    assert sorted((r.id, r.distance, r.centroid[0]) for r in found) == [(1, 0, 192), (2, 0, 192), (3, 0, -32_000_000)]
    assert clustering.cluster_vectors(table.limit(0), "id", "v", size=2).count() == 0


def test_only_vectors_with_a_spent_gap_are_compared_again():
    numbers = np.array(VECTORS[:300]) * 64 // 1
    numbers = numbers.astype(np.int64)
    centroids, drift = numbers[:6].copy(), np.zeros(6)
    block = clustering.Block(list(range(300)), numbers, 6)
    block.assign(np.arange(300), centroids, drift)
    again = []
    for _ in range(5):
        moved = np.array([numbers[block.cluster == c].sum(0) // block.counts[c] for c in range(6)])
        assert (block.sums // block.counts[:, None] == moved).all()
        drift, centroids = clustering.with_moves(drift, centroids, moved), moved
        again.append(block.follow(centroids, drift))
        assert (block.cluster == clustering.squared_distances(numbers, centroids).argmin(1)).all()
    assert again[-1] == 0 and sum(again) < 3 * 300


def plain_neighbours(rows, asked, k=10):
    out = []
    for q, own in asked:
        near = sorted((float(np.sqrt(((np.array(own) - np.array(v)) ** 2).sum())), i) for i, v in rows if i != q)
        out += [(q, n, i, round(d, 9)) for n, (d, i) in enumerate(near[:k], 1)]
    return out


def test_exact_neighbours(spark, embeddings):
    table = queries.table(spark, embeddings, "embeddings")
    usable = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id < len(VECTORS)]
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0"), factor=1.0, shard_rows=300)
    expected = plain_neighbours(usable, [(i, VECTORS[i]) for i in range(0, len(VECTORS), 100)])
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found.collect()) == sorted(expected)


def test_relaxed_neighbours(spark, embeddings):
    """At least nine in ten of the neighbours come with the bounds of the query."""
    usable = [(r.vec_id, r.embedding) for r in queries.table(spark, embeddings, "embeddings").collect() if r.vec_id < len(VECTORS)]
    expected = {(q, i) for q, _, i, _ in plain_neighbours(usable, [(i, VECTORS[i]) for i in range(0, len(VECTORS), 100)])}
    found = {(r.query_id, r.vec_id) for r in queries.nearest_embeddings(spark, embeddings).collect()}
    assert len(found & expected) >= 0.9 * len(expected)


def test_bounds_leave_leaves_out():
    vectors = np.array(VECTORS[:300] + [(9 * CENTRES[i % 6] + 0.1 * dice.normal(size=64)).tolist() for i in range(2000)])
    tree = neighbours.Tree(np.arange(len(vectors)), vectors)
    assert sorted(tree.ids.tolist()) == list(range(len(vectors)))
    bound = tree.bounds(vectors[:50])
    for leaf in range(bound.shape[1]):
        away = np.sqrt(neighbours.distances(vectors[:50], tree.vectors[tree.ends[leaf] : tree.ends[leaf + 1]])).min(1)
        assert (bound[:, leaf] <= away + 1e-6).all()
    assert bound.max() > 1


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (None, [2.0, 2.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0
    assert neighbours.nearest_vectors(table, table.limit(0)).count() == 0


def plain_audit(docs, labels):
    """Applies every order to every document."""
    marks = {i: (q, t) for i, q, t in labels if i is not None}
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", INF), INF if i is None else i)
    failing = []
    for i, text, source in docs:
        text = text or ""
        words = text.encode().split()
        rules = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 any(c in text for c in "#$%&*|"), first[text] < (INF if i is None else i)]
        failing.append((source or "", {f for f, bad in zip("ABCDE", rules, strict=True) if bad}, marks.get(i, (0, 0))))
    shapley, out = defaultdict(int), []
    for part in {f[0] for f in failing}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failing if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                own = [f for f in failing if f[0] == part and letter in f[1]]
                shapley[part, letter] += len(gone)
                out.append((part, order, step, len(left), len(gone), len(own) - len(gone), sum(len(f[1]) == 1 for f in own),
                            sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in out)


def test_filter_orders(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    docs = [(None, None, None), (None, "same", "a"), (900, "", ""), (901, " \t\n", "a"), (902, "é" * 30 + " A", "a"), (902, "twice", "a"), (902, "twice", "a")]
    for i in range(80):
        text = " ".join(rng.choices(words[: rng.choice([30, 400])], k=rng.choice([20, 60, 90])))
        text = text.upper() if rng.random() < 0.2 else text
        docs.append((i, text + rng.choice(["", "", " #", "|"]), rng.choice(["a", "b", None])))
    docs += [(100 + i, docs[10 + i % 9][1], "b") for i in range(25)] + [(300, "same", "b")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(None, 1, 1), (5000, 1, 1)]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, failed int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks)
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert found.columns == names
    assert sorted(tuple(r) for r in found.collect()) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
