"""Searches among vectors against plain products of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import nearest_neighbours as N
from formcast.llm.hard_negatives import SplitTree, hard_negatives
from formcast.llm.vectors import lifted

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


def made_up_vectors(seed, n, dims=12, clusters=9):
    """Clustered vectors of different lengths, with one that a fifth of all rows copy."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dims))
    x = centres[rng.integers(0, clusters, n)] + rng.normal(size=(n, dims)) * 0.4
    x[rng.random(n) < 0.2] = x[0]
    return x.astype(np.float32), rng.integers(0, 4, n)


def table(spark, x, labels):
    rows = [(i, v.tolist(), int(label), "") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(None, [1.0] * 12, 1, ""), (90_000, None, 1, ""), (90_020, [1.0] * 11 + [None], 1, ""),
           (90_040, [float("nan")] * 12, 1, ""), (90_060, [float("inf")] * 12, 2, ""), (90_080, [1.0] * 5, 1, ""),
           (90_100, [], 1, ""), rows[0], rows[-1]]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


def slow_neighbours(x, query, k):
    scores = x.astype(np.float64) @ x[query].astype(np.float64)
    scores = np.round(scores, 9)
    order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query]
    return order[:k]


@pytest.mark.parametrize("n, dims", [(3000, 12), (9, 12)])
def test_neighbours_against_all_pairs(spark, n, dims):
    x, labels = made_up_vectors(n, n, dims)
    df = table(spark, x, labels)
    got = N.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).toPandas().sort_values(["query_id", "rank"])
    found = total = 0
    assert set(got.query_id) == set(range(0, n, 20))
    for query, rows in got.groupby("query_id"):
        expected = slow_neighbours(x, query, 10)
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and query not in set(rows.vec_id)
        np.testing.assert_allclose(rows.score, x[rows.vec_id].astype(float) @ x[query].astype(float), rtol=1e-12)
        order = list(zip(-rows.score, rows.vec_id))
        assert order == sorted(order)
        found += len(set(expected) & set(rows.vec_id))
        total += len(expected)
    assert found >= 0.9 * total
    if n < 10:
        assert found == total


def test_no_vectors_and_no_neighbours(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert N.nearest_neighbours(df, F.lit(True)).count() == 0
    df = spark.createDataFrame([(0, [1.0, 2.0], None, ""), (20, [0.0, 0.0], 1, "")], SCHEMA)
    assert N.nearest_neighbours(df, F.lit(True)).count() == 0


def test_lists_are_balanced_and_graph_finds_the_nearest():
    x, _ = made_up_vectors(3, 4000)
    spread = lifted(x.astype(float), float(np.linalg.norm(x, axis=1).max()))
    distinct = np.unique(spread, axis=0)
    centroids = N.balanced_centroids(distinct, 60)
    graph = N.CentroidGraph(centroids)
    row, at, ratio = graph.near(distinct, 1.3)
    distance = np.linalg.norm(distinct[:, None] - centroids, axis=2)
    wanted = distance <= 1.3 * distance.min(axis=1)[:, None]
    found = np.zeros_like(wanted)
    found[row, at] = True
    assert (found & wanted).sum() >= 0.98 * wanted.sum()
    assert np.bincount(distance.argmin(axis=1)).max() < 5 * len(distinct) / 60


def slow_negatives(x, labels, anchor, n_positives, n_negatives):
    scores = x @ x[anchor]
    order = [int(i) for i in np.lexsort((np.arange(len(x)), -scores)) if i != anchor]
    for positive in [i for i in order if labels[i] == labels[anchor]][:n_positives]:
        fitting = [i for i in order if labels[i] != labels[anchor]
                   and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
        for rank, negative in enumerate(fitting[:n_negatives], 1):
            yield anchor, positive, rank, negative, int(scores[positive]), int(scores[negative])


@pytest.mark.parametrize("n", [2500, 30])
def test_hard_negatives_against_all_pairs(spark, n):
    x, labels = made_up_vectors(n + 1, n)
    df = table(spark, x, labels).unionByName(spark.createDataFrame([(95_000, x[0].tolist(), None, "")], SCHEMA))
    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, leaf_rows=40)
    expected = [row for anchor in range(0, n, 10) for row in slow_negatives(whole, labels, anchor, 5, 10)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_hard_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    df = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [1.0, 2.0], 1, ""), (2, [0.0, 0.0], 2, "")], SCHEMA)
    assert hard_negatives(df, F.lit(True)).count() == 0


def test_tree_leaves_out_only_subtrees_without_hits():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 5)) * 6
    x = centres[rng.integers(0, 30, 5000)] + rng.normal(size=(5000, 5)) * 0.2
    tree = SplitTree(x[:2000], 50)
    for node, point, child, low, high, _ in tree.ranges(x):
        tree.low[node][point, child], tree.high[node][point, child] = low, high
    leaf = tree.leaves_of(x)
    distance = np.linalg.norm(x[:100, None] - x, axis=2)
    low, high = np.full(100, 0.2), np.full(100, 1.0)
    query, found = tree.near(x[:100], low, high)
    visited = np.zeros((100, tree.n_leaves), bool)
    visited[query, found] = True
    hit = (distance >= 0.2) & (distance <= 1.0)
    assert visited[np.nonzero(hit)[0], leaf[np.nonzero(hit)[1]]].all()
    assert visited.mean() < 0.2


def test_many_lists_take_bounded_memory():
    # Made-up vectors, spread evenly, so that every one has many lists nearby.
    rng = np.random.default_rng(3)
    sample, vectors = rng.normal(size=(6000, 32)), rng.normal(size=(6000, 32))
    tracemalloc.start()
    graph = N.CentroidGraph(N.balanced_centroids(sample, 1500, rounds=2))
    fitting = tracemalloc.get_traced_memory()[1]
    row, _, _ = graph.near(vectors, 1.0)
    searching = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(row)) == len(vectors)
    assert max(fitting, searching) < 130 << 20
