"""Hard negatives: rows of another label that lie nearly as close to an anchor as
its positives do, found by a tree of split points.

Each node of the tree has several split points and a subtree for each, which gets
the vectors nearest to its point. The node also knows, for each split point and each
subtree, how near and how far the subtree's vectors are. A window of scores is a ring
of distances around the anchor. By the triangle inequality, a subtree can hold
something in the ring only if its ranges meet the ring as seen from every split
point; all others are left out. What remains are leaves, which are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.vectors import QUERY_SCHEMA, WINDOWS, Blocks, best_in_windows, bounded_sample, dealt_queries, \
    extent, grouped_rows, kth_best, lifted, matrix, merged_best, usable_vectors

#: Split points of a node, and rows that they are chosen from.
DEGREE, SAMPLE = 16, 16_384
NEGATIVE_SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                   "negative_score long")


class SplitTree:
    """The split points, chosen from a sample, and the ranges of distances."""

    def __init__(self, sample: np.ndarray, leaf_size: int):
        self.points: list[np.ndarray] = []
        self.children: list[np.ndarray] = []  # a node's number, or -1 - leaf
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.n_leaves, self._random = 0, np.random.default_rng(0)
        self.root = self._grow(sample, leaf_size)

    def _grow(self, rows: np.ndarray, leaf_size: int) -> int:
        points = self._spread_points(rows) if len(rows) > leaf_size else rows[:0]
        if len(points) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        node, nearest = len(self.points), distances(rows, points).argmin(axis=1)
        self.points.append(points)
        self.children.append(np.zeros(len(points), np.int64))
        self.low.append(np.full((len(points),) * 2, np.inf))
        self.high.append(np.full((len(points),) * 2, -np.inf))
        for i in range(len(points)):
            self.children[node][i] = self._grow(rows[nearest == i], leaf_size)
        return node

    def _spread_points(self, rows: np.ndarray) -> np.ndarray:
        """Rows of a few candidates, each as far from those before it as possible."""
        candidates = rows[self._random.permutation(len(rows))[:4 * DEGREE]]
        chosen, away = [0], distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < DEGREE and away.max() > 1e-6 * max(np.abs(candidates).max(), 1e-300):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(candidates, candidates[chosen[-1:]])[:, 0])
        return candidates[chosen]

    def _walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, rows, their distances from its points, their nearest point), from the root on."""
        open_ = [(self.root, np.arange(len(vectors)))] if self.root >= 0 and len(vectors) else []
        while open_:
            node, rows = open_.pop()
            away = distances(vectors[rows], self.points[node])
            nearest = away.argmin(axis=1)
            yield node, rows, away, nearest
            open_ += [(int(child), rows[nearest == i]) for i, child in enumerate(self.children[node])
                      if child >= 0 and (nearest == i).any()]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int64)
        for node, rows, _, nearest in self._walk(vectors):
            leaf[rows] = -1 - self.children[node][nearest]
        return leaf

    def ranges(self, vectors: np.ndarray) -> Iterator[tuple[int, int, int, float, float, int]]:
        """(node, point, child, nearest, farthest, rows): how far rows of a child are from a point."""
        for node, _, away, nearest in self._walk(vectors):
            for child in np.unique(nearest):
                part = away[nearest == child]
                for point, (low, high) in enumerate(zip(part.min(axis=0), part.max(axis=0))):
                    yield node, point, int(child), float(low), float(high), len(part)

    def near(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for the leaves that may hold rows at a distance from ``low`` to ``high``."""
        everyone = np.arange(len(queries))
        if self.root < 0:
            return everyone, np.zeros(len(queries), np.int64)
        found, open_ = [(everyone[:0], everyone[:0])], [(self.root, everyone)]
        while open_:
            node, asking = open_.pop()
            away = distances(queries[asking], self.points[node])[:, :, None]
            inner, outer = low[asking, None, None], high[asking, None, None]
            meets = (away - outer <= self.high[node]) & (away + outer >= self.low[node]) \
                & (away + self.high[node] >= inner)
            meets = meets.all(axis=1)
            for i, child in enumerate(self.children[node].tolist()):
                if (left := asking[meets[:, i]]).size:
                    if child >= 0:
                        open_.append((child, left))
                    else:
                        found.append((left, np.full(len(left), -1 - child)))
        return tuple(np.concatenate(x) for x in zip(*found))


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum("ij,ij->i", right, right)
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def hard_negatives(df: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256, leaf_rows: int = 500,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows that ``anchors`` selects by ``vec_id``.

    Components count as the whole numbers ``floor(scale * x)``, a score is the inner
    product with the anchor, higher is closer, and ties go by id. The positives of an
    anchor are its ``n_positives`` closest rows of the same label. For each of them,
    the ``n_negatives`` closest rows of other labels are returned whose score is from
    ``percent[0]`` to ``percent[1]`` percent of the positive's. The result is exact as
    long as scores stay below 2 ** 53. Rows without a label and those that
    ``usable_vectors`` leaves out take no part. Columns: ``NEGATIVE_SCHEMA``.
    """
    spark = df.sparkSession
    rows = usable_vectors(df.where(df[label_col].isNotNull()), df[vector_col], id_col, df[label_col])
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    total, radius, dims = extent(rows)
    if not total:
        return spark.createDataFrame([], NEGATIVE_SCHEMA)
    sample = bounded_sample(rows, SAMPLE, total)
    sampled = matrix(sample.column("vector").combine_chunks())
    tree = SplitTree(lifted(sampled, radius), max(leaf_rows * len(sampled) // total, 1))
    blocks = Blocks.for_groups(_measure(tree, rows, radius, total), dims, 2 * spark.sparkContext.defaultParallelism)
    shared = spark.sparkContext.broadcast(
        (tree, sampled, sample.column("vec_id").to_numpy(), sample.column("label").to_numpy()))

    def leaf_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(vectors)), shared.value[0].leaves_of(lifted(vectors, radius))

    def leaves_for(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that meet the ring which holds all windows of a query."""
        vectors, windows = matrix(batch.column("vector")), batch.column("windows")
        _, low, high = (x.to_numpy() for x in windows.flatten().flatten())
        owner = np.repeat(np.arange(len(vectors)), windows.value_lengths().to_numpy())
        least, most = np.full(len(vectors), np.inf), np.full(len(vectors), -np.inf)
        real = low <= high
        np.minimum.at(least, owner[real], low[real])
        np.maximum.at(most, owner[real], high[real])
        asking = np.flatnonzero(least <= most)
        square = np.einsum("ij,ij->i", vectors, vectors)[asking] + radius * radius
        slack = 1e-6 * max(radius, 1)
        near = np.sqrt(np.maximum(square - 2 * most[asking], 0)) - slack
        far = np.sqrt(np.maximum(square - 2 * least[asking], 0)) + slack
        query, leaf = shared.value[0].near(np.column_stack([vectors, np.zeros(len(vectors))])[asking], near, far)
        return asking[query], leaf

    def search(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``queries`` has the rows to search for, with ``windows`` of scores. The k-th
        best row of the sample within a window tells how low it needs to reach."""

        def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, known, known_ids, known_labels = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, 250):
                    part = batch.slice(start, 250)
                    scores = matrix(part.column("vector")) @ known.T
                    right = (known_labels == part.column("label").to_numpy()[:, None]) == same_label
                    right &= known_ids != part.column("vec_id").to_numpy()[:, None]
                    windows = [[{**w, "low": max(w["low"], float(kth_best(np.where(
                        fits & (own >= w["low"]) & (own <= w["high"]), own, -np.inf)[None], k)[0]))} for w in ws]
                        for ws, own, fits in zip(part.column("windows").to_pylist(), scores, right)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(windows, WINDOWS)],
                                                     names=part.schema.names)

        asked = queries.select("vec_id", "label", "vector", "windows").mapInArrow(narrow, QUERY_SCHEMA)
        return merged_best(best_in_windows(grouped_rows(rows, leaf_of, blocks),
                                           dealt_queries(asked, leaves_for, blocks), blocks, k, same_label), k)

    chosen, whole = rows.where(anchors), F.array(F.struct(
        F.lit(0).cast("long").alias("tag"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = search(chosen.withColumn("windows", whole), n_positives, True).select(
        F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
        F.col("score").cast("long").alias("positive_score"))
    bounds = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("tag"),
        F.ceil(F.col("positive_score") * percent[0] / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * percent[1] / 100).cast("double").alias("high"))).alias("windows"))
    negatives = search(chosen.join(bounds, "vec_id"), n_negatives, False).select(
        F.col("query_id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        *(c.split()[0] for c in NEGATIVE_SCHEMA.split(", ")))


def _measure(tree: SplitTree, rows: DataFrame, radius: float, total: int) -> np.ndarray:
    """Give ``tree`` the ranges of all rows; returns how many rows each leaf has."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.ranges(lifted(matrix(batch.column("vector")), radius))) if batch.num_rows else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)],
                                                 names=["node", "point", "child", "low", "high", "n"])

    counts = np.zeros(tree.n_leaves, np.int64)
    if tree.root < 0:
        counts[:] = total
        return counts
    measured = rows.mapInArrow(run, "node long, point long, child long, low double, high double, n long") \
        .groupBy("node", "point", "child").agg(F.min("low"), F.max("high"), F.sum("n"))
    for node, point, child, low, high, n in measured.collect():  # as many as the tree has ranges
        tree.low[node][point, child], tree.high[node][point, child] = low, high
        if tree.children[node][child] < 0:
            counts[-1 - tree.children[node][child]] = n
    return counts
