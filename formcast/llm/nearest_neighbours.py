"""Approximate nearest neighbours by balanced posting lists.

Centroids fitted on a sample part the vectors into lists of about equal length. A
vector near the border of lists is kept in several. Tasks hold the centroids as a
graph and walk it to find the lists near a vector. A query reads the lists whose
distance is at most a fixed ratio of the nearest one's, so queries between lists
read more of them. The ratio is measured: exact neighbours of some of the queries
show how far out the lists are that hold them.

Nearness is the inner product. One more component makes all rows equally long,
which turns it into a distance (see ``vectors.lifted``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.vectors import HIT_SCHEMA, QUERY_SCHEMA, WINDOWS, Blocks, best_in_windows, bounded_sample, \
    dealt_queries, extent, grouped_rows, kth_best, lifted, matrix, merged_best, usable_vectors

#: Vectors that are within this ratio of their nearest centroid's distance to another lie on a border.
BORDER, MOST_LISTS = 1.01, 4
#: Rows that centroids are fitted on, rows a list should have, and rows of the sample for each centroid.
SAMPLE, LIST_ROWS, SAMPLE_PER_LIST = 16_384, 500, 8
#: Queries with exact neighbours, to choose the ratio of distances by.
MEASURED = 256
#: Pairs of a vector and a centroid, or of a vector and a link, that are looked at together.
PAIRS = 2 << 20


def as_queries(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Queries of the length ``radius``, with nothing in the added component."""
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.column_stack([vectors * (radius / length), np.zeros(len(vectors))])


def balanced_centroids(sample: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """k-means in which centroids with many rows are made less attractive."""
    chosen = np.random.default_rng(0).permutation(len(sample))[:number]
    centroids, penalty = sample[chosen].copy(), np.zeros(len(chosen))
    nearest, least = np.zeros(len(sample), np.int64), np.zeros(len(sample))
    for _ in range(rounds):
        for part in _slices(len(sample), len(chosen)):
            costs = np.einsum("ij,ij->i", centroids, centroids) + penalty - 2 * sample[part] @ centroids.T
            nearest[part], least[part] = costs.argmin(axis=1), costs.min(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        used = counts > 0
        centroids[used] = sums[used] / counts[used, None]
        spread = float(np.maximum(least + np.einsum("ij,ij->i", sample, sample), 0).mean())
        penalty += 0.05 * spread * (counts / counts.mean() - 1)
        penalty -= penalty.min()
    return centroids


def _slices(rows: int, width: int) -> Iterator[slice]:
    """Parts of ``rows`` rows, so that ``PAIRS`` bounds what a table of that width holds."""
    step = max(PAIRS // max(width, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


class CentroidGraph:
    """Centroids, each linked to those nearest to it."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        self.squares = np.einsum("ij,ij->i", centroids, centroids)
        n = len(centroids)
        near = np.argsort(self.squares - 2 * centroids @ centroids.T, axis=1, kind="stable")[:, :links + 1]
        link = np.unique(np.concatenate([
            np.column_stack([np.repeat(np.arange(n), near.shape[1]), near.ravel()]),
            np.column_stack([near.ravel(), np.repeat(np.arange(n), near.shape[1])])]), axis=0)
        self.first, self.links = np.searchsorted(link[:, 0], np.arange(n + 1)), link[:, 1]
        self.entries = np.arange(0, n, max(int(np.sqrt(n)), 1))

    def near(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, centroid, distance ratio) of the centroids whose distance is at
        most ``ratio`` times the nearest one's: from the best of a few entries,
        links are followed as long as they lead to centroids that near."""
        found = [(part.start, *self._walk(vectors[part], ratio)) for part in _slices(len(vectors), len(self.links))]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*((start + row, at, far) for start, row, at, far in found)))

    def _walk(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        found = np.full((len(vectors), len(self.centroids)), np.inf)
        row, at = (x.ravel() for x in np.meshgrid(np.arange(len(vectors)), self.entries, indexing="ij"))
        reach = max(ratio, 1.1)  # some slack leads out of local minima
        while len(row):
            found[row, at] = np.sqrt(np.maximum(squares[row] + self.squares[at] - 2 * np.einsum(
                "ij,ij->i", vectors[row], self.centroids[at]), 0))
            close = found[row, at] <= reach * found.min(axis=1)[row]
            row, at = row[close], at[close]
            count = self.first[at + 1] - self.first[at]
            pair = np.repeat(np.arange(len(at)), count)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            linked = np.zeros(found.shape, bool)
            linked[row[pair], self.links[self.first[at[pair]] + place]] = True
            row, at = np.nonzero(linked & np.isinf(found))
        least = found.min(axis=1)
        row, at = np.nonzero(found <= ratio * least[:, None])
        return row, at, found[row, at] / np.maximum(least[row], 1e-300)

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list): the lists that keep each row, more than one near a border."""
        row, at, distance = self.near(vectors, BORDER)
        order = np.lexsort((at, distance, row))
        row, at = row[order], at[order]
        return tuple(x[np.arange(len(row)) - np.searchsorted(row, row) < MOST_LISTS] for x in (row, at))


def nearest_neighbours(df: DataFrame, queries: F.Column, k: int = 20, recall: float = 0.95,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product
    for each row that ``queries`` selects by ``vec_id``, but not the row itself.

    Every row is indexed; about ``recall`` of the true neighbours are found. Scores
    are sums in double precision; on a tie the smaller id comes first. Zero vectors
    and those ``usable_vectors`` leaves out take no part. With k rows or fewer
    besides the query, all of them are found.
    """
    rows = usable_vectors(df, df[vector_col], id_col).where(F.exists("vector", lambda x: x != 0))
    spark = df.sparkSession
    total, radius, dims = extent(rows)
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = bounded_sample(rows, SAMPLE, total)
    sample_ids, sampled = sample.column("vec_id").to_numpy(), matrix(sample.column("vector").combine_chunks())
    lists = min(-(-total // LIST_ROWS), max(len(sampled) // SAMPLE_PER_LIST, 1))
    graph = CentroidGraph(balanced_centroids(lifted(sampled, radius), lists))
    ratio = _ratio_for(recall, rows, sample_ids, sampled, graph, radius, k)
    # Copies in the sample share the products of the first of them, which makes them ties.
    _, first, copy = np.unique(sampled, axis=0, return_index=True, return_inverse=True)
    shared = spark.sparkContext.broadcast((graph, sample_ids, sampled, first[copy.ravel()]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value[0].centroids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                _, at = lists_of(matrix(batch.column("vector").slice(start, 1000)))
                counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["grp", "n"])

    def lists_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shared.value[0].lists_of(lifted(vectors, radius))

    def lists_for(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return shared.value[0].near(as_queries(matrix(batch.column("vector")), radius), ratio)[:2]

    def sampled_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        _, known_ids, known, twin = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = (matrix(part.column("vector")) @ known.T)[:, twin]
                scores[known_ids == part.column("vec_id").to_numpy()[:, None]] = -np.inf
                yield part, scores

    def with_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best of the sample bounds what a query can still gain from."""
        for part, scores in sampled_scores(batches):
            low = kth_best(scores, k) - 1e-9 * radius * radius
            windows = pa.array([[{"tag": 0, "low": x, "high": np.inf}] for x in low.tolist()], WINDOWS)
            yield pa.RecordBatch.from_arrays([*part.columns, windows], names=[*part.schema.names, "windows"])

    def best_of_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hits in the sample count too, so every query gets ``k`` rows if there are as many."""
        for part, scores in sampled_scores(batches):
            for query, vector, found in zip(part.column("vec_id").to_pylist(), matrix(part.column("vector")), scores):
                row = np.argsort(-found, kind="stable")[:k]
                row = row[found[row] > -np.inf]
                score = np.einsum("ij,ij->i", np.broadcast_to(vector, (len(row), len(vector))), shared.value[2][row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), query)), pa.array(np.zeros(len(row), np.int64)),
                     pa.array(shared.value[1][row]), pa.array(score)], names=["query_id", "tag", "vec_id", "score"])

    counts = np.zeros(len(graph.centroids), np.int64)
    for row in rows.mapInArrow(count, "grp long, n long").groupBy("grp").agg(F.sum("n").alias("n")).collect():
        counts[row.grp] = row.n
    blocks = Blocks.for_groups(counts, dims, 2 * spark.sparkContext.defaultParallelism)
    asked = rows.where(queries).mapInArrow(with_windows, QUERY_SCHEMA)
    hits = best_in_windows(grouped_rows(rows, lists_of, blocks), dealt_queries(asked, lists_for, blocks), blocks, k)
    hits = hits.unionByName(rows.where(queries).mapInArrow(best_of_sample, HIT_SCHEMA))
    return merged_best(hits, k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """(query_id, tag, vec_id, score, vector) for a bounded number of queries, by
    comparing them with every row."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("vec_id").to_numpy()
            scores = known @ matrix(batch.column("vector")).T
            scores[asked[:, None] == own] = -np.inf
            query, row = np.nonzero((scores >= kth_best(scores, k)[:, None]) & (scores > -np.inf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[query]), pa.array(np.zeros(len(query), np.int64)), pa.array(own[row]),
                 pa.array(scores[query, row])], names=["query_id", "tag", "vec_id", "score"])

    best = merged_best(rows.mapInArrow(run, HIT_SCHEMA), k)
    return best.join(rows.select("vec_id", "vector"), "vec_id").toArrow()


def _ratio_for(recall: float, rows: DataFrame, ids: np.ndarray, sampled: np.ndarray, graph: CentroidGraph,
               radius: float, k: int) -> float:
    """The least ratio of distances at which the lists hold ``recall`` of the exact
    neighbours of up to ``MEASURED`` sampled rows."""
    chosen = np.random.default_rng(1).permutation(len(ids))[:MEASURED]
    if not len(chosen):
        return 2.0
    truth = exact_neighbours(rows, ids[chosen], sampled[chosen], k).combine_chunks()
    if not truth.num_rows:
        return 1.0
    queries = as_queries(sampled[chosen], radius)
    away = np.sqrt(np.maximum(np.einsum("ij,ij->i", queries, queries)[:, None] + graph.squares
                              - 2 * queries @ graph.centroids.T, 0))
    away /= np.maximum(away.min(axis=1), 1e-300)[:, None]
    order = np.argsort(ids[chosen])
    query = order[np.searchsorted(ids[chosen][order], truth.column("query_id").to_numpy())]
    found, kept_in = graph.lists_of(lifted(matrix(truth.column("vector").combine_chunks()), radius))
    needed = np.full(truth.num_rows, np.inf)
    np.minimum.at(needed, found, away[query[found], kept_in])
    return float(np.quantile(needed, recall, method="higher")) * (1 + 1e-9)
