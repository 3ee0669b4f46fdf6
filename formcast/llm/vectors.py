"""Searching table rows that hold vectors with many queries at a time.

An index sorts rows into groups and names, for every query, the groups that may
hold what it looks for. Groups are laid out in blocks of a bounded number of rows,
a large group over several; a query goes once to each block with a group of its.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.documents import ragged
from formcast.llm.staging import stage

#: Numbers that the rows of a block may hold, 64 MiB of them.
BLOCK_NUMBERS = 8 << 20
ROW_SCHEMA = "vec_id long, label int, vector array<double>"
QUERY_SCHEMA = ROW_SCHEMA + ", windows array<struct<tag: long, low: double, high: double>>"
WINDOWS = pa.list_(pa.struct([("tag", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))
HIT_SCHEMA = "query_id long, tag long, vec_id long, score double"


def usable_vectors(df: DataFrame, vector: Column, id_col: str, label: Column | None = None) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be searched, written once.

    Rows are left out if they have no id, no vector, a component that is null or
    not finite, or another number of components than most rows. Of rows that share
    an id, the one with the smallest vector and label counts.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    label = F.lit(0) if label is None else label
    rows = df.select(df[id_col].cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"),
                     label.cast("int").alias("label"), finite.alias("finite")) \
        .where("vec_id is not null and finite and size(vector) > 0") \
        .groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("r")).select("vec_id", "r.label", "r.vector")
    rows = stage(rows, "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def bounded_sample(rows: DataFrame, size: int, total: int) -> pa.Table:
    """About ``size`` rows, chosen by the hash of their id, in the order of ids."""
    share = min(size / max(total, 1), 1.0)
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return rows.where(chosen).toArrow().combine_chunks().sort_by("vec_id")


def extent(rows: DataFrame) -> tuple[int, float, int]:
    """How many vectors there are, the length of the longest, and their components."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return tuple(rows.agg(F.count(F.lit(1)), F.sqrt(F.max(square)), F.max(F.size("vector"))).first())


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Rows with one more component, so that all have the length ``radius``. The
    larger the inner product with a query, the nearer they are to the query."""
    rest = np.maximum(radius * radius - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


@dataclass
class Blocks:
    """Where the rows of each group lie, when all groups stand in a line that is
    cut into blocks of equal size."""
    first: np.ndarray
    count: np.ndarray
    size: int

    @classmethod
    def for_groups(cls, count: np.ndarray, dims: int, parallelism: int) -> Blocks:
        """As few blocks as memory allows, but enough to keep all cores busy."""
        total = int(count.sum())
        size = min(-(-total // parallelism), max(BLOCK_NUMBERS // max(dims, 1), 1))
        return cls(np.cumsum(count) - count, count, max(size, 1))

    @property
    def number(self) -> int:
        return int(self.count.sum()) // self.size + 1

    def of_rows(self, groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return (self.first[groups] + mixed.astype(np.int64) % np.maximum(self.count[groups], 1)) // self.size

    def of_queries(self, query: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(block, query, groups) for pairs of a query and a group it must see."""
        used = self.count[group] > 0
        query, group = query[used], group[used]
        first = self.first[group] // self.size
        last = (self.first[group] + self.count[group] - 1) // self.size
        pair, nth = ragged(last - first + 1)
        block, query, group = first[pair] + nth, query[pair], group[pair]
        order = np.lexsort((group, query, block))
        block, query, group = block[order], query[order], group[order]
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (query[1:] != query[:-1])][:len(block)])
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(block)]):
            yield int(block[start]), int(query[start]), group[start:stop].astype(np.int32)


def grouped_rows(rows: DataFrame, groups_of, blocks: Blocks) -> DataFrame:
    """Deal out rows by ``groups_of``, which maps a matrix of vectors to pairs (row, group)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, group = groups_of(matrix(batch.column("vector")))
                ids = batch.column("vec_id").to_numpy()[row]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.of_rows(group, ids), pa.int32()), pa.array(group, pa.int32()), *taken.columns],
                    names=["block", "grp", *taken.schema.names])

    return rows.mapInArrow(run, f"block int, grp int, {ROW_SCHEMA}")


def dealt_queries(queries: DataFrame, groups_of, blocks: Blocks) -> DataFrame:
    """Send queries (``QUERY_SCHEMA``) to the blocks they must see; ``groups_of``
    maps their batch to pairs (query, group)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                dealt = list(blocks.of_queries(*groups_of(part)))
                if dealt:
                    block, query, groups = zip(*dealt)
                    taken = part.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block, pa.int32()), pa.array(groups, pa.list_(pa.int32())), *taken.columns],
                        names=["block", "groups", *taken.schema.names])

    return queries.mapInArrow(run, f"block int, groups array<int>, {QUERY_SCHEMA}")


def best_in_windows(rows: DataFrame, queries: DataFrame, blocks: Blocks, k: int,
                    same_label: bool | None = None) -> DataFrame:
    """The ``k`` best rows for each window of each query: those with the largest
    inner product from ``low`` to ``high``, ties by id, without the query itself.

    ``same_label`` asks for rows with the query's label, or with another one.
    Each task holds the rows of one block and streams its queries past them. What
    comes back are the best of every block, (query_id, tag, vec_id, score).
    """
    nothing = F.lit(None)
    both = rows.withColumns({"is_query": F.lit(False), "groups": nothing, "windows": nothing}).unionByName(
        queries.withColumns({"is_query": F.lit(True), "grp": nothing}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = -1, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, stop in zip(edges[:-1], edges[1:]):
                if start == stop:
                    continue
                if keys[start] // 2 != block:
                    block, held, index = keys[start] // 2, [], None
                part = batch.slice(start, stop - start)
                if keys[start] % 2 == 0:
                    held.append(part.select(["grp", "vec_id", "label", "vector"]))
                    continue
                if index is None and not held:
                    continue  # few rows leave some blocks empty
                if index is None:
                    index, held = _BlockRows(held, k), []
                for at in range(0, part.num_rows, 250):
                    yield index.search(part.slice(at, 250), k, same_label)

    return both.repartitionById(blocks.number, F.col("block")).sortWithinPartitions("block", "is_query") \
        .mapInArrow(run, HIT_SCHEMA)


def merged_best(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each window over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    return hits.groupBy("query_id", "tag", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class _BlockRows:
    """The rows of a block by group. Of rows with equal label and vector only the
    first k + 1 ids of a group are kept: no query can have more of them."""

    def __init__(self, batches: list[pa.RecordBatch], k: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        group, ids, label = (table.column(c).to_numpy() for c in ("grp", "vec_id", "label"))
        vectors = np.ascontiguousarray(np.concatenate([matrix(b.column("vector")) for b in batches])) + 0.0
        _, copy = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
        order = np.lexsort((ids, copy, label, group))
        keys = np.column_stack([group, label, copy])[order]
        kept = order[_rank(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) <= k]
        kept = kept[np.lexsort((ids[kept], group[kept]))]
        self.ids, self.labels, self.vectors = ids[kept], label[kept], vectors[kept]
        _, twin, copy = np.unique(np.column_stack([group, copy])[kept], axis=0, return_index=True, return_inverse=True)
        self.twin = twin[copy.ravel()]  # the first row of the group with the same vector
        self.groups, first = np.unique(group[kept], return_index=True)
        self.edges = np.r_[first, len(kept)]

    def search(self, queries: pa.RecordBatch, k: int, same_label: bool | None) -> pa.RecordBatch:
        vectors, ids, labels = matrix(queries.column("vector")), *(
            queries.column(c).to_numpy() for c in ("vec_id", "label"))
        windows = queries.column("windows")
        owner = np.repeat(np.arange(len(ids)), windows.value_lengths().to_numpy())
        tag, low, high = (x.to_numpy() for x in windows.flatten().flatten())
        wanted = queries.column("groups")
        asking = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy())
        wanted = wanted.flatten().to_numpy()
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for group in np.intersect1d(wanted, self.groups):
            at = int(np.searchsorted(self.groups, group))
            part = slice(self.edges[at], self.edges[at + 1])
            chosen = np.zeros(len(ids), bool)
            chosen[asking[wanted == group]] = True
            window = np.flatnonzero(chosen[owner])
            # Products can differ in the last bit between columns, so copies share one.
            scores = (vectors[chosen] @ self.vectors[part].T)[:, self.twin[part] - self.edges[at]]
            scores = scores[(np.cumsum(chosen) - 1)[owner[window]]]
            fits = (scores >= low[window, None]) & (scores <= high[window, None])
            fits &= self.ids[part] != ids[owner[window], None]
            if same_label is not None:
                fits &= (self.labels[part] == labels[owner[window], None]) == same_label
            hit, row = np.nonzero(fits)
            found = [window[hit], row + self.edges[at], scores[hit, row]]
            best = self._first([np.concatenate(x) for x in zip(best, found)], k)
        window, row, _ = best
        # Summed the same way for every row, so that copies get exactly equal scores.
        score = np.einsum("ij,ij->i", vectors[owner[window]], self.vectors[row])
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[owner[window]], tag[window], self.ids[row], score)],
            names=["query_id", "tag", "vec_id", "score"])

    def _first(self, hits: list[np.ndarray], k: int) -> list[np.ndarray]:
        """The k best of each window; a row found in two groups counts once."""
        window, row, score = hits
        order = np.lexsort((self.ids[row], window))
        window, row, score = window[order], row[order], score[order]
        new = np.r_[True, (window[1:] != window[:-1]) | (self.ids[row[1:]] != self.ids[row[:-1]])][:len(row)]
        window, row, score = window[new], row[new], score[new]
        order = np.lexsort((self.ids[row], -score, window))
        window, row, score = window[order], row[order], score[order]
        kept = _rank(np.r_[True, window[1:] != window[:-1]][:len(row)]) < k
        return [window[kept], row[kept], score[kept]]


def _rank(new: np.ndarray) -> np.ndarray:
    """Place of each item in its group, where ``new`` marks the first of each."""
    at = np.arange(len(new))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest number of each row that isn't -inf; -inf if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
