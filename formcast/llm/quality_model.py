"""Quality scores by the labels of the most similar labelled documents.

Documents become latent-semantic vectors: counts of character patterns and of
repeated words, weighted by how rare they are, projected on the main directions
of a sample. Every document is compared with all labelled vectors, block by
block, and the nearest vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.documents import binary_parts, keyed_texts, public_id, small_batches
from formcast.llm.quality_rules import repeated_word_counts
from formcast.llm.repeated_words import word_units

PATTERNS = 2048


def _character_kinds() -> np.ndarray:
    """Letters by case, digits and bytes of other scripts count as one kind
    each; every other ASCII character is its own."""
    kinds = np.arange(256)
    for kind, members in ((97, range(97, 123)), (65, range(65, 91)), (48, range(48, 58)), (97, range(128, 256))):
        kinds[list(members)] = kind
    return kinds


_KINDS = _character_kinds()


def pattern_shares(batch: pa.RecordBatch) -> np.ndarray:
    """For each text the square roots of its shares of three-character patterns,
    and four measures of repetition and length in the last columns."""
    data, offsets = binary_parts(batch.column("text"))
    n = batch.num_rows
    kinds = _KINDS[data]
    row = np.repeat(np.arange(n), np.diff(offsets))
    out = np.zeros((n, PATTERNS + 4), np.float32)
    if len(kinds) > 2:
        inside = row[2:] == row[:-2]
        codes = (kinds[:-2] * 8191 + kinds[1:-1] * 127 + kinds[2:]) * 40503 >> 7 & PATTERNS - 1
        counts = np.bincount((row[2:] * PATTERNS + codes)[inside], minlength=n * PATTERNS)
        counts = counts.reshape(n, PATTERNS)
        out[:, :PATTERNS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, places = word_units(batch)
    sizes = np.maximum(np.diff(places), 1)
    twice = np.r_[0, np.cumsum(np.r_[False, words[1:] == words[:-1]])] if len(words) else np.zeros(1, np.int64)
    out[:, -4] = np.sqrt((twice[places[1:]] - twice[places[:-1]]) / sizes)
    out[:, -3] = np.sqrt(repeated_word_counts(words, places, 8) / sizes)
    out[:, -2] = np.sqrt(repeated_word_counts(words, places, 3) / sizes)
    out[:, -1] = 1 / np.sqrt(sizes)
    return out


@dataclass
class NeighbourModel:
    """Projection to latent-semantic vectors, and the labelled vectors."""
    centre: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    neighbours: int

    def vectors_of(self, shares: np.ndarray) -> np.ndarray:
        out = ((shares - self.centre) * self.weights) @ self.directions
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def scores(self, shares: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, weighted by similarity. A labelled
        document has no vote on itself."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        out, k = [], min(self.neighbours, len(self.labels))
        for start in range(0, len(shares), 256):
            cosines = self.vectors_of(shares[start:start + 256]) @ self.vectors.T
            asked = doc_ids[start:start + 256]
            place = np.minimum(np.searchsorted(self.ids, asked), len(self.ids) - 1)
            own = np.flatnonzero(self.ids[place] == asked)
            cosines[own, place[own]] = -np.inf
            nearest = np.argpartition(cosines, len(self.labels) - k, axis=1)[:, -k:]
            near = np.take_along_axis(cosines, nearest, axis=1)
            weight = np.where(near > -np.inf, np.maximum(near, 1e-3) ** 8, 0)
            total = weight.sum(axis=1)
            out.append(np.where(total > 0, (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-30), 0.5))
        return np.concatenate(out).astype(np.float64)


def fit_neighbours(shares: np.ndarray, labels: np.ndarray, ids: np.ndarray, dimensions: int = 48,
                   neighbours: int = 15) -> NeighbourModel:
    """Latent-semantic analysis of labelled documents, given in the order of ids."""
    width = PATTERNS + 4
    if not len(labels):
        none = np.zeros(width, np.float32)
        return NeighbourModel(none, none, np.zeros((width, 1), np.float32), np.zeros((0, 1), np.float32),
                              np.zeros(0, np.float32), ids, neighbours)
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + np.float32(0.5)
    weights[-4:] = 1
    centre = shares.mean(axis=0)
    weighted = (shares - centre) * weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    model = NeighbourModel(centre, weights, np.ascontiguousarray(directions[:, -dimensions:]),
                           np.zeros(0), labels.astype(np.float32), ids, neighbours)
    model.vectors = model.vectors_of(shares)
    return model


def labelled_shares(docs: DataFrame, labels: DataFrame, sample: int, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns, labels and ids of at most ``sample`` labelled documents, the same
    ones on every run. Only these come to the driver."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(F.max(label_col).alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("label"),
                pa.array([x.tobytes() for x in pattern_shares(batch).astype(np.float16)], pa.binary())],
                names=["doc_id", "label", "shares"])

    # ``sample`` bounds the broadcast side.
    rows = keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.col("label").cast("int").alias("label"), "text") \
        .mapInArrow(run, "doc_id long, label int, shares binary").dropDuplicates(["doc_id"]) \
        .orderBy("doc_id").toArrow()
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), np.float16)
    return shares.reshape(-1, PATTERNS + 4).astype(np.float32), \
        rows.column("label").to_numpy(), rows.column("doc_id").to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 8000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(doc_id, score, predicted), one row per input row.

    ``score`` (0 to 1) tells how much the text resembles documents labelled 1;
    ``predicted`` is 1 from ``threshold`` on. At most ``sample`` rows of
    ``labels`` are learnt from; null labels are ignored, and without any label
    every score is 0.5. Only the text is looked at; a null text is empty.
    """
    model = fit_neighbours(*labelled_shares(docs, labels, sample, id_col, text_col, label_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.clip(shared.value.scores(
                    pattern_shares(batch), batch.column("doc_id").to_numpy()), 0, 1))],
                names=["doc_id", "score"])

    scored = keyed_texts(docs, id_col, text_col).select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double")
    return scored.select(public_id(), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
