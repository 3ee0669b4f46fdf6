"""Repeated spans: gathering segments that may repeat, and cutting spans out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.anchors import RepeatSketch, Segments, whole_groups
from formcast.llm.documents import ragged, small_batches

#: A place where a segment occurs, as it lies in the ``places`` column.
PLACE = np.dtype([("doc_id", "<i8"), ("doc_key", "<i8"), ("start", "<i8")])
SEGMENT_SCHEMA = "anchor long, content binary, places binary"
SPAN_SCHEMA = "doc_id long, doc_key long, start long, stop long"


def repeated_segments(texts: DataFrame, sketch: RepeatSketch,
                      split: Callable[[pa.RecordBatch], tuple[Segments, np.ndarray, Callable]],
                      limit: int = 32 << 20) -> DataFrame:
    """Segments whose anchor may occur twice, clustered by anchor.

    Equal segments of a partition become one row with the list of their
    places, so of a passage that a third of all documents share a partition
    sends one row for each anchor, however many of its documents have it.
    """
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.binary()), ("places", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], list[bytes]] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in held], pa.int64()), pa.array([k[1] for k in held], pa.binary()),
                pa.array([b"".join(v) for v in held.values()], pa.binary())], schema=schema)

        for batch in small_batches(batches):
            found, offsets, content_of = split(batch)
            found = found.where(sketch.may_repeat(found.anchor))
            place = np.zeros(len(found.row), PLACE)
            place["doc_id"] = batch.column("doc_id").to_numpy()[found.row]
            place["doc_key"] = batch.column("doc_key").to_numpy()[found.row]
            place["start"] = found.first - offsets[found.row]
            places = place.tobytes()
            for i, (anchor, first, last) in enumerate(zip(found.anchor.view(np.int64).tolist(),
                                                          found.first.tolist(), found.last.tolist())):
                content = content_of(first, last)
                at = places[i * PLACE.itemsize:(i + 1) * PLACE.itemsize]
                known = held.get((anchor, content))
                if known is None:
                    held[anchor, content] = [at]
                    size += len(content) + 200
                else:
                    known.append(at)
                    size += 60
            if size >= limit:
                yield rows()
                held.clear()
                size = 0
        if held:
            yield rows()

    return (texts.mapInArrow(gather, SEGMENT_SCHEMA)
            .repartition("anchor").sortWithinPartitions("anchor"))


def spans_of_groups(segments: DataFrame,
                    compare: Callable[[pa.Table], tuple[np.ndarray, ...]]) -> DataFrame:
    """Apply ``compare`` to the segments, all those of an anchor together. It
    returns the columns of ``SPAN_SCHEMA``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            out = compare(table)
            if len(out[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out],
                                                 names=["doc_id", "doc_key", "start", "stop"])

    return segments.mapInArrow(run, SPAN_SCHEMA)


def runs_at_places(flagged: np.ndarray, row: np.ndarray, offset: np.ndarray, place: np.ndarray,
                   first_place: np.ndarray, n_places: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of flagged windows as spans, repeated for each place of their row."""
    here = np.flatnonzero(flagged)
    if not len(here):
        return (np.zeros(0, np.int64),) * 4
    new = np.r_[True, (np.diff(here) > 1) | (row[here][1:] != row[here][:-1])]
    first, last = here[new], here[np.r_[np.flatnonzero(new)[1:], len(here)] - 1]
    run, nth = ragged(n_places[row[first]])
    at = place[first_place[row[first]][run] + nth]
    return (at["doc_id"], at["doc_key"], at["start"] + offset[first][run],
            at["start"] + offset[last][run] + window)


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as maximal spans in order; touching ones become one."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[new], reach[np.r_[new[1:], len(starts)] - 1]


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with the list of its spans (null: none). Its spans come
    from its own text, so the list is bounded by the text."""
    listed = (spans.groupBy("doc_id", "doc_key")
              .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
              .select(F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key"),
                      F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")))
    return texts.join(listed, (texts.doc_id == listed._id) & (texts.doc_key == listed._key), "left") \
        .drop("_id", "_key")
