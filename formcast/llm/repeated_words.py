"""Removing word passages that occur more than once in the corpus.

Count-min prefilter: every partition counts the anchors of its word windows,
the merged sketch overestimates those counts, and a second pass groups exactly
only windows whose anchor is estimated to repeat. No repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from formcast.llm import anchors
from formcast.llm.documents import keyed_texts, public_id, ragged, small_batches
from formcast.llm.spans import PLACE, merged_spans, repeated_segments, runs_at_places, \
    spans_of_groups, with_spans

REMOVED_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def word_units(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts behind each other, and where each text's begin.
    Words are parted by ASCII white space and taken as they are."""
    words = [text.as_py().split() for text in batch.column("text")]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((h for ws in words for h in map(xxhash.xxh64_intdigest, ws)),
                         np.uint64, int(counts.sum()))
    return hashes, np.r_[0, np.cumsum(counts)]


def remove_repeated_words(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``window`` consecutive words
    which also starts anywhere else, in this or another document.

    All places of a repeated window lose their words, the first one too.
    Returns (doc_id, n_words, n_removed, kept_text), one row per input row;
    kept words are joined by one space. Texts shorter than a window keep all.
    """
    gram = max(1, window * 2 // 5)
    texts = keyed_texts(docs, id_col, text_col)

    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        return anchors.segments(*word_units(batch), window, gram).anchor

    def split(batch: pa.RecordBatch):
        units, offsets = word_units(batch)
        hashes = anchors.window_hashes(units, window)
        return (anchors.segments(units, offsets, window, gram), offsets,
                lambda first, last: hashes[first:last + 1].tobytes())

    def compare(table: pa.Table) -> tuple[np.ndarray, ...]:
        return repeated_windows(table, window)

    sketch = anchors.repeat_sketch(texts, anchors_of, anchors_per_byte=0.02)
    spans = spans_of_groups(repeated_segments(texts, sketch, split), compare)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out: list[list] = [[], [], [], []]
            for doc_id, text, starts, stops in zip(*(batch.column(c).to_pylist() for c in
                                                     ("doc_id", "text", "starts", "stops"))):
                words, kept, at, removed = text.split(), [], 0, 0
                for start, stop in zip(*(x.tolist() for x in merged_spans(
                        np.array(starts or [], np.int64), np.array(stops or [], np.int64)))):
                    kept += words[at:start]
                    removed += stop - start
                    at = stop
                kept += words[at:]
                for column, value in zip(out, (doc_id, len(words), removed, b" ".join(kept))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64()),
                 pa.array(out[3], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    result = with_spans(texts, spans).mapInArrow(cut, REMOVED_SCHEMA)
    return result.withColumn("doc_id", public_id())


def repeated_windows(table: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Exact grouping: spans of the windows that occur twice or more among the
    segments of a table, at every place of the segment they lie in."""
    content, places = table.column("content").to_pylist(), table.column("places").to_pylist()
    hashes = np.frombuffer(b"".join(content), np.uint64)
    lengths = np.fromiter(map(len, content), np.int64, len(content)) // 8
    n_places = np.fromiter(map(len, places), np.int64, len(places)) // PLACE.itemsize
    place = np.frombuffer(b"".join(places), PLACE)
    # A row repeated in the input is one document: its places are equal.
    row_of_place, nth = ragged(n_places)
    several = np.zeros(len(content), bool)
    first_place = np.cumsum(n_places) - n_places
    several[row_of_place[place != place[first_place[row_of_place]]]] = True
    row, offset = ragged(lengths)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    flagged = several[row]
    if same.any():
        group = np.cumsum(np.r_[True, ~same]) - 1
        at = place[first_place[row[order]]]
        at["start"] += offset[order]
        starts = np.flatnonzero(np.r_[True, ~same])
        differs = np.r_[at[1:] != at[:-1], False] & np.r_[same, False]
        mixed = np.logical_or.reduceat(differs | flagged[order], starts)
        flagged[order] |= mixed[group] & (np.r_[same, False] | np.r_[False, same])
    return runs_at_places(flagged, row, offset, place, first_place, n_places, window)
