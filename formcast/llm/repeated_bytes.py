"""Removing byte strings that occurred earlier in the corpus, by suffix arrays.

Segments of text that may repeat are brought together by their anchor (see
``anchors``). A suffix array over the differing ones among them shows which
long strings they have in common: neighbours in the array with a common prefix
of the wanted length start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm import anchors
from formcast.llm.documents import binary_parts, keyed_texts, public_id, ragged, small_batches
from formcast.llm.spans import PLACE, merged_spans, repeated_segments, runs_at_places, \
    spans_of_groups, with_spans

CUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
#: Bytes as 64-bit units, so that short grams of them hash well.
_UNITS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)

_POWERS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Strings are judged on the input, may overlap, and never cross documents.
    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row;
    ``kept`` is binary, as a cut can fall within a character. Texts shorter
    than ``length`` keep all.
    """
    gram = max(1, length // 3)
    texts = keyed_texts(docs, id_col, text_col)

    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = binary_parts(batch.column("text"))
        return anchors.segments(_UNITS[data], offsets, length, gram).anchor

    def split(batch: pa.RecordBatch):
        data, offsets = binary_parts(batch.column("text"))
        whole = data.tobytes()
        return (anchors.segments(_UNITS[data], offsets, length, gram), offsets,
                lambda first, last: whole[first:last + length])

    sketch = anchors.repeat_sketch(texts, anchors_of, anchors_per_byte=0.03)
    spans = spans_of_groups(repeated_segments(texts, sketch, split),
                            lambda table: earlier_strings(table, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out: list[list] = [[], [], [], [], []]
            for doc_id, text, starts, stops in zip(*(batch.column(c).to_pylist() for c in
                                                     ("doc_id", "text", "starts", "stops"))):
                starts, stops = merged_spans(np.array(starts or [], np.int64), np.array(stops or [], np.int64))
                edges = [0, *np.ravel(np.column_stack([starts, stops])).tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for column, value in zip(out, (doc_id, len(text), len(text) - len(kept), len(starts), kept)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in out[:4]), pa.array(out[4], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, spans).mapInArrow(cut, CUT_SCHEMA).withColumn("doc_id", public_id())


def earlier_strings(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Spans of the strings of ``length`` bytes that start earlier elsewhere
    among the segments of a table."""
    merged: dict[tuple[int, bytes], list[bytes]] = {}
    for key, places in zip(zip(table.column("anchor").to_pylist(), table.column("content").to_pylist()),
                           table.column("places").to_pylist()):
        merged.setdefault(key, []).append(places)
    content = [key[1] for key in merged]
    sizes = np.fromiter((sum(map(len, v)) for v in merged.values()), np.int64, len(merged)) // PLACE.itemsize
    place = np.frombuffer(b"".join(x for v in merged.values() for x in v), PLACE)
    row_of_place, _ = ragged(sizes)
    order = np.lexsort((place["start"], place["doc_key"], place["doc_id"], row_of_place))
    place = place[order]
    first = np.cumsum(sizes) - sizes
    # Equal segments: all of a later one starts earlier, at the first of them.
    later = place != place[first[row_of_place]]
    lengths = np.fromiter(map(len, content), np.int64, len(content))
    whole = place[later]
    spans = [(whole["doc_id"], whole["doc_key"], whole["start"],
              whole["start"] + lengths[row_of_place[later]])]
    # Differing segments with a common anchor can share strings as well.
    anchor = np.fromiter((key[0] for key in merged), np.int64, len(merged))
    _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(members[group] > 1)
    if len(rows):
        spans.append(_shared_strings([content[i] for i in rows], place[first[rows]], length))
    return tuple(np.concatenate(x) for x in zip(*spans))


def _shared_strings(content: list[bytes], place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    text = np.frombuffer(b"".join(content), np.uint8)
    lengths = np.fromiter(map(len, content), np.int64, len(content))
    row, offset = ragged(lengths)
    inside = offset <= lengths[row] - length  # strings that end within their segment
    words = eight_bytes(text)
    order = suffix_array(text, words, length)
    order = order[inside[order]]
    same = common_prefix(words, order[:-1], order[1:], length) >= length
    string = np.cumsum(np.r_[0, ~same])
    at = place[row[order]]
    at["start"] += offset[order]
    by_place = np.lexsort((at["start"], at["doc_key"], at["doc_id"], string))
    earliest = at[by_place][np.searchsorted(string, string)]
    flagged = np.zeros(len(text), bool)
    flagged[order[by_place]] = at[by_place] != earliest
    each = np.ones(len(content), np.int64)
    return runs_at_places(flagged, row, offset, place, np.arange(len(content)), each, length)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts like them."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    out = padded
    for step in (1, 2, 4):
        out = (out[:len(out) - step] << np.uint64(8 * step)) | out[step:]
    return out[:len(text)]


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` sorted by the suffix that starts there, as far as its
    first ``depth`` bytes decide, in two stages.

    Suffixes smaller than their successor, the one a byte further on, are
    sorted directly. In a bucket of suffixes with the same first byte they come
    last. All others follow from a scan of the buckets in order: each suffix met
    puts its predecessor, if that is greater than itself, at the next free place
    of the predecessor's bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # The first differing byte after a run of equal ones decides the whole run.
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    rises = np.r_[text[1:][ends[:-1]] > text[ends[:-1]], False]
    smaller = np.repeat(rises, np.diff(np.r_[-1, ends]))
    direct = _sorted_directly(np.flatnonzero(smaller), words, depth)
    bucket = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # its successor is the empty suffix
    out = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        scanned = []
        while len(wave):  # runs of this byte lead back into the same bucket
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        scanned.append(direct[bucket[byte]:bucket[byte + 1]])
        found = np.concatenate(scanned)
        out.append(found)
        before = found[found > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            for part in np.split(before[order], np.flatnonzero(np.diff(first[order])) + 1):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time; only those still equal go on."""
    out = places[np.argsort(words[places], kind="stable")]
    key = words[out]
    group = np.cumsum(np.r_[True, key[1:] != key[:-1]])[:len(out)]
    tied = np.arange(len(out))
    for step in range(8, depth, 8):
        equal = group[1:] == group[:-1]
        open_ = np.r_[equal, False] | np.r_[False, equal] if len(group) else np.zeros(0, bool)
        tied, group = tied[open_], group[open_]
        if not len(tied):
            break
        at = out[tied] + step
        key = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], np.uint64(0))
        order = np.lexsort((key, group))
        out[tied] = out[tied][order]
        key, group = key[order], group[order]
        group = np.cumsum(np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
    return out


def common_prefix(words: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of suffix pairs, as far as ``limit`` bytes."""
    out = np.zeros(len(left), np.int64)
    going = np.arange(len(left))
    for step in range(0, limit, 8):
        a, b = left[going] + step, right[going] + step
        fits = np.maximum(a, b) < len(words)
        going, a, b = going[fits], a[fits], b[fits]
        equal_bytes = 8 - np.searchsorted(_POWERS, words[a] ^ words[b], side="right")
        out[going] = step + equal_bytes
        going = going[equal_bytes == 8]
    return np.minimum(out, limit)
