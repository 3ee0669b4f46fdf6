"""Finding text that may occur twice without comparing all of it.

A window is a fixed number of consecutive units (bytes or words) of one
document. Every window is represented by its *anchor*: the unit k-gram within
it whose hash is smallest. The choice depends on nothing but the window's own
content, so equal windows have equal anchors, wherever they lie, and a window
whose anchor occurs once in the corpus occurs once itself. Neighbouring windows
mostly share their anchor; such a run of windows is a *segment*.

Anchors are counted in a count-min sketch. Each partition sends its counts, the
merged sketch never underestimates, and so dropping segments whose anchor is
estimated to occur once loses no repeated window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.documents import binary_parts, small_batches

CHUNK_BITS = 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring pieces from the hashes of each."""
    out = left * _A
    out ^= out >> np.uint64(32)
    out += right
    out *= _B
    out ^= out >> np.uint64(29)
    return out


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units, one for each start."""
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, covered = units, 1
    while covered * 2 <= length:
        out = joined(out[:len(out) - covered], out[covered:])
        covered *= 2
    if covered < length:  # two overlapping pieces cover the rest
        out = joined(out[:n], out[length - covered:][:n])
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    n, covered = len(values) - width + 1, 1
    while covered * 2 <= width:
        values = np.minimum(values[:len(values) - covered], values[covered:])
        covered *= 2
    return np.minimum(values[:n], values[width - covered:][:n])


@dataclass
class Segments:
    """Runs of windows that share an anchor: the rows of a batch they lie in,
    their first and last window start within the batch's units, and the hash
    of the anchor."""
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def where(self, keep: np.ndarray) -> Segments:
        return Segments(self.row[keep], self.first[keep], self.last[keep], self.anchor[keep])


def segments(units: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Segments:
    """Segments of all rows; row r has the units offsets[r]:offsets[r + 1]."""
    width, none = window - gram + 1, np.zeros(0, np.int64)
    if len(units) < window:
        return Segments(none, none, none, none.astype(np.uint64))
    grams = window_hashes(units, gram)
    # The place in the low bits: the leftmost of equal hashes is the smallest. How many
    # bits of the hash decide must not depend on the batch, or equal windows could get
    # different anchors.
    low = np.uint64(32)
    place = np.arange(len(grams), dtype=np.uint64)
    minima = window_minima((grams >> low << low) | place, width)
    chosen = (minima & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    anchor = chosen[first]
    # A run can reach over the end of a row, where windows hold units of two rows.
    row = np.searchsorted(offsets, anchor, side="right") - 1
    first = np.maximum(first, offsets[row])
    last = np.minimum(last, offsets[row + 1] - window)
    return Segments(row, first, last, grams[anchor]).where(first <= last)


@dataclass
class RepeatSketch:
    """Merged count-min sketch, as one bit a cell: counted twice or more."""
    bits: np.ndarray
    cell_bits: int

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row in range(2):
            cell = cells(hashes, row, self.cell_bits)
            found &= (self.bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return found


def cells(hashes: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    """Cell of each hash in one of the sketch's two rows, which lie behind each other."""
    mixed = hashes * (_A, _B)[row] >> np.uint64(64 - cell_bits)
    return mixed.astype(np.int64) + (row << cell_bits)


def repeat_sketch(texts: DataFrame, anchors_of: Callable[[pa.RecordBatch], np.ndarray],
                  anchors_per_byte: float, max_cell_bits: int = 28) -> RepeatSketch:
    """Count the anchors of all texts and merge the partitions' sketches.

    The sketch gets about eight cells for each anchor, so its size follows the
    input up to 2 ** ``max_cell_bits`` cells a row (64 MiB in all by default),
    the only thing sent to driver and executors. Beyond that more anchors are
    estimated to repeat; nothing is lost, later steps just get more to do.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cell_bits = min(max(int(size * anchors_per_byte * 8).bit_length(), CHUNK_BITS), max_cell_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in small_batches(batches):
            held.append(anchors_of(batch))
            n += len(held[-1])
            if n >= 4_000_000:
                yield sketch_rows(np.concatenate(held), cell_bits)
                held, n = [], 0
        if n:
            yield sketch_rows(np.concatenate(held), cell_bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, places in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = counts.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.uint8))
                found = np.bincount(np.frombuffer(places.as_buffer(), np.uint32), minlength=len(total))
                np.minimum(total + np.minimum(found, 2).astype(np.uint8), 2, out=total)
        for chunk, total in counts.items():
            bits = np.packbits(total >= 2, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                              "places": pa.array([bits], pa.binary())})

    kind = "chunk int, places binary"
    merged = texts.mapInArrow(count, kind).repartition("chunk").mapInArrow(merge, kind)
    bits = np.zeros(2 << cell_bits >> 3, np.uint8)
    span = 1 << CHUNK_BITS >> 3
    for chunk, part in merged.collect():  # no more than the sketch's own size
        bits[chunk * span:][:span] = np.frombuffer(bytes(part), np.uint8)
    return RepeatSketch(bits, cell_bits)


def sketch_rows(hashes: np.ndarray, cell_bits: int) -> pa.RecordBatch:
    """One partition's counts: for each chunk of cells the cells it counted."""
    place = np.sort(np.concatenate([cells(hashes, row, cell_bits) for row in range(2)]))
    chunk = place >> CHUNK_BITS
    starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
    low = (place & ((1 << CHUNK_BITS) - 1)).astype(np.uint32)
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array(chunk[starts], pa.int32()),
        "places": pa.array([x.tobytes() for x in np.split(low, starts[1:])], pa.binary())})


def whole_groups(batches: Iterator[pa.RecordBatch], column: str,
                 limit: int = 16 << 20) -> Iterator[pa.Table]:
    """Gather batches sorted by ``column`` into tables of about ``limit``
    bytes, never parting the rows of one value."""
    held: list[pa.Table] = []
    size, wanted = 0, limit
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size < wanted:
            continue
        table = pa.concat_tables(held).combine_chunks()
        keys = table.column(column).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            yield table.slice(0, changes[-1] + 1)
            table = table.slice(changes[-1] + 1)
        held, size = [table], table.nbytes
        wanted = max(limit, 2 * size)
    if held:
        yield pa.concat_tables(held).combine_chunks()
