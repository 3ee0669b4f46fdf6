"""Finding and collapsing passages that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with some period three times
or more and that no neighbouring word extends. Short periods are found by
comparing the words with themselves, moved by the period. For longer ones, a
string synchronising set is taken at each dyadic scale: the places where a gram's
hash is the least around. What is chosen depends on the text right there and on
nothing else, so a run has its places again one period further on. Two places in
succession with equal contexts, about as long as the period, therefore propose
it. Places where the text itself repeats at a much smaller period are left out
of the set, which keeps it small; the runs they lie in are known by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.anchors import joined, window_minima
from formcast.llm.documents import keyed_texts, public_id, small_batches
from formcast.llm.repeated_words import word_units

RUN_SCHEMA = ("doc_id long, n_words long, n_runs long, start long, length long, period long, "
              "runs array<struct<start: long, length: long, period: long>>, text string")
#: Periods found by direct comparison, and the scale at which the search for longer ones starts.
SHORT_PERIODS, FIRST_SCALE = 28, 8
_NEVER = np.uint64(2**64 - 1)


def collapse_periodic_runs(docs: DataFrame, min_length: int = 24, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Find all runs of at least ``min_length`` words and keep one period of each.

    Returns one row per input row: (doc_id, n_words, n_runs, start, length, period,
    runs, text). ``runs`` holds every run by start and period, where ``start`` is
    the number of its first word; (start, length, period) is the one repeated most
    often, the first and shortest on a tie, or null. ``text`` has the words that
    lie in no run, or only in the first period of those they lie in, joined by one
    space. Words are parted by ASCII white space; an empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [
            pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])), pa.binary()]
        names = ["doc_id", "n_words", "n_runs", "start", "length", "period", "runs", "text"]
        for batch in small_batches(batches):
            units, offsets = word_units(batch)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for row, *one in find_runs(units, offsets):
                if one[1] >= min_length:
                    found.setdefault(row, []).append(tuple(one))
            rows = []
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(),
                                                   batch.column("text").to_pylist())):
                words, runs = text.split(), sorted(found.get(i, []), key=lambda r: (r[0], r[2]))
                best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
                rows.append((doc_id, len(words), len(runs), *best, [
                    dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(_kept(words, runs))))
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            arrays[-1] = arrays[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return keyed_texts(docs, id_col, text_col).select("doc_id", "text").mapInArrow(run, RUN_SCHEMA) \
        .withColumn("doc_id", public_id())


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, stop)
    return kept + words[at:]


def find_runs(units: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, start, length, period) of every run of three periods or more; row r
    has the units offsets[r]:offsets[r + 1]."""
    sizes = np.diff(offsets)
    rows = np.argsort(-sizes, kind="stable")  # the longest first, so that short rows can be cut off
    ends = np.cumsum(sizes[rows] + 1)
    # Every row is closed by a unit of its own, which no run can reach over.
    text = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[~inside] = joined(np.arange(len(rows), dtype=np.uint64), _NEVER)
    order = np.repeat(offsets[rows] - (ends - sizes[rows] - 1), sizes[rows]) + np.flatnonzero(inside)
    text[inside] = units[order]

    runs: dict[tuple[int, int], int] = {}  # the smallest period of each stretch
    for period in range(1, SHORT_PERIODS + 1):
        part = text[:_end_of_rows(ends, sizes[rows], 3 * period)]
        for start, stop in _stretches(part[period:] == part[:-period], 2 * period):
            runs.setdefault((start, stop + period), period)
    scale, grams = 1, text
    while 10 * scale <= (sizes.max() if len(sizes) else 0):
        grams = grams[:_end_of_rows(ends, sizes[rows], 10 * scale)]
        if scale >= FIRST_SCALE:
            for start, stop, period in _long_runs(text, grams, scale, runs):
                runs[start, stop] = min(period, runs.get((start, stop), period))
        grams = joined(grams[:-scale], grams[scale:])
        scale *= 2
    for (start, stop), period in runs.items():
        place = int(np.searchsorted(ends, start, side="right"))
        row = int(rows[place])
        yield row, start - int(ends[place] - sizes[row] - 1), stop - start, period


def _end_of_rows(ends: np.ndarray, sizes: np.ndarray, least: int) -> int:
    """Where the rows of ``least`` units and more end."""
    n = int(np.searchsorted(-sizes, -least, side="right"))
    return int(ends[n - 1]) if n else 0


def _stretches(flags: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``least`` set flags and more."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= least
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def synchronising_set(grams: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Places i where the gram at i or at i + scale has the least hash of all grams
    between them; grams of a period up to a third of the scale don't count."""
    covered = np.zeros(len(grams) + 1, np.int64)
    for (start, stop), period in runs.items():
        if 3 * period <= scale <= stop - start and start < len(grams):
            covered[start] += 1
            covered[min(stop - scale + 1, len(grams))] -= 1
    values = np.where(np.cumsum(covered[:-1]) > 0, _NEVER, grams)
    if len(values) <= scale:
        return np.zeros(0, np.int64)
    least = window_minima(values, scale + 1)
    return np.flatnonzero(((values[:-scale] == least) | (values[scale:] == least)) & (least != _NEVER))


def _long_runs(text: np.ndarray, grams: np.ndarray, scale: int,
               runs: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int]]:
    """(start, stop, period) of runs with a period from 3.5 to 7 times the scale."""
    places = synchronising_set(grams, scale, runs)
    wide = joined(grams[:-scale], grams[scale:])
    wide = joined(wide[:-2 * scale], wide[2 * scale:])  # contexts of four times the scale
    starts, periods = [], []
    for length in range(4 * scale, 8 * scale, scale):
        # A context as long as the period occurs again after one period and not before.
        # In a run of three periods it fits twice, either right of a place or around it.
        for left in (0, length // 2):
            at = places - left
            at = at[(at >= 0) & (at + length < len(wide) + 4 * scale)]
            context = joined(wide[at], wide[at + length - 4 * scale])
            order = np.argsort(context, kind="stable")
            at, context = at[order], context[order]
            period = at[1:] - at[:-1]
            right = (context[1:] == context[:-1]) & (period <= length) & (4 * period > 3 * length)
            starts.append(at[:-1][right])
            periods.append(period[right])
    start, period = np.concatenate(starts), np.concatenate(periods)
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Proposals of one period that overlap lie in one run.
    first = np.r_[True, (period[1:] != period[:-1]) | (start[1:] - start[:-1] > 3 * scale)][:len(start)]
    known = (-1, -1, 0)
    for at, size in zip(start[first].tolist(), period[first].tolist()):
        if known[2] == size and at < known[1]:
            continue
        known = (_reach(text, at, size, -1), _reach(text, at, size, 1) + size, size)
        if known[1] - known[0] >= 3 * size:
            yield known


def _reach(text: np.ndarray, at: int, period: int, step: int) -> int:
    """How far left or right of ``at`` the text equals itself one period later."""
    size = 64
    while True:
        low, high = (max(at - size, 0), at) if step < 0 else (at, min(at + size, len(text) - period))
        differs = np.flatnonzero(text[low:high] != text[low + period:high + period])
        if len(differs):
            return low + int(differs[-1]) + 1 if step < 0 else low + int(differs[0])
        at = low if step < 0 else high
        if high - low < size:
            return at
        size *= 2
