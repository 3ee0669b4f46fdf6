"""Finding benchmark items in documents, also with small changes.

An item with k edits still shares at least m + 1 - q - kq of its m + 1 - q
character q-grams with the document, all near one diagonal. So shared q-grams
are counted in overlapping bands of diagonals, bands that reach the bound are
retained, and a banded alignment settles each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.documents import binary_parts, doc_key, keyed_texts, public_id, ragged, small_batches
from formcast.llm.repeated_bytes import eight_bytes

GRAM = 10
_FILTER_BITS = 22
#: Shared q-grams that are counted at once.
MOST_HITS = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Lower-case A-Z, and every ASCII white space as a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_SYMBOL = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
MATCH_SCHEMA = "doc_id long, doc_key long, item int, start long, edits int"


def squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain text with one space for every run of white space and no more than three of
    any other symbol in a row, where its rows begin, and the place each byte had.

    Indentation and ruled lines are alike everywhere, so their q-grams tell nothing.
    """
    data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    again = data[1:] == data[:-1]
    kept[3:] &= ~(again[2:] & again[1:-1] & again[:-2] & _SYMBOL[data[3:]]) if len(data) > 3 else True
    kept[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[kept], np.r_[0, np.cumsum(kept)][offsets], np.flatnonzero(kept)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at every place where one fits."""
    words, n = eight_bytes(data), max(len(data) - GRAM + 1, 0)
    out = words[:n] * _MIX
    out ^= words[GRAM - 8:][:n]
    return out * _MIX


class ItemBlock:
    """Items with an index of their q-grams."""

    def __init__(self, texts: list[bytes], max_edits: float):
        self.texts = [squeezed(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0].tobytes() for t in texts]
        self.sizes = np.array([len(t) for t in self.texts])
        # The bound must stay positive, so short items may have fewer edits or none.
        self.edits = np.minimum(self.sizes * max_edits, (self.sizes - GRAM) // GRAM).astype(np.int64)
        self.least = self.sizes + 1 - GRAM - self.edits * GRAM
        grams = [gram_hashes(np.frombuffer(t, np.uint8)) for t in self.texts]
        item, place = ragged(np.array([len(g) for g in grams]))
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, text: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, start, edits) of the best match of each item in each row."""
        grams = gram_hashes(np.frombuffer(text, np.uint8))
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        right = self.grams[known] == grams[at]
        at, known = at[right], known[right]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, low in self._bands(at, known, offsets):
            step = int(self.edits[item]) + 1
            found = self._align(text, int(offsets[row]), int(offsets[row + 1]), item, low, 2 * step)
            if found and found < best.get((row, item), (step, 0)):
                best[row, item] = found
        for (row, item), (edits, start) in best.items():
            yield row, item, start, edits

    def _bands(self, at: np.ndarray, known: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, lowest diagonal) of the bands that reach the bound.

        Edits move a match by as many diagonals at most, so it lies whole in one of the
        bands, each twice as wide as the step to the next one. Bands are counted a
        stretch of the text at a time, so common q-grams cost time but no memory.
        """
        hits = np.r_[0, np.cumsum(self.count[known])]
        reach = int(self.sizes.max() + 2 * self.edits.max() + 2)
        start = -reach
        while start < int(offsets[-1]):
            first = int(np.searchsorted(at, start))
            full = int(np.searchsorted(hits, hits[first] + MOST_HITS))
            stop = max(int(at[full]), start + reach) if full < len(at) else int(offsets[-1])
            part = slice(first, int(np.searchsorted(at, stop + reach)))
            hit, nth = ragged(self.count[known[part]])
            entry = self.first[known[part]][hit] + nth
            place, item = at[part][hit], self.item[entry]
            row = np.searchsorted(offsets, place, side="right") - 1
            step = self.edits[item] + 1
            band = (place - self.place[entry]) // step
            low = np.concatenate([band * step, (band - 1) * step])
            here = (low >= start) & (low < stop)
            key = (np.tile(row * len(self.texts) + item, 2)[here] * (stop - start)) + low[here] - start
            key, count = np.unique(key, return_counts=True)
            pair, low = np.divmod(key, stop - start)
            row, item = np.divmod(pair, len(self.texts))
            enough = count >= self.least[item]
            yield from zip(row[enough].tolist(), item[enough].tolist(), (low[enough] + start).tolist())
            start = stop

    def _align(self, text: bytes, begin: int, end: int, item: int, low: int,
               width: int) -> tuple[int, int] | None:
        """(edits, start) of the item between two diagonals, or None if over the budget."""
        wanted = self.texts[item]
        exact = text.find(wanted, max(low, begin), min(low + width + len(wanted), end))
        if exact >= 0:
            return 0, exact
        edits, diagonal = banded_edits(wanted, text, begin, end, low, width)
        return (edits, max(low + diagonal, begin)) if edits <= self.edits[item] else None


def banded_edits(item: bytes, text: bytes, begin: int, end: int, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text[begin:end]``, on
    the diagonals from ``low`` to ``low + width``; and where the alignment ends,
    as a diagonal above ``low``."""
    at = np.arange(low, low + width + len(item))
    outside = (at < begin) | (at >= end)
    near = np.frombuffer(text, np.uint8)[np.clip(at, 0, len(text) - 1)].astype(np.int16)
    near[outside] = -1
    across = np.arange(width + 1)
    costs = np.zeros(width + 1, np.int64)
    for i, byte in enumerate(item):
        replaced = costs[:-1] + (near[i:i + width] != byte)
        replaced = np.r_[replaced, costs[-1] + 1]
        skipped = np.r_[costs[1:], 1 << 30] + 1
        costs = np.minimum.accumulate(np.minimum(replaced, skipped) - across) + across
    return int(costs.min()), int(costs.argmin())


def exact_places(items: dict[int, bytes], text: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, start, 0) of the first place of each item in each row, for items
    that are too short for a q-gram."""
    for item, wanted in items.items():
        at = text.find(wanted)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            if at + len(wanted) <= offsets[row + 1]:
                yield row, item, at, 0
                at = int(offsets[row + 1]) - 1
            at = text.find(wanted, at + 1)


class LineItems:
    """Items that are found only where they fill whole lines."""

    def __init__(self, texts: list[bytes], first: int):
        self.items: dict[bytes, list[int]] = {}
        for item, text in enumerate(texts, first):
            self.items.setdefault(b" ".join(text.lower().split()), []).append(item)
        self.longest = max(map(len, self.items), default=0)

    def matches(self, data: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, start, 0) of the first match of each item in each row."""
        for row in range(len(offsets) - 1 if self.items else 0):
            lines, at = [], 0
            for line in data[offsets[row]:offsets[row + 1]].split(b"\n"):
                if words := line.lower().split():
                    lines.append((at + len(line) - len(line.lstrip()), b" ".join(words)))
                at += len(line) + 1
            found: dict[int, int] = {}
            for i, (start, key) in enumerate(lines):
                while len(key) <= self.longest:
                    for item in self.items.get(key, ()):
                        found.setdefault(item, start)
                    i += 1
                    if i == len(lines):
                        break
                    key += b" " + lines[i][1]
            for item, start in found.items():
                yield row, item, start, 0


def item_blocks(items: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple]]:
    """Distinct items with a text, in blocks of about ``limit`` bytes."""
    block, size = [], 0
    rows = items.select(F.col(item_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where(F.col("text").isNotNull()).distinct().orderBy("id", "text")
    for row in rows.toLocalIterator():
        if not row.text.strip():
            continue
        block.append((row.id, bytes(row.text)))
        size += len(row.text)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.07, whole_lines_under: int = 0,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """(doc_id, doc_key, item_id, start, edits): items that documents contain.

    One row for each document and item, with its best match: ``start`` is the
    byte where it begins (give or take its edits), ``edits`` the bytes changed,
    up to ``max_edits`` of the item's length; items under 20 bytes must be
    unchanged. Case of A-Z and kinds and amounts of white space
    don't count, nor does how often a symbol is repeated beyond three times.
    Ordinary text contains very short items by chance; those under
    ``whole_lines_under`` bytes must fill whole lines, unchanged. Null and blank
    items are left out. Items are broadcast in blocks of ``block_bytes``, so a
    benchmark of any size can be searched.
    """
    spark, texts, out = docs.sparkSession, keyed_texts(docs, id_col, text_col), None
    id_type = dict(items.dtypes)[item_col]

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                data, offsets = binary_parts(batch.column("text"))
                grams, tiny, lines = shared.value
                found = list(lines.matches(data.tobytes(), offsets))
                plain, begins, places = squeezed(data, offsets)
                near = list(grams.matches(plain.tobytes(), begins)) if grams else []
                near += exact_places(tiny, plain.tobytes(), begins)
                found += [(row, item, int(places[min(at, len(places) - 1)] - offsets[row]), edits)
                          for row, item, at, edits in near]
                if found:
                    row, item, start, edits = map(np.array, zip(*found))
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(row)), batch.column("doc_key").take(pa.array(row)),
                        pa.array(item, pa.int32()), pa.array(start, pa.int64()), pa.array(edits, pa.int32())],
                        names=["doc_id", "doc_key", "item", "start", "edits"])
        return run

    for block in item_blocks(items, item_col, item_text_col, block_bytes):
        def kind(text: bytes) -> int:
            return 2 if len(text) < whole_lines_under else int(len(b" ".join(text.split())) < GRAM)

        block.sort(key=lambda row: kind(row[1]))
        kinds = [[text for _, text in block if kind(text) == k] for k in range(3)]
        tiny = {i: b" ".join(text.translate(_PLAIN).split()) for i, text in enumerate(kinds[1], len(kinds[0]))}
        shared = spark.sparkContext.broadcast((ItemBlock(kinds[0], max_edits) if kinds[0] else None, tiny,
                                               LineItems(kinds[2], len(kinds[0]) + len(kinds[1]))))
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"item int, item_id {id_type}")
        part = texts.mapInArrow(search(shared), MATCH_SCHEMA).join(names, "item")
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], f"{MATCH_SCHEMA}, item_id {id_type}")
    return out.select(public_id(), "doc_key", "item_id", "start", "edits")


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", **search) -> DataFrame:
    """The rows of ``docs`` that contain no item, unchanged."""
    found = find_items(docs, items, id_col=id_col, text_col=text_col, **search) \
        .select(F.col("doc_id").alias("_found_id"), F.col("doc_key").alias("_found_key"))
    own = doc_key(docs[id_col], F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return docs.join(found, docs[id_col].eqNullSafe(found._found_id) & (own == found._found_key), "left_anti")
