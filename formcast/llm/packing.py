"""Packing documents into training sequences of one length.

Harmonic packing: a piece of length n belongs to class k if k pieces of its
length fit into a sequence but not k + 1, and a sequence of class k takes any k
pieces of the class. Which sequence a piece goes to depends on a count alone, so
every partition fills its own sequences and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from formcast.llm.documents import keyed_texts, public_id, small_batches
from formcast.llm.vocabulary import text_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, " \
    "sequence_id long, offset long"


def cut_lengths(length: int, capacity: int, slack: float = 0.02) -> list[int]:
    """Lengths to cut a document of ``length`` ids into.

    Whole sequences come first. The rest is left as it is if it fills its
    class's share of a sequence up to ``slack``; otherwise the largest share
    that it can fill is cut off and what is left is looked at again.
    """
    out = [capacity] * (length // capacity)
    length %= capacity
    while length:
        share = capacity // (capacity // length)
        if share - length > slack * share:
            share = capacity // (capacity // length + 1)
            out.append(share)
            length -= share
        else:
            out.append(length)
            length = 0
    return out


class HarmonicPacker:
    """Fills the sequences of one partition. ``add`` and ``finish`` return the
    pieces of closed sequences as tuples of ``PIECE_SCHEMA``."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            out.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next, offset))
            offset += len(ids) // 4
        self.next += 1
        return out

    def add(self, doc_id: int, ids: bytes) -> list[tuple]:
        """``ids``: four bytes each."""
        out, start, total = [], 0, len(ids) // 4
        for length in cut_lengths(total, self.capacity):
            kind = self.capacity // length
            pieces = self.open.setdefault(kind, [])
            pieces.append((doc_id, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(pieces) == kind:
                out += self._close(self.open.pop(kind))
        return out

    def finish(self) -> list[tuple]:
        """Lay the pieces of all unfilled sequences end to end, cutting where a
        sequence is full; so only the partition's last one is padded."""
        out, row, room = [], [], self.capacity
        for doc_id, start, ids, total in (p for kind in sorted(self.open) for p in self.open[kind]):
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                row.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    out += self._close(row)
                    row, room = [], self.capacity
        self.open = {}
        return out + (self._close(row) if row else [])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them.

    One row for each piece of a document: ``start`` counts the document's ids
    before it, ``ids`` holds its ids as little-endian unsigned 32-bit numbers,
    ``doc_tokens`` counts all of the document's with the end id, and the piece
    lies at ``offset`` of sequence ``sequence_id``. Offsets leave no gaps; a
    sequence shorter than ``capacity`` is padded at its end. ``tokenizer`` is a
    file of a vocabulary that drops white space. An empty or null text is its
    end id. Repeated rows are packed each.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        encoder = text_encoder(tokenizer, keeps_space=False)
        # A retried task reads the same rows and gives the same numbers.
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*pieces))],
                names=names)

        for batch in small_batches(batches):
            found = encoder.encode(batch.column("text").to_pylist())
            pieces = [p for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found)
                      for p in packer.add(doc_id, ids + end)]
            if pieces:
                yield rows(pieces)
        if pieces := packer.finish():
            yield rows(pieces)

    return keyed_texts(docs, id_col, text_col).select("doc_id", "text") \
        .mapInArrow(run, PIECE_SCHEMA).withColumn("doc_id", public_id())
