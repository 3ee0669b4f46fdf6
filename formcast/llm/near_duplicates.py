"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint's bits are the majority of its shingles' hash bits, so texts that
share most shingles differ in few bits. Pairs within the allowed distance come
from a self-join of a binary trie: node pairs are traversed together, differing
bits add up, and a pair of subtrees over the budget is dropped with all below.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.anchors import whole_groups
from formcast.llm.components import connected_components
from formcast.llm.documents import doc_key, free_name, keyed_texts, public_id, small_batches
from formcast.llm.staging import stage

SPLIT_BITS = 6


def simhash(text: bytes, shingle: int) -> int:
    """64-bit fingerprint of the lower-cased words (A-Z only) of a text."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                          zip(starts, ends[min(shingle, len(words)) - 1:])), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def simhash_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long), one row per input row. Texts
    with fewer words than a shingle are one shingle; without words: zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return keyed_texts(docs, id_col, text_col).select("doc_id", "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text",
                          max_node: int = 100_000) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links, the
    document itself included. Texts without words have fingerprint zero and
    are linked like any other. Fingerprint is 16 lower-case hex digits.
    ``max_node`` bounds the fingerprints that one trie node hands to a task.
    """
    prints = stage(simhash_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    # Equal fingerprints are one node from here on, however many documents have it.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = linked_fingerprints(nodes.select("fingerprint"), max_distance, max_node)
    roots = connected_components(links)
    grouped = stage(nodes.join(roots, nodes.fingerprint == roots.node, "left")
                    .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "groups")
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        public_id(), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        public_id("component_id"))


def linked_fingerprints(prints: DataFrame, max_distance: int, max_node: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance``
    bits of each other; of links that close a circle some are left out.

    Cut into one block more than bits may differ, two linked fingerprints agree
    in a block. So there is a trie for each block, with that block's bits first,
    and only pairs below the same node of the block's last level are traversed.
    Each such node is a group of its own. A node with more than ``max_node``
    fingerprints is parted into the pairs of its descendants ``SPLIT_BITS``
    levels further down that are within the budget.
    """
    if max_distance <= 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    tries = max_distance + 1
    shifts = [64 * t // tries for t in range(tries)] + [64]
    turned = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(t).alias("trie"),
                 (F.shiftleft("fingerprint", a).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - a))
                  if a else F.col("fingerprint")).alias("turned"), F.lit(b - a).alias("depth"))
        for t, (a, b) in enumerate(zip(shifts, shifts[1:]))))).alias("x")).select("fingerprint", "x.*")
    top = F.expr("shiftrightunsigned(turned, cast(64 - depth as int))")
    rows = turned.withColumn("node", F.xxhash64("trie", top))
    masks = [sum(1 << b for b in bits) for k in range(1, max_distance + 1)
             for bits in combinations(range(SPLIT_BITS), k)]
    for _ in range(64 // tries // SPLIT_BITS):
        rows = stage(rows, "trie")
        large = rows.groupBy("node").count().where(F.col("count") > max_node).select("node")
        if large.isEmpty():
            break
        below = F.expr(f"shiftrightunsigned(turned, cast(64 - depth - {SPLIT_BITS} as int)) & {(1 << SPLIT_BITS) - 1}")
        parted = rows.join(large, "node").withColumn("_part", below) \
            .withColumn("_other", F.explode(F.array(*(F.col("_part").bitwiseXOR(F.lit(m)) for m in masks)))) \
            .withColumn("node", F.xxhash64("node", F.least("_part", "_other"), F.greatest("_part", "_other"))) \
            .withColumn("depth", F.col("depth") + SPLIT_BITS).select(*rows.columns)
        rows = rows.join(large, "node", "left_anti").select(*rows.columns).unionByName(parted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node", limit=2 << 20):
            node = table.column("node").to_numpy()
            prints = table.column("fingerprint").to_numpy()
            root = trie_components(table.column("turned").to_numpy().view(np.uint64), node, max_distance)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])],
                                             names=["a", "b"])

    return (rows.select("node", "turned", "fingerprint").repartition("node")
            .sortWithinPartitions("node").mapInArrow(run, "a long, b long"))


def trie_components(values: np.ndarray, group: np.ndarray, budget: int,
                    most: int = 1_000_000) -> np.ndarray:
    """For each value the place of its component's first value, where values of
    one group within ``budget`` differing bits are linked.

    Each group is a binary trie: its sorted values, with a node as the range of
    values that share a prefix. Pairs of nodes go down together, level by level.
    """
    order = np.lexsort((values, group))
    values, group = values[order], group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(values)]
    parent = np.arange(len(values))
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    ones: dict[int, np.ndarray] = {}
    open_ = [(0, np.column_stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)]))]
    while open_:
        level, pairs = open_.pop()
        if len(pairs) > most:
            open_ += [(level, part) for part in np.array_split(pairs, len(pairs) // most + 1)]
            continue
        # Two single values need no more levels: their differing bits are counted at once.
        alone = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        left, right = pairs[alone, 0], pairs[alone, 2]
        near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= budget)
        _connect(parent, left[near], right[near])
        pairs = pairs[~alone]
        if not len(pairs) or level == 64:
            _connect(parent, pairs[:, 0], pairs[:, 2])
            continue
        if level not in ones:
            bit = (values >> np.uint64(63 - level) & np.uint64(1)).astype(np.int64)
            ones[level] = np.r_[0, np.cumsum(bit)]
        a0, a1, b0, b1, differing = pairs.T
        a, b = a1 - ones[level][a1] + ones[level][a0], b1 - ones[level][b1] + ones[level][b0]
        same = a0 == b0
        further = [np.column_stack([a0, a, b0, b, differing]), np.column_stack([a, a1, b, b1, differing]),
                   np.column_stack([a0, a, b, b1, differing + 1]),
                   np.column_stack([a, a1, b0, b, differing + 1])[~same]]
        pairs = np.concatenate(further)
        pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (pairs[:, 4] <= budget)]
        if len(pairs):
            open_.append((level + 1, pairs))
    out = np.empty(len(values), np.int64)
    out[order] = order[_roots(parent)]
    return out


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent[:] = up


def _connect(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        roots = _roots(parent)
        a, b = roots[left], roots[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **groups) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group,
    unchanged. Of rows repeated in the input one stays."""
    own, kept = free_name(docs, "own_key"), free_name(docs, "kept_id")
    first = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **groups) \
        .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(kept)).distinct()
    key = doc_key(docs[id_col], F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return docs.withColumn(own, key).join(first, F.col(id_col).eqNullSafe(F.col(kept)), "left_semi") \
        .dropDuplicates([id_col, own]).drop(own)
