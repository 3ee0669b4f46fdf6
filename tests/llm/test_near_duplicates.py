"""Fingerprints and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from formcast.llm.near_duplicates import keep_one_per_group, linked_fingerprints, near_duplicate_groups, \
    trie_components
from tests.llm.texts import SCHEMA, odd_rows, prose


def slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), seed=42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, distance):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def clustered(rng, n):
    centres = [rng.getrandbits(64) for _ in range(n // 20 + 1)]
    out = set()
    while len(out) < n:
        value = rng.choice(centres)
        for _ in range(rng.randrange(6)):
            value ^= 1 << rng.randrange(64)
        out.add(value)
    return sorted(out)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_trie_join_equals_all_pairs(distance):
    values = clustered(random.Random(distance), 400)
    got = trie_components(np.array(values, np.uint64), np.zeros(len(values), np.int64), distance, most=100)
    slow = slow_components(values, distance)
    assert [[g == h for h in got] for g in got] == [[g == h for h in slow] for g in slow]


@pytest.mark.parametrize("max_node", [5, 100_000])
def test_links_connect_all_near_fingerprints(spark, max_node):
    values = clustered(random.Random(9), 300)
    table = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    place = {int(np.uint64(v).astype(np.int64)): i for i, v in enumerate(values)}
    links = [(place[r.a], place[r.b]) for r in linked_fingerprints(table, 2, max_node).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 64 for a, b in links)
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    assert [find(i) for i in range(len(values))] == slow_components(values, 2)


def test_groups_of_documents(spark):
    rows = prose(random.Random(5), 150) + odd_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    prints = [slow_fingerprint(t) for _, t in rows]
    roots = slow_components(prints, 2)
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        members = [rows[j][0] for j in range(len(rows)) if roots[j] == roots[i]]
        expected.append((doc_id, f"{prints[i]:016x}", None if None in members else min(members)))
    assert got == sorted(expected, key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = prose(random.Random(8), 80) + odd_rows()
    # Columns named like the ones that the operator adds must come through.
    docs = spark.createDataFrame([(i, t, f"own {i}", f"kept {i}") for i, t in rows],
                                 "doc_id long, text string, own_key string, Kept_Id string").repartition(3)
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    first = {i for i, component in groups if i == component}
    got = keep_one_per_group(docs)
    assert got.columns == docs.columns
    kept = got.collect()
    assert {r.doc_id for r in kept} == first
    assert {tuple(r) for r in kept} == {(i, t, f"own {i}", f"kept {i}") for i, t in rows if i in first}
    assert len(kept) == len({(i, t) for i, t in rows if i in first})
