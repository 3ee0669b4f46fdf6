"""Word passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from formcast.llm.repeated_words import remove_repeated_words
from tests.llm.texts import SCHEMA, odd_rows, prose


def expected(rows, window):
    places = defaultdict(set)
    for doc_id, text in set(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            places[tuple(words[i:i + window])].add((doc_id, text, i))
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if len(places[tuple(words[i:i + window])]) > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_windows(spark, seed):
    rows = prose(random.Random(seed), 120) + odd_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    for window in (3, 10, 35):
        got = sorted(map(tuple, remove_repeated_words(docs, window).collect()), key=str)
        assert got == expected(rows, window)


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
