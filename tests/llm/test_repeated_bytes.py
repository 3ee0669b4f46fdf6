"""Byte strings against a comparison of all strings; suffix order against sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from formcast.llm.repeated_bytes import common_prefix, eight_bytes, remove_repeated_bytes, suffix_array
from tests.llm.texts import SCHEMA, odd_rows, prose


def expected(rows, length):
    first, out = {}, []
    unique = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    for at, (doc_id, text) in enumerate(unique):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], (at, i))
    for at, (doc_id, text) in enumerate(unique):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] != (at, i):
                gone[i:i + length] = True
        spans = int(np.sum(gone[1:] & ~gone[:-1]) + gone[0])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out += [(doc_id, len(data), int(gone.sum()), spans, kept)] * rows.count((doc_id, text))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [3, 4])
def test_equals_comparison_of_all_strings(spark, seed):
    rows = prose(random.Random(seed), 100) + [r for r in odd_rows() if r[0] != 905]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    for length in (20, 100):
        got = sorted(((a, b, c, d, bytes(e)) for a, b, c, d, e in
                      remove_repeated_bytes(docs, length).collect()), key=str)
        assert got == expected(rows, length)


def test_two_texts_of_one_id_are_two_documents(spark):
    docs = spark.createDataFrame([(1, "x" + "abcdefgh" * 2, ""), (1, "y" + "abcdefgh" * 2, "")], SCHEMA)
    assert sum(r.n_removed for r in remove_repeated_bytes(docs, 16).collect()) == 16


@pytest.mark.parametrize("symbols", [1, 2, 4, 255])
def test_suffix_array_sorts(symbols):
    rng = np.random.default_rng(symbols)
    for n in (1, 2, 9, 300):
        text = rng.integers(0, symbols + 1, n).astype(np.uint8)
        words, data = eight_bytes(text), text.tobytes()
        got = suffix_array(text, words, 400)
        assert sorted(got) == list(range(n))
        suffixes = [data[i:] + bytes(8) for i in got]
        assert all(a.rstrip(b"\0") <= b.rstrip(b"\0") or a <= b for a, b in zip(suffixes, suffixes[1:]))


def test_common_prefix():
    text = np.frombuffer(b"abcdefghijk_abcdefghijx_abc", np.uint8)
    words = eight_bytes(text)
    got = common_prefix(words, np.array([0, 12, 1]), np.array([12, 24, 12]), 9)
    assert got.tolist()[0] == 9 and got.tolist()[2] == 0
