"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from formcast.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm.texts import SCHEMA, odd_rows


def slow_runs(words, min_length=0):
    """Every maximal stretch of three or more periods, with its smallest period."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(3 * period, min_length):
                    runs.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def periodic_words(rng, n):
    """Made-up words with runs of many periods, some within the period of others."""
    words = []
    while len(words) < n:
        unit = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 60))]
        if rng.random() < 0.5:
            unit[:1] = [unit[0]] * rng.randrange(1, 80)
        if rng.random() < 0.4:
            unit = unit * rng.randrange(3, 6) + [rng.choice("xyz")]
        size = int(len(unit) * rng.choice([1, 2, 3, 3, 3.1, 4, 7]))
        words += (unit * 8)[:size]
        words += [f"n{rng.randrange(99)}" for _ in range(rng.randrange(3))]
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_search_of_all_periods(seed):
    rng = random.Random(seed)
    texts = [periodic_words(rng, rng.choice([0, 1, 30, 200, 900])) for _ in range(12)]
    texts += [[rng.choice("ab") for _ in range(300)], ["a"] * 500, list("abaab") * 90]
    names = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    codes = np.random.default_rng(1).integers(0, 2**63, len(names)).astype(np.uint64)
    units = codes[[names[w] for t in texts for w in t]]
    found = [[] for _ in texts]
    for row, *run in find_runs(units, np.r_[0, np.cumsum([len(t) for t in texts])]):
        found[row].append(tuple(run))
    for text, runs in zip(texts, found):
        assert sorted(runs) == slow_runs(text)


def test_collapsed_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(periodic_words(rng, 400))) for i in range(40)]
    rows += [r for r in odd_rows() if r[0] != 906] + [(1, "  x \x1c")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    expected = []
    for i, text in rows:
        words = [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        runs = slow_runs(words, 24)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        expected.append((i, len(words), len(runs), *best, runs,
                         " ".join(w for k, w in enumerate(words) if k not in dropped)))
    got = [(*r[:6], [tuple(x) for x in r.runs], r.text) for r in collapse_periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table_and_very_long_text(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collapse_periodic_runs(docs).count() == 0
    long = " ".join(f"w{i % 30_011}" for i in range(100_000))
    (row,) = collapse_periodic_runs(spark.createDataFrame([(1, long, "")], SCHEMA)).collect()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 100_000, 30_011)
    assert len(row.text.split()) == 30_011
