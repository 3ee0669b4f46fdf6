"""As-of join against a search of all rows."""

from __future__ import annotations

import random

import pytest

from formcast.operators.asof import as_of_join


@pytest.mark.parametrize("same_time", [False, True])
def test_latest_earlier_row(spark, same_time):
    rng = random.Random(3)
    left = [(i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([None, *range(40)])) for i in range(400)]
    right = [(rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(40)]), i, rng.choice([None, "x"]))
             for i in range(60)]
    got = as_of_join(spark.createDataFrame(left, "id int, name string, day int"),
                     spark.createDataFrame(right, "code string, at int, value int, note string"),
                     {"name": "code"}, "day", "at", same_time)
    assert got.columns == ["id", "name", "day", "value", "note"]
    expected = []
    for i, name, day in left:
        earlier = [(at, value, note or "", note) for code, at, value, note in right if name is not None
                   and code == name and None not in (at, day) and (at < day or same_time and at == day)]
        best = max(earlier, default=(0, None, "", None))
        expected.append((i, name, day, best[1], best[3]))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_earlier_rows(spark):
    left = spark.createDataFrame([(1, "a", 5)], "id int, name string, day int")
    right = spark.createDataFrame([], "code string, at int, value int")
    assert as_of_join(left, right, {"name": "code"}, "day", "at").collect() == [(1, "a", 5, None)]
