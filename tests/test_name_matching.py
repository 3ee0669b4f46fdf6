"""Proposals for quoted names, against comparing all of them."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from formcast.plans import name_matching as N
from formcast.plans.name_matching_sql import QUOTE_NAME_PROPOSALS_SQL
from tests.compare import assert_same
from tests.conftest import data_root, duck_views


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all(spark):
    rng = random.Random(2)
    known = ["".join(rng.choice("abc ") for _ in range(rng.randrange(0, 14))) for _ in range(150)]
    asked = []
    for name in rng.sample(known, 60) + ["", "a", "ab"]:
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "x"])
        asked.append("".join(letters))
    got = N.similar_names(spark.createDataFrame(list(enumerate(asked)), "value int, name string"),
                          spark.createDataFrame(list(enumerate(known)), "id int, name string"))
    expected = [(i, j, edits(a, b)) for i, a in enumerate(asked) for j, b in enumerate(known) if edits(a, b) <= 2]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_names_are_folded(spark):
    # Made-up names.
    names = ["Luka Đonić", "  LUKA  DONIC Jr.", "Å. B. Ćirić III", "Jr", None, "a b"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    assert [r[0] for r in df.orderBy("i").select(N.folded_name(F.col("n"))).collect()] == [
        "luka donic", "luka donic", "a b ciric", "jr", None, "a b"]


def test_proposals_are_ranked(spark):
    unresolved = spark.createDataFrame([("player", "Jon Smith", 7), ("player", "Nobody", 1), ("team", "Port Bears", 2)],
                                       "kind string, value string, n_quotes long")
    players = spark.createDataFrame([(1, "Jón Smith Jr."), (2, "John Smith"), (3, "Jon Smit"), (4, None)],
                                    "player_id long, player_name string")
    teams = spark.createDataFrame([(9, "PORT BEARS")], "team_id long, full_name string")
    rows = sorted(map(tuple, N.name_proposals(unresolved, players, teams).collect()), key=str)
    assert rows == sorted([
        ("player", "Jon Smith", 7, 1, "Jón Smith Jr.", 0, 1), ("player", "Jon Smith", 7, 2, "John Smith", 1, 2),
        ("player", "Jon Smith", 7, 3, "Jon Smit", 1, 2), ("player", "Nobody", 1, None, None, None, None),
        ("team", "Port Bears", 2, 9, "PORT BEARS", 0, 1)], key=str)


def test_no_pairs_of_all_names(spark):
    folder = os.path.join(data_root(), "sf0.1")  # the smaller ones have no unresolved names
    market = N.MarketInputs(spark, folder)
    proposals = N.name_proposals(N.unresolved_quotes(market.quotes(), market.players, market.teams),
                                 market.players, market.teams)
    plan = proposals._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert proposals.where("proposed_id is not null").count() > 0
    assert_same(proposals, duck_views(folder), QUOTE_NAME_PROPOSALS_SQL)
