"""Backtest, results against the board, and predictions for quoted players."""

from __future__ import annotations

import datetime as dt

import pytest

from formcast.plans import accuracy as A
from formcast.plans.current import load_current
from formcast.plans.features import scoring_base
from formcast.plans.quoted import quoted_base
from formcast.plans.teams import load_defense


def test_accuracy_hand_worked(spark):
    day = dt.date(2027, 1, 10)
    board = spark.createDataFrame(
        [(1, "pts", "AAA", day, 20.0, 22.5, "High Book", 18.5, "Low Book"),
         (1, "reb", "AAA", day, 5.0, 5.0, "High Book", None, None),
         (2, "pts", "BBB", None, None, 10.5, "High Book", 9.5, "Low Book")],
        "player_id long, prop_type string, team string, date date, prediction double, high_line double,"
        " high_sportsbook string, low_line double, low_sportsbook string")
    fixtures = spark.createDataFrame([("AAA", "g1")], "team string, game_id string")
    results = spark.createDataFrame([(1, "g1", 21, 6, 0, 0, 0, 0), (1, "g2", 99, 9, 0, 0, 0, 0)],
                                    "player_id long, game_id string, pts long, reb long, ast long, stl long,"
                                    " blk long, tov long")
    out = A.prediction_accuracy(board, fixtures, results).cache()
    rows = {(r.player_id, r.prop_type, r.bound): (r.actual, r.error, r.verdict, r.outcome, r.hit) for r in out.collect()}
    assert rows == {
        (1, "pts", "high"): (21, -1.0, "Under", "Under", True),
        (1, "pts", "low"): (21, -1.0, "Over", "Over", True),
        (1, "reb", "high"): (6, -1.0, "Push", "Over", None),
        (1, "reb", "low"): (6, -1.0, None, None, None),
        (2, "pts", "high"): (None, None, None, None, None),
        (2, "pts", "low"): (None, None, None, None, None)}
    books = {(r.prop_type, r.sportsbook): (r.n_played, r.mean_absolute_error, r.hit_share)
             for r in A.book_accuracy(out).collect()}
    assert books[("pts", "High Book")] == (1, 1.0, 1.0) and books[("reb", "High Book")] == (1, 1.0, None)


def test_quoted_fixture_sets_opponent_place_and_rest(spark):
    day = dt.date(2027, 1, 10)
    base = spark.createDataFrame([(i, "AAA", dt.date(2027, 1, 9), None, None, None) for i in (1, 2, 3, 4)],
                                 "player_id long, team string, last_game date, matchup string, away_flag int,"
                                 " b2b_flag int")
    best = spark.createDataFrame(
        [(1, day, "AAA", "BBB"), (2, dt.date(2027, 1, 11), "CCC", "AAA"), (3, day, None, "AAA")],
        "player_id long, date date, home_team_abbr string, away_team_abbr string")
    found = {r.player_id: (r.matchup, r.away_flag, r.b2b_flag) for r in quoted_base(base, best).collect()}
    assert found == {1: ("BBB", 0, 1), 2: ("CCC", 1, 0), 3: (None, 1, 1)}
