"""Player ids of historical games."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.plans import identities as I
from formcast.plans.history import load_games
from formcast.plans.identities_sql import HISTORY_BY_PLAYER_ID_SQL
from formcast.sources.tables import read_table
from tests.compare import assert_same


def test_equals_sql_and_ignores_repeated_spells(spark, duck, sf_dir):
    rosters = read_table(spark, sf_dir, "season_rosters")
    games = I.history_by_player_id(load_games(spark, sf_dir), rosters.unionByName(rosters))
    assert_same(games, duck, HISTORY_BY_PLAYER_ID_SQL)


def test_namesakes_come_apart_and_a_trade_restarts_nothing(spark):
    # Made-up players: two called Sam Hill, one of whom changes teams.
    day = dt.date(2000, 11, 1)
    spells = [(1, "Sam Hill", 2001, "AAA", "2000-10-01", "2000-11-10"),
              (1, "Sam Hill", 2001, "BBB", "2000-11-11", "2001-04-01"),
              (2, "Sam Hill", 2001, "CCC", "2000-10-01", "2001-04-01"),
              (3, "Sam Hill", 2001, "CCC", "2001-01-01", "bad"), (None, "Sam Hill", 2001, "CCC", "2000-10-01", "2001-04-01")]
    rosters = spark.createDataFrame(spells, "player_id long, player_name string, season long, team string,"
                                            " from_date string, to_date string")
    played = [(0, "AAA", 0, 10), (1, "CCC", 0, 50), (2, "AAA", 1, 20), (3, "BBB", 11, 40), (4, "CCC", 300, 9),
              (5, "AAA", 200, 7)]
    games = spark.createDataFrame(
        [(i, "Sam Hill", team, 2001, day + dt.timedelta(after), *[pts] * 6) for i, team, after, pts in played],
        "line_id long, player_name string, team string, season_year int, game_date date, pts long, reb long,"
        " ast long, stl long, blk long, tov long")
    rows = {r.line_id: (r.player_id, r.n_candidates, r.b2b_flag, r.pts_szn_avg)
            for r in I.history_by_player_id(games, rosters).collect()}
    assert rows == {0: (1, 1, 0, None), 1: (2, 1, 0, None), 2: (1, 1, 1, 10.0), 3: (1, 1, 0, 15.0),
                    4: (None, 0, None, None), 5: (None, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf_dir", "small_dir"])
def test_days_with_two_teams_are_reported(spark, request, folder):
    sf = request.getfixturevalue(folder)
    stored = I.run_history_by_player_id(spark, sf).cache()
    known = stored.where("player_id is not null")
    assert known.count() > 0.9 * stored.count()
    wrong = {(r.player_id, r.game_date) for r in I.two_team_days(stored).collect()}
    counted = known.groupBy("player_id", "game_date").agg(F.countDistinct("team").alias("n")).where("n > 1").collect()
    assert wrong == {(r.player_id, r.game_date) for r in counted}
