"""Board, verdicts and serving tables against their reference SQL; publishing
checks keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.plans import board as B
from formcast.plans import board_sql as Q
from formcast.plans.current import load_current
from formcast.plans.players import load_players
from formcast.plans.teams import load_defense
from formcast.sources import io
from tests.compare import assert_same


@pytest.fixture(scope="module")
def board(spark, sf_dir):
    return B.stand_in_board(spark, sf_dir).cache()


def test_prediction_board(board, duck):
    assert_same(board, duck, Q.PREDICTION_BOARD_SQL)


def test_prediction_verdicts(board, duck):
    assert_same(B.prediction_verdicts(board), duck, Q.PREDICTION_VERDICTS_SQL)


def test_serve_lines(board, duck):
    served = B.serve_lines(board)
    assert_same(served, duck, Q.SERVE_LINES_SQL)
    io.assert_unique(served, B.SERVE_KEYS["serve_lines"])


def test_two_games_on_one_date_give_one_item(spark, sf_dir):
    logs = load_current(spark, sf_dir).where("game_date is not null").limit(1).cache()
    both = logs.withColumn("game_id", F.lit("1")).withColumn("pts", F.lit(1).cast("long")).unionByName(
        logs.withColumn("game_id", F.lit("2")).withColumn("pts", F.lit(2).cast("long"))).unionByName(
        logs.withColumn("game_date", F.lit(None).cast("date")))
    assert [r.pts for r in B.serve_game_logs(both).collect()] == [2]


def test_serve_game_logs(spark, sf_dir, duck):
    assert_same(B.serve_game_logs(load_current(spark, sf_dir)), duck, Q.SERVE_GAME_LOGS_SQL)


def test_serve_player_info(spark, sf_dir, duck):
    assert_same(B.serve_player_info(load_players(spark, sf_dir)), duck, Q.SERVE_PLAYER_INFO_SQL)


def test_serve_team_ranks(spark, sf_dir, duck):
    assert_same(B.serve_team_ranks(load_defense(spark, sf_dir)), duck, Q.SERVE_TEAM_RANKS_SQL)


def test_ordinals(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 11, 12, 13, 21, 111, None]], "n int")
    got = [r[0] for r in df.select(C.ordinal("n")).collect()]
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "111th", None]


def test_publish_rejects_duplicate_keys(spark, tmp_path):
    target = str(tmp_path / "t")
    good = spark.createDataFrame([("1", "pts"), ("1", "reb")], "player_id string, prop_type string")
    first = io.keyed_publish(good, ["player_id", "prop_type"], target)
    bad = spark.createDataFrame([("1", "pts"), ("1", "pts")], "player_id string, prop_type string")
    with pytest.raises(io.DuplicateKeyError):
        io.keyed_publish(bad, ["player_id", "prop_type"], target)
    # The table with duplicate keys never became current.
    assert io.latest_published(spark, target) == first
    seen = []
    io.keyed_publish(good, ["player_id", "prop_type"], target,
                     writer=lambda rows: seen.append(sum(1 for _ in rows)))
    assert io.latest_published(spark, target) != first


def test_verdicts(spark):
    df = spark.createDataFrame([(24.0, 25.0), (26.0, 25.0), (25.0, 25.0), (None, 25.0),
                                (1.0, None)], "p double, l double")
    assert [r[0] for r in df.select(C.verdict("p", "l")).collect()] == \
        ["Under", "Over", "Push", None, None]


def test_rank_complement_from_labels(spark):
    df = spark.createDataFrame([("1st",), ("21st",), ("30th",), ("junk",), (None,)], "l string")
    got = [tuple(r) for r in df.select(C.rank_from_label("l"), C.rank_complement("l")).collect()]
    assert got == [(1, 29), (21, 9), (30, 0), (None, None), (None, None)]
