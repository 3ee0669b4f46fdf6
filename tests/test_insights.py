"""Player-page analytics against their reference SQL, plus a hand-worked player."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from formcast.plans import insights as I
from formcast.plans import insights_sql as Q
from formcast.plans.current import load_current
from formcast.plans.markets import MarketInputs
from formcast.plans.teams import load_defense
from tests.compare import assert_same


@pytest.fixture(scope="module")
def logs(spark, sf_dir):
    return load_current(spark, sf_dir).cache()


@pytest.fixture(scope="module")
def lines(spark, sf_dir):
    return I.average_line(MarketInputs(spark, sf_dir).best()).cache()


def test_average_line(lines, duck):
    assert_same(lines, duck, Q.AVERAGE_LINE_SQL)


def test_split_averages(logs, duck):
    assert_same(I.split_averages(logs), duck, Q.SPLIT_AVERAGES_SQL)


def test_hit_rates(logs, lines, duck):
    assert_same(I.hit_rates(logs, lines), duck, Q.HIT_RATES_SQL)


def test_season_summary(logs, duck):
    assert_same(I.season_summary(logs), duck, Q.SEASON_SUMMARY_SQL)


def test_matchup_average(logs, duck):
    assert_same(I.matchup_average(logs), duck, Q.MATCHUP_AVERAGE_SQL)


def test_last_ten_series(logs, duck):
    assert_same(I.last_ten_series(logs), duck, Q.LAST_TEN_SERIES_SQL)


def test_matchup_difficulty(spark, sf_dir, logs, duck):
    assert_same(I.matchup_difficulty(logs, load_defense(spark, sf_dir)), duck,
                Q.MATCHUP_DIFFICULTY_SQL)


def test_player_profile_one_document_per_player(spark, sf_dir, logs, lines):
    m = MarketInputs(spark, sf_dir)
    prof = I.player_profile(m.players, logs, lines, load_defense(spark, sf_dir))
    rows = prof.collect()
    assert len(rows) == logs.select("player_id").distinct().count()
    doc = json.loads(rows[0].profile)
    assert set(doc) >= {"player_info", "game_log_10", "game_log_szn", "hrs"}
    assert len(doc["hrs"]) == 24 and len(doc["game_log_10"]) <= 10


def _logs(spark, rows):
    # Invented current-season games of one traded player (see the season case).
    cols = ("player_id long, game_id string, game_date date, team string, opponent string, "
            "pts long, reb long, ast long, stl long, blk long, tov long, next_opponent string")
    return spark.createDataFrame(rows, cols)


def test_hand_worked_splits_and_hit_rates(spark):
    games = [("2023-10-24", "AAA", "BBB", 10), ("2023-10-25", "AAA", "CCC", 20),
             ("2023-10-28", "AAA", "BBB", 30), ("2023-11-01", "AAA", "DDD", 40),
             ("2023-12-31", "AAA", "CCC", 50), ("2024-01-01", "AAA", "DDD", 0),
             ("2024-01-05", "AAA", "BBB", 25), ("2024-01-06", "DDD", "CCC", 5)]
    rows = [(1, f"g{i}", dt.date.fromisoformat(d), t, o, p, 0, 0, 0, 0, 0, "BBB")
            for i, (d, t, o, p) in enumerate(games)]
    logs = _logs(spark, rows)
    lines = spark.createDataFrame([(1, "pts", 25.0, 25.0, 25.0)],
                                  "player_id long, prop_type string, high_line double, "
                                  "low_line double, average_line double")
    hr = {r.split: r for r in I.hit_rates(logs, lines).where("prop_type = 'pts'").collect()}
    assert hr["last_5"].hit_rate == 40.0
    assert hr["last_20"].hit_rate == 37.5 and hr["szn"].hit_rate == 37.5
    assert abs(hr["h2h"].hit_rate - 100 / 3) < 1e-9 and hr["h2h"].trend == "below"
    ma = I.matchup_average(logs).where("prop_type = 'pts'").collect()[0]
    assert (ma.opponent, ma.games, ma.average) == ("BBB", 3, 21.7)
    no_line = I.hit_rates(logs, lines.where(F.lit(False))).where("prop_type = 'pts'")
    trends = {r.split: (r.hits, r.trend) for r in no_line.collect()}
    assert trends["szn"] == (None, "neutral") and trends["last_5"] == (None, "above")
