"""Career logs tie history lines to player ids."""

from __future__ import annotations

from formcast.plans.careers import career_game_logs, run_career_game_logs
from formcast.plans.careers_sql import CAREER_GAME_LOGS_SQL
from formcast.plans.current import load_current
from formcast.plans.history import load_games
from tests.compare import assert_same


def test_career_game_logs(spark, sf_dir, duck):
    assert_same(run_career_game_logs(spark, sf_dir), duck, CAREER_GAME_LOGS_SQL)


def test_history_needs_a_name_of_one_player_and_a_later_season(spark, small_dir):
    games = load_games(spark, small_dir).cache()
    first, second, third = [r.player_name for r in games.select("player_name").distinct().orderBy("player_name").take(3)]
    start = games.where(games.player_name == first).agg({"season_year": "min"}).first()[0]
    careers = spark.createDataFrame([(1, first, start), (2, second, 1900), (3, second, 1900), (4, third, None)],
                                    "player_id long, player_name string, from_year long")
    logs = load_current(spark, small_dir).limit(0)
    out = career_game_logs(logs, games, careers)
    assert out.count() == games.where((games.player_name == first) & (games.season_year > start)).count()
    assert {r.player_id for r in out.select("player_id").distinct().collect()} <= {1}
