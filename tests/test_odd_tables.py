"""The jobs on the odd table set (NULLs, repeated rows, repeated keys) still
agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from formcast.plans import board, current, features, history, insights, markets, players, teams
from formcast.plans import board_sql, current_sql, features_sql, history_sql, insights_sql, \
    markets_sql
from formcast.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root, duck_views


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()


CASES = {
    "history_games": (lambda s, d: history.load_games(s, d), history_sql.HISTORY_GAMES_SQL),
    "pregame_form": (history.run_pregame_form, history_sql.PREGAME_FORM_SQL),
    "box_score_quality": (lambda s, d: history.box_score_quality(
        read_table(s, d, "box_score_history")), history_sql.BOX_SCORE_QUALITY_SQL),
    "mid_season_trades": (history.run_mid_season_trades, history_sql.MID_SEASON_TRADES_SQL),
    "season_scoring_leaders": (history.run_season_scoring_leaders,
                               history_sql.SEASON_SCORING_LEADERS_SQL),
    "player_lookup": (players.load_players, current_sql.PLAYER_LOOKUP_SQL),
    "next_fixtures": (lambda s, d: current.next_fixtures(read_table(s, d, "stats_responses")),
                      current_sql.NEXT_FIXTURES_SQL),
    "team_defense_current": (teams.load_defense, current_sql.TEAM_DEFENSE_CURRENT_SQL),
    "current_game_logs": (current.load_current, current_sql.CURRENT_GAME_LOGS_SQL),
    "best_lines": (lambda s, d: markets.MarketInputs(s, d).best(), markets_sql.BEST_LINES_SQL),
    "line_movement": (markets.run_line_movement, markets_sql.LINE_MOVEMENT_SQL),
    "hit_rates": (insights.run_hit_rates, insights_sql.HIT_RATES_SQL),
    "training_features_pts": (lambda s, d: features.training_features(
        *features.training_inputs(s, d), features.SPECS["pts"]),
        features_sql.TRAINING_FEATURES_PTS_SQL),
    "scoring_features_tov": (lambda s, d: features.scoring_features(
        *features.scoring_inputs(s, d), features.SPECS["tov"]),
        features_sql.SCORING_FEATURES_TOV_SQL),
    "prediction_board": (board.stand_in_board, board_sql.PREDICTION_BOARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, odd_duck, name):
    build, sql = CASES[name]
    assert_same(build(spark, odd_dir), odd_duck, sql)
