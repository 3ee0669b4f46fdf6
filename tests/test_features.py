"""Training and scoring features against their reference SQL; spec widths;
agreement of scoring and training averages."""

from __future__ import annotations

import pytest

from formcast.plans import features as FE
from formcast.plans import features_sql as Q
from tests.compare import assert_same

WIDTHS = {"pts": 46, "reb": 36, "ast": 35, "stl": 20, "blk": 29, "tov": 37}


def test_spec_widths():
    assert {t: s.width for t, s in FE.SPECS.items()} == WIDTHS


@pytest.fixture(scope="module")
def training(spark, sf_dir):
    base, defense, offense = FE.training_inputs(spark, sf_dir)
    return base.cache(), defense, offense


@pytest.fixture(scope="module")
def scoring(spark, sf_dir):
    base, defense, offense = FE.scoring_inputs(spark, sf_dir)
    return base.cache(), defense, offense


@pytest.mark.parametrize("target", list(WIDTHS))
def test_training_features(training, duck, target):
    df = FE.training_features(*training, FE.SPECS[target])
    assert_same(df, duck, Q.training_features_sql(target))


@pytest.mark.parametrize("target", list(WIDTHS))
def test_scoring_features(scoring, duck, target):
    df = FE.scoring_features(*scoring, FE.SPECS[target])
    assert_same(df, duck, Q.scoring_features_sql(target))
    assert df.columns[5:] == FE.SPECS[target].features[2:]


def test_training_from_stored_history_matches_raw(spark, sf_dir, tmp_path):
    from formcast.plans import history as H
    from formcast.sources.tables import read_table
    target = str(tmp_path / "games")
    H.store_history_games(spark, read_table(spark, sf_dir, "box_score_history"), target)
    raw_rows = FE.training_features(*FE.training_inputs(spark, sf_dir), FE.SPECS["stl"])
    stored = FE.training_features(*FE.training_inputs(spark, sf_dir, stored_games=target),
                                  FE.SPECS["stl"])
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan
    assert sorted(raw_rows.collect()) == sorted(stored.collect())


# Inputs of each model, in order: saved models depend on it.
MODEL_INPUTS = {
    "pts": """
        away_flag b2b_flag pts_5_game_avg pts_szn_avg min_5_game_avg min_szn_avg fgm_5_game_avg
        fgm_szn_avg fga_5_game_avg fga_szn_avg fg_pct_5_game_avg fg_pct_szn_avg fg3m_5_game_avg
        fg3m_szn_avg fg3a_5_game_avg fg3a_szn_avg fg3_pct_5_game_avg fg3_pct_szn_avg ftm_5_game_avg
        ftm_szn_avg fta_5_game_avg fta_szn_avg ft_pct_5_game_avg ft_pct_szn_avg oreb_5_game_avg
        oreb_szn_avg opp_fga_per_game opp_fg_percent opp_x3pa_per_game opp_x3p_percent
        opp_x2p_per_game opp_x2pa_per_game opp_x2p_percent opp_fta_per_game opp_ft_percent
        opp_orb_per_game opp_ast_per_game opp_stl_per_game opp_blk_per_game opp_tov_per_game
        opp_pts_per_game fga_per_game x3pa_per_game x2pa_per_game fta_per_game pts_per_game""",
    "reb": """
        away_flag b2b_flag reb_5_game_avg reb_szn_avg oreb_5_game_avg oreb_szn_avg min_5_game_avg
        min_szn_avg dreb_5_game_avg dreb_szn_avg blk_5_game_avg blk_szn_avg opp_fg_per_game
        opp_fga_per_game opp_x3p_per_game opp_x3pa_per_game opp_x2p_per_game opp_x2pa_per_game
        opp_fta_per_game opp_orb_per_game opp_drb_per_game opp_trb_per_game opp_blk_per_game
        opp_pts_per_game fg_per_game fga_per_game x3p_per_game x3pa_per_game x2p_per_game
        x2pa_per_game fta_per_game pts_per_game orb_per_game drb_per_game trb_per_game blk_per_game""",
    "ast": """
        away_flag b2b_flag pts_5_game_avg pts_szn_avg ast_5_game_avg ast_szn_avg min_5_game_avg
        min_szn_avg fga_5_game_avg fga_szn_avg fta_5_game_avg fta_szn_avg opp_fg_per_game
        opp_fga_per_game opp_x3p_per_game opp_x3pa_per_game opp_x2p_per_game opp_x2pa_per_game
        opp_fta_per_game opp_orb_per_game opp_ast_per_game opp_stl_per_game opp_blk_per_game
        opp_tov_per_game opp_pts_per_game fg_per_game fga_per_game x3p_per_game x3pa_per_game
        x2p_per_game x2pa_per_game ft_per_game pts_per_game ast_per_game orb_per_game""",
    "stl": """
        away_flag b2b_flag min_5_game_avg min_szn_avg stl_5_game_avg stl_szn_avg blk_5_game_avg
        blk_szn_avg opp_fg_per_game opp_fga_per_game opp_fta_per_game opp_trb_per_game
        opp_tov_per_game opp_pts_per_game fg_per_game fga_per_game pts_per_game trb_per_game
        blk_per_game stl_per_game""",
    "blk": """
        away_flag b2b_flag min_5_game_avg min_szn_avg stl_5_game_avg stl_szn_avg reb_5_game_avg
        reb_szn_avg blk_5_game_avg blk_szn_avg pf_5_game_avg pf_szn_avg opp_fg_per_game
        opp_fga_per_game opp_x3p_per_game opp_x3pa_per_game opp_x2p_per_game opp_x2pa_per_game
        opp_fta_per_game opp_orb_per_game opp_trb_per_game opp_tov_per_game opp_pts_per_game
        fg_per_game fga_per_game pts_per_game trb_per_game blk_per_game stl_per_game""",
    "tov": """
        away_flag b2b_flag min_5_game_avg min_szn_avg fgm_5_game_avg fgm_szn_avg fga_5_game_avg
        fga_szn_avg fg3a_5_game_avg fg3a_szn_avg pf_5_game_avg pf_szn_avg tov_5_game_avg tov_szn_avg
        ast_5_game_avg ast_szn_avg reb_5_game_avg reb_szn_avg opp_fg_per_game opp_fga_per_game
        opp_x3p_per_game opp_x3pa_per_game opp_x2p_per_game opp_x2pa_per_game opp_fta_per_game
        opp_trb_per_game opp_stl_per_game opp_blk_per_game fg_per_game fga_per_game x3p_per_game
        x3pa_per_game x2p_per_game x2pa_per_game pts_per_game trb_per_game tov_per_game""",
}


@pytest.mark.parametrize("target", MODEL_INPUTS)
def test_model_inputs_keep_their_order(target):
    assert FE.SPECS[target].features == MODEL_INPUTS[target].split()
