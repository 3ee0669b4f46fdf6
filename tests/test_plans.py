"""Plan shape: no Cartesian products or Python evaluation anywhere; the
history windows share one exchange; filters and pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from formcast.plans import board, features, history, insights, markets, players
from formcast.plans.current import load_current


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.fixture(scope="module")
def plans(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    spark.catalog.clearCache()  # plans of the jobs themselves, not of cached test inputs
    m = markets.MarketInputs(spark, sf_dir)
    return {
        "pregame_form": plan_of(history.run_pregame_form(spark, sf_dir)),
        "training_features_pts": plan_of(features.training_features(
            *features.training_inputs(spark, sf_dir), features.SPECS["pts"])),
        "scoring_features_pts": plan_of(features.scoring_features(
            *features.scoring_inputs(spark, sf_dir), features.SPECS["pts"])),
        "best_lines": plan_of(m.best()),
        "hit_rates": plan_of(insights.run_hit_rates(spark, sf_dir)),
        "player_profile": plan_of(insights.run_player_profile(spark, sf_dir)),
        "prediction_board": plan_of(board.stand_in_board(spark, sf_dir)),
        "player_lookup": plan_of(players.load_players(spark, sf_dir)),
        "current_game_logs": plan_of(load_current(spark, sf_dir)),
    }


def test_no_cartesian_or_python(plans):
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_history_windows_share_one_exchange(plans):
    # One exchange serves the removal of repeated lines and every window after it.
    assert exchanges(plans["pregame_form"]) == 1
    assert exchanges(plans["training_features_pts"]) == 1
    assert plans["training_features_pts"].count("BroadcastHashJoin") == 2


def test_profile_builds_its_inputs_once(plans):
    assert plans["player_profile"].count("FileScan parquet") <= 12
    assert exchanges(plans["player_profile"]) <= 15


def test_feed_filters_reach_the_scan(plans):
    plan = plans["player_lookup"]
    assert "EqualTo(endpoint,player_info)" in plan and "EqualTo(status,200)" in plan


def test_team_season_scans_read_only_spec_columns(plans):
    scans = [line for line in plans["training_features_pts"].split("\n")
             if "FileScan parquet" in line and "team_season_offense" in line]
    assert scans and "pts_per_game" in scans[0] and "ast_per_game" not in scans[0]


def test_feed_payload_pruned_to_result_sets(plans):
    scan = [line for line in plans["player_lookup"].split("\n")
            if "FileScan parquet" in line][0]
    assert "resultSets" in scan and "resource" not in scan
