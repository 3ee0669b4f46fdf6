"""Backtest with team figures as they stood before each game."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from formcast.plans import pregame as P
from formcast.plans.current import load_current


@pytest.fixture(scope="module")
def logs(spark, small_dir):
    return load_current(spark, small_dir).cache()


def test_figures_equal_plain_sums(logs):
    rows = logs.toPandas()
    got = {(r.player_id, r.game_id): r for r in P.with_figures_before(P.backtest_base(logs), logs).collect()}
    assert len(got) == len(rows)
    for row in rows.itertuples():
        mine = got[row.player_id, row.game_id]
        for side, code, games, pts, tried, percent in (
                ("team", row.team, mine.team_games, mine.pts_per_game, mine.fga_per_game, None),
                ("opponent", row.opponent, mine.opp_games, mine.opp_pts_per_game, mine.opp_fga_per_game,
                 mine.opp_x2p_percent)):
            before = rows[(rows[side] == code) & (rows.game_date < row.game_date)]
            sums = before.groupby("game_id")[["pts", "fga", "fgm", "fg3m", "fg3a"]].sum()
            assert (games or 0) == len(sums)
            if len(sums):
                assert (pts, tried) == pytest.approx((sums.pts.mean(), sums.fga.mean()))
                if percent is not None:
                    total = sums.sum()
                    assert percent == pytest.approx((total.fgm - total.fg3m) / (total.fga - total.fg3a))
            else:
                assert pts is None


def test_errors_are_compared_over_rows_that_both_predict(spark, small_dir):
    stored = P.run_pregame_team_backtest(spark, small_dir)
    today = stored.withColumn("error", F.when(F.col("prop_type") == "pts", F.lit(2.0)))
    rows = P.compared_errors(stored, today).collect()
    assert [r.prop_type for r in rows] == ["pts"] and rows[0].current_figures_mae == 2.0
    assert rows[0].n_games == stored.where("prop_type = 'pts' and error is not null").count()
