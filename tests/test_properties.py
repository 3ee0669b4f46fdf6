"""Properties: results do not depend on input partitioning, and scoring
averages agree with training averages (no train/serve skew)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.plans import features as FE
from formcast.plans import history as H
from formcast.plans import markets as M
from formcast.sources.tables import read_table


def test_history_independent_of_partitioning(spark, sf_dir):
    raw = read_table(spark, sf_dir, "box_score_history")
    cols = ["line_id", "b2b_flag", "pts_prior_5_avg", "pts_prior_szn_avg"]
    a = H.pregame_form(H.history_games(raw)).select(cols)
    b = H.pregame_form(H.history_games(raw.repartition(13, "_c0").sortWithinPartitions(
        F.col("_c0").desc()))).select(cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_best_lines_independent_of_partitioning(spark, sf_dir):
    m = M.MarketInputs(spark, sf_dir)
    quotes = m.quotes().cache()
    a = M.best_lines(quotes, m.players, m.teams)
    b = M.best_lines(quotes.repartition(5, "sportsbook_name"), m.players.repartition(3),
                     m.teams)
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("k", [1, 4, 9])
def test_scoring_after_k_games_equals_training_at_k_plus_one(spark, sf_dir, k):
    games = H.history_games(read_table(spark, sf_dir, "box_score_history"))
    spans = games.groupBy("player_name", "season_year").agg(
        F.countDistinct("team").alias("teams"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("game_date").alias("days"))
    one = spans.where("teams = 1 AND n = days AND n > 12 AND season_year > 2013") \
        .orderBy("player_name", "season_year").first()
    season = games.where((F.col("player_name") == one.player_name)
                         & (F.col("season_year") == one.season_year)).orderBy("game_date")
    base = FE.training_base(season).orderBy("game_date").collect()
    target_row = base[k]                       # the (k+1)-th game
    # The first k games as current-season logs of one (made-up) player id.
    first_k = season.limit(k).select(
        F.lit(1).cast("long").alias("player_id"), F.col("game_id"), "game_date", "team",
        "opponent", F.lit(None).cast("string").alias("next_opponent"),
        F.lit(None).cast("int").alias("next_away_flag"),
        F.lit(None).cast("int").alias("next_b2b_flag"), *FE.ALL_AVERAGED)
    scored = FE.scoring_base(first_k).first()
    for s in FE.ALL_AVERAGED:
        for suffix in ("_5_game_avg", "_szn_avg"):
            got, want = scored[s + suffix], target_row[s + suffix]
            assert (got is None and want is None) or abs(got - want) < 1e-9, (s + suffix, got, want)
    assert isinstance(target_row.game_date, dt.date)
