"""Feed decoding, dimensions, fixtures, team figures and current logs against
their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formcast.plans import current as CU
from formcast.plans import current_sql as Q
from formcast.plans import players as P
from formcast.plans import teams as TM
from formcast.sources import feeds, io
from formcast.sources.tables import read_table
from tests.compare import assert_same


@pytest.fixture(scope="module")
def responses(spark, sf_dir):
    return read_table(spark, sf_dir, "stats_responses")


@pytest.fixture(scope="module")
def teams(spark, sf_dir):
    return read_table(spark, sf_dir, "teams")


@pytest.fixture(scope="module")
def players(responses):
    return P.player_lookup(responses)


@pytest.fixture(scope="module")
def logs(spark, sf_dir):
    return CU.load_current(spark, sf_dir).cache()


def test_stats_result_rows(responses, duck):
    assert_same(feeds.result_rows(responses), duck, Q.STATS_RESULT_ROWS_SQL)


def test_player_lookup(players, duck):
    assert_same(players, duck, Q.PLAYER_LOOKUP_SQL)


def test_team_lookup(teams, duck):
    assert_same(P.team_lookup(teams), duck, Q.TEAM_LOOKUP_SQL)


def test_team_rosters(players, teams, duck):
    assert_same(P.team_rosters(players, teams), duck, Q.TEAM_ROSTERS_SQL)


def test_player_name_collisions(players, duck):
    assert_same(P.player_name_collisions(players), duck, Q.PLAYER_NAME_COLLISIONS_SQL)


def test_player_search(players, duck):
    assert_same(P.player_search(players, "Ka"), duck, Q.PLAYER_SEARCH_SQL)
    lower = sorted(P.player_search(players, "ka").collect())
    assert lower == sorted(P.player_search(players, "KA").collect())
    assert P.player_search(players, "").count() == 0


def test_active_scorers(responses, duck):
    assert_same(P.active_scorers(responses), duck, Q.ACTIVE_SCORERS_SQL)


def test_next_fixtures(responses, duck):
    assert_same(CU.next_fixtures(responses), duck, Q.NEXT_FIXTURES_SQL)


def test_team_offense_current(responses, teams, duck):
    assert_same(TM.team_offense_current(responses, teams), duck, Q.TEAM_OFFENSE_CURRENT_SQL)


def test_team_defense_current(responses, teams, duck):
    assert_same(TM.team_defense_current(responses, teams), duck, Q.TEAM_DEFENSE_CURRENT_SQL)


def test_defense_ranks(responses, teams, duck):
    assert_same(TM.defense_ranks(TM.team_defense_current(responses, teams)), duck,
                Q.DEFENSE_RANKS_SQL)


def test_game_log_merge(spark, sf_dir, duck):
    merged = CU.game_log_merge(read_table(spark, sf_dir, "game_logs"))
    assert_same(merged, duck, Q.GAME_LOG_MERGE_SQL)


def test_merge_reads_each_landed_file_once(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "game_logs")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "merged")

    def merge():
        return CU.merge_landed(spark, spark.read.schema(raw.schema).parquet(landing), root)

    raw.where("REB % 2 = 0").write.parquet(landing)
    assert sorted(merge().collect()) == sorted(CU.game_log_merge(raw.where("REB % 2 = 0")).collect())
    version = io.latest_published(spark, root)
    merge()
    assert io.latest_published(spark, root) == version  # nothing new, nothing written
    raw.where("REB % 2 = 1 OR REB IS NULL").write.mode("append").parquet(landing)
    assert sorted(merge().collect()) == sorted(CU.game_log_merge(raw).collect())
    sources = io.version_sources(spark, io.latest_published(spark, root))
    assert sources.count() == sources.distinct().count() == io.source_files(
        spark.read.schema(raw.schema).parquet(landing)).count()


def test_game_log_merge_is_order_and_grouping_free(spark, sf_dir):
    raw = read_table(spark, sf_dir, "game_logs")
    whole = CU.game_log_merge(raw)
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    stepwise = CU.merge_into(CU.game_log_merge(b), CU.game_log_merge(a))
    twice = CU.merge_into(stepwise, CU.game_log_merge(a))
    assert sorted(whole.collect()) == sorted(twice.collect())


def test_current_game_logs(logs, duck):
    assert_same(logs, duck, Q.CURRENT_GAME_LOGS_SQL)


@pytest.mark.parametrize("fn,sql", [
    (CU.team_per_game_rates, Q.TEAM_PER_GAME_RATES_SQL),
    (CU.team_allowed_per_game, Q.TEAM_ALLOWED_PER_GAME_SQL),
    (CU.player_recent_averages, Q.PLAYER_RECENT_AVERAGES_SQL),
    (CU.player_game_log_lists, Q.PLAYER_GAME_LOG_LISTS_SQL),
])
def test_current_reports(logs, duck, fn, sql):
    assert_same(fn(logs), duck, sql)


def test_two_point_splits_hand_worked(spark):
    df = spark.createDataFrame([(42.0, 12.0, 88.0, 35.0), (10.0, 2.0, 20.0, 20.0)],
                               "fgm double, fg3m double, fga double, fg3a double")
    rows = TM.two_point_splits(df).select("fg2m", "fg2a", "fg2p").collect()
    assert tuple(rows[0]) == (30.0, 53.0, 0.566)
    assert rows[1].fg2p is None


def test_fixture_context_without_fixture(spark):
    # Made-up logs of two players; only team AAA has a fixture.
    merged = spark.createDataFrame(
        [(1, "g1", "JAN 07, 2027", "AAA vs. BBB"), (2, "g2", "JAN 08, 2027", "CCC @ AAA")],
        "player_id long, game_id string, game_date string, matchup string")
    for c in ["wl", "min", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
              "ast", "stl", "blk", "tov", "pf", "pts", "fg_pct", "fg3_pct", "ft_pct",
              "plus_minus"]:
        merged = merged.withColumn(c, F.lit(None).cast("string" if c == "wl" else "long"))
    fixtures = spark.createDataFrame(
        [("AAA", "2027-01-08", "DDD", "AAA", "x")],
        "team string, next_game string, home_team_abbr string, away_team_abbr string, "
        "game_id string").withColumn("next_game", F.to_date("next_game"))
    players = spark.createDataFrame([(1, "A")], "player_id long, player_name string")
    out = {r.player_id: r for r in CU.current_game_logs(merged, players, fixtures).collect()}
    assert (out[1].next_opponent, out[1].next_away_flag, out[1].next_b2b_flag) == ("DDD", 1, 1)
    assert out[2].next_game is None and out[2].next_away_flag is None
    assert out[2].player_name is None


def test_distinct_players(logs):
    ids = P.distinct_players(logs).collect()
    assert len(ids) == logs.select("player_id").distinct().count()
    assert all(r.player_id is not None for r in ids)
