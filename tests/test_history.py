"""History jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.plans import history as H
from formcast.plans import history_sql as Q
from formcast.sources import io
from formcast.sources.tables import BOX_SCORE_HISTORY, read_table
from tests.compare import assert_same


@pytest.fixture(scope="module")
def raw(spark, sf_dir):
    return read_table(spark, sf_dir, "box_score_history")


@pytest.fixture(scope="module")
def games(raw):
    return H.history_games(raw).cache()


def test_history_games_matches_sql(games, duck):
    assert_same(games, duck, Q.HISTORY_GAMES_SQL)


def test_pregame_form_matches_sql(games, duck):
    assert_same(H.pregame_form(games), duck, Q.PREGAME_FORM_SQL)


def test_box_score_quality_matches_sql(raw, duck):
    assert_same(H.box_score_quality(raw), duck, Q.BOX_SCORE_QUALITY_SQL)


@pytest.mark.parametrize("fn,sql", [
    (H.player_season_averages, Q.PLAYER_SEASON_AVERAGES_SQL),
    (H.head_to_head_averages, Q.HEAD_TO_HEAD_AVERAGES_SQL),
    (H.back_to_back_splits, Q.BACK_TO_BACK_SPLITS_SQL),
    (H.mid_season_trades, Q.MID_SEASON_TRADES_SQL),
    (H.season_scoring_leaders, Q.SEASON_SCORING_LEADERS_SQL),
    (H.history_team_season_rates, Q.HISTORY_TEAM_SEASON_RATES_SQL),
])
def test_history_reports_match_sql(games, duck, fn, sql):
    assert_same(fn(games), duck, sql)


def test_percentiles_within_rank_error(games):
    out = {(r.season_year, r.stat): r for r in H.season_stat_percentiles(games).collect()}
    long = games.select("season_year", F.expr("stack(3,'pts',pts,'reb',reb,'ast',ast) AS (stat,v)"))
    exact = long.where("v IS NOT NULL").groupBy("season_year", "stat").agg(
        F.sort_array(F.collect_list("v")).alias("vals")).collect()
    for r in exact:
        vals, got = r.vals, out[(r.season_year, r.stat)]
        n = len(vals)
        assert got.n == n
        for q, p in ((0.5, got.p50), (0.9, got.p90)):
            assert sum(v <= p for v in vals) >= (q - 0.01) * n
            assert sum(v < p for v in vals) <= (q + 0.01) * n


def test_distinct_players_estimate_close(games):
    est = H.distinct_players_per_season_approx(games)
    exact = games.groupBy("season_year").agg(F.countDistinct("player_name").alias("exact"))
    for r in est.join(exact, "season_year").collect():
        bound = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.players_approx - r.exact) <= bound


def _line(c0, name, team, date, matchup, pts, **kw):
    base = dict(_c0=c0, season="2023-24", player_name=name, team=team, game_id=f"g{c0}",
                game_date=date, matchup=matchup, wl="W", min=30, fgm=4, fga=8, fg_pct=0.5,
                fg3m=0, fg3a=1, fg3_pct=0.0, ftm=2, fta=2, ft_pct=1.0, oreb=1, dreb=2, reb=3,
                ast=1, stl=0, blk=0, tov=1, pf=2, pts=pts, video_available=0)
    base.update(kw)
    return tuple(base[f.name] for f in BOX_SCORE_HISTORY.fields)


def test_hand_worked_season_with_trade(spark):
    # Invented lines: one player, a trade before the last game.
    rows = [
        _line(1, "P", "AAA", "Oct 24, 2023", "AAA vs. BBB", 10),
        _line(2, "P", "AAA", "Oct 25, 2023", "AAA @ CCC", 20),
        _line(3, "P", "AAA", "Oct 28, 2023", "AAA @ BBB", 30),
        _line(4, "P", "AAA", "Nov 01, 2023", "AAA vs. DDD", 40),
        _line(5, "P", "AAA", "Dec 31, 2023", "AAA vs. CCC", 50),
        _line(6, "P", "AAA", "JAN 01, 2024", "AAA @ DDD", 0),
        _line(7, "P", "AAA", "Jan 05, 2024", "AAA vs. BBB", 25),
        _line(8, "P", "DDD", "Jan 06, 2024", "DDD @ CCC", 5),
        _line(9, "P", "DDD", "Jan 06, 2024", "DDD @ CCC", 5, game_id="g8"),  # repeated line
        _line(10, "P", "DDD", "TBD", "DDD @ CCC", 5),           # unparsable date
    ]
    raw = spark.createDataFrame(rows, BOX_SCORE_HISTORY)
    form = {r.line_id: r for r in H.pregame_form(H.history_games(raw)).collect()}
    assert sorted(form) == [1, 2, 3, 4, 5, 6, 7, 8]
    expect = {1: (0, None, None), 2: (1, 10, 10), 3: (0, 15, 15), 4: (0, 20, 20),
              5: (0, 25, 25), 6: (1, 30, 30), 7: (0, 28, 25), 8: (1, None, None)}
    for lid, (b2b, p5, szn) in expect.items():
        r = form[lid]
        assert (r.b2b_flag, r.pts_prior_5_avg, r.pts_prior_szn_avg) == (b2b, p5, szn), lid
    assert form[1].season_year == 2024 and form[1].game_date == dt.date(2023, 10, 24)
    rules = {(r.line_id, r.rule) for r in H.box_score_quality(raw).collect()}
    assert (9, "repeat") in rules and (10, "bad_date") in rules
    assert not any(lid <= 8 and rule in ("repeat", "bad_date") for lid, rule in rules)


def test_future_stats_do_not_change_prior_averages(spark):
    rows = [_line(i, "Q", "AAA", f"Nov {i:02d}, 2023", "AAA vs. BBB", 10 * i) for i in range(1, 9)]
    changed = [r if r[0] != 6 else _line(6, "Q", "AAA", "Nov 06, 2023", "AAA vs. BBB", 999)
               for r in rows]
    a = H.pregame_form(H.history_games(spark.createDataFrame(rows, BOX_SCORE_HISTORY)))
    b = H.pregame_form(H.history_games(spark.createDataFrame(changed, BOX_SCORE_HISTORY)))
    cols = ["line_id", "pts_prior_5_avg", "pts_prior_szn_avg"]
    left = sorted(a.where("line_id <= 6").select(cols).collect())
    right = sorted(b.where("line_id <= 6").select(cols).collect())
    assert left == right


def test_stored_history_always_matches_its_input(spark, raw, tmp_path):
    root = str(tmp_path / "history_games")
    late = raw.where("season >= '2000'")

    def stored(lines):
        summary = H.store_history_games(spark, lines, root)
        rows = io.stored_table(spark, root).select(*H.HISTORY_GAME_COLUMNS)
        assert sorted(rows.collect()) == sorted(H.history_games(lines).select(*H.HISTORY_GAME_COLUMNS).collect())
        return summary

    assert stored(raw)["unparsable_dates"] > 0
    assert stored(late)["seasons_written"] == []  # earlier seasons are gone now, the others stay as they were
    assert stored(raw)["seasons_written"] == []  # and back again, without being written anew


def test_a_correction_rewrites_its_season_only(spark, raw, tmp_path):
    root = tmp_path / "history_games"

    def files():
        return {str(f.relative_to(root)): f.stat().st_mtime_ns for f in root.rglob("partitions/**/*.parquet")}

    first = H.store_history_games(spark, raw, str(root))
    before, prints = files(), io.stored_prints(spark, str(root))
    assert len(first["seasons_written"]) == len(prints) > 70
    line = raw.where("season = '1995-96' and length(game_date) = 12").first()["_c0"]
    corrected = raw.withColumn("ast", F.when(F.col("_c0") == line, 99).otherwise(F.col("ast")))
    assert H.store_history_games(spark, corrected, str(root))["seasons_written"] == [1996]
    after = files()
    assert before.items() <= after.items() and all("season_year=1996" in f for f in after.keys() - before.keys())
    rows = io.stored_table(spark, str(root)).select(*H.HISTORY_GAME_COLUMNS)
    assert rows.exceptAll(H.history_games(corrected)).count() == 0
    changes = H.season_changes(spark, prints, io.stored_prints(spark, str(root))).where("rewritten").collect()
    assert [(r.season_year, r.n_before - r.n_after) for r in changes] == [(1996, 0)]


def test_players_of_season_ranges(spark, games, sf_dir):
    names = {}
    for r in games.select("season_year", "player_name").distinct().collect():
        names.setdefault(r.season_year, set()).add(r.player_name)
    rows = H.run_players_over_season_ranges(spark, sf_dir).collect()
    assert len(rows) == len({tuple(r[:2]) for r in rows}) == len(names) * (len(names) + 1) // 2
    for first, last, approx in rows:
        exact = len(set().union(*(names.get(s, ()) for s in range(first, last + 1))))
        assert abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_lines_are_shuffled_once_in_tasks_of_bounded_size(spark, raw, monkeypatch):
    monkeypatch.setattr(H, "LINES_PER_TASK", -(-raw.count() // 9))
    for rows in (H.pregame_form(H.history_games(raw)), H.box_score_quality(raw)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and ", 9), REPARTITION_BY_NUM" in plan


def test_seasons_with_known_lines_are_not_worked_out_again(spark, tmp_path, monkeypatch):
    lines = [_line(1, "A B", "BOS", "NOV 1, 2001", "BOS @ NYK", 4), _line(2, "A B", "BOS", "NOV 2, 2002", "BOS @ NYK", 5)]
    worked, root = [], str(tmp_path / "games")
    monkeypatch.setattr(H, "cut_lineage", lambda games, name: worked.append(
        sorted(r.season_year for r in games.collect())) or games)

    def stored(*rows):
        written = H.store_history_games(spark, spark.createDataFrame(list(rows), BOX_SCORE_HISTORY), root)["seasons_written"]
        return written, sorted((r.line_id, r.pts) for r in io.stored_table(spark, root).collect())

    assert stored(*lines) == ([2002, 2003], [(1, 4), (2, 5)])
    more = _line(3, "A B", "BOS", "NOV 3, 2002", "BOS @ NYK", 6)
    assert stored(*lines, more) == ([2003], [(1, 4), (2, 5), (3, 6)])
    again = (4, *more[1:])
    assert stored(*lines, more, again) == ([], [(1, 4), (2, 5), (3, 6)])
    assert stored(*lines) == ([], [(1, 4), (2, 5)])
    assert worked == [[2002, 2003], [2003, 2003], [2003, 2003], []]
