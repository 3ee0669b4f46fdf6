"""Market jobs against their reference SQL, plus hand-worked slate and tie cases."""

from __future__ import annotations

import datetime as dt

import pytest

from formcast.plans import markets as M
from formcast.plans import markets_sql as Q
from formcast.sources.odds import select_slate
from tests.compare import assert_same


@pytest.fixture(scope="module")
def market(spark, sf_dir):
    return M.MarketInputs(spark, sf_dir)


@pytest.fixture(scope="module")
def quotes(market):
    return market.quotes().cache()


@pytest.fixture(scope="module")
def best(market, quotes):
    return M.best_lines(quotes, market.players, market.teams).cache()


def test_slate(market, duck):
    assert_same(M.odds_event_slate(market.events), duck, Q.ODDS_EVENT_SLATE_SQL)


def test_quotes(quotes, duck):
    assert_same(quotes, duck, Q.ODDS_QUOTES_SQL)


def test_best_lines(best, duck):
    assert_same(best, duck, Q.BEST_LINES_SQL)


def test_line_extremes(market, quotes, duck):
    assert_same(M.line_extremes(quotes, market.players, market.teams), duck, Q.LINE_EXTREMES_SQL)


def test_quoted_players(best, duck):
    assert_same(M.quoted_players(best), duck, Q.QUOTED_PLAYERS_SQL)


def test_fixtures_from_quotes(best, duck):
    assert_same(M.fixtures_from_quotes(best), duck, Q.FIXTURES_FROM_QUOTES_SQL)


def test_unresolved_quotes(market, quotes, duck):
    assert_same(M.unresolved_quotes(quotes, market.players, market.teams), duck,
                Q.UNRESOLVED_QUOTES_SQL)


def test_line_movement(market, duck):
    assert_same(M.line_movement(market.payloads), duck, Q.LINE_MOVEMENT_SQL)


def test_slate_is_first_listing_per_team(spark):
    events = spark.createDataFrame(
        [(f"e{i}", i, h, a) for i, (h, a) in
         enumerate([("A", "B"), ("C", "D"), ("A", "C"), ("A", "E"), ("B", "E")])],
        "event_id string, feed_position int, home_team string, away_team string")
    kept = sorted(r.event_id for r in select_slate(events).collect())
    assert kept == ["e0", "e1", "e3"]


def test_best_line_ties_and_sides(spark):
    # Invented quotes for one player and prop.
    d1, d2 = dt.date(2024, 1, 7), dt.date(2024, 1, 9)
    rows = [("P", "H", "A", d1, "alpha", "pts", "Over", 1.95, 24.5),
            ("P", "H", "A", d1, "beta", "pts", "Over", 1.85, 24.5),
            ("P", "H", "A", d1, "gamma", "pts", "Over", 2.10, 27.5),
            ("P", "H", "A", d1, "alpha", "pts", "Under", 1.87, 24.5),
            ("P", "H", "A", d1, "gamma", "pts", "Under", 1.90, 25.5),
            ("P", "H", "A", d1, "alpha", "pts", "Yes", 1.50, 1.5),
            ("P", "H", "A", d2, "alpha", "pts", "Over", 1.90, 20.5)]
    quotes = spark.createDataFrame(rows, "player_name string, home_team string, "
                                   "away_team string, date date, sportsbook_name string, "
                                   "type string, ou string, odds double, line double") \
        .withColumn("abs_diff", __import__("pyspark.sql.functions", fromlist=["abs"]).abs(
            __import__("pyspark.sql.functions", fromlist=["col"]).col("odds") - 1))
    players = spark.createDataFrame([(7, "P")], "player_id long, player_name string")
    teams = spark.createDataFrame([("H", "HHH"), ("A", "AAA")], "full_name string, abbreviation string")
    best = {r.ou: r for r in M.best_lines(quotes, players, teams).collect()}
    assert set(best) == {"Over", "Under"}
    assert (best["Over"].line, best["Over"].sportsbook_name) == (24.5, "Beta")
    assert (best["Under"].line, best["Under"].sportsbook_name) == (25.5, "Gamma")
    assert best["Over"].home_team_abbr == "HHH"
    board = M.board_line_extremes(M.best_lines(quotes, players, teams)).collect()[0]
    assert (board.high_line, board.high_sportsbook) == (25.5, "Gamma")
    assert (board.low_line, board.low_sportsbook) == (24.5, "Beta")


def test_book_line_spread(market, quotes, duck):
    assert_same(M.book_line_spread(quotes, market.players, market.teams), duck,
                Q.BOOK_LINE_SPREAD_SQL)


def test_players_with_line_and_stamped_fixtures(spark, sf_dir, best):
    from formcast.plans.current import load_current
    logs = load_current(spark, sf_dir)
    quoted = {r.player_id for r in best.where("type = 'pts'").select("player_id").collect()}
    kept = {r.player_id for r in M.players_with_line(logs, best, "pts").select("player_id").collect()}
    assert kept == quoted & {r.player_id for r in logs.select("player_id").collect()}
    stamped = M.stamp_quoted_fixtures(logs, best)
    n_fixtures = M.fixtures_from_quotes(best).groupBy("player_id").count()
    expected = logs.join(n_fixtures, "player_id", "left").selectExpr(
        "sum(coalesce(`count`, 1))").first()[0]
    assert stamped.count() == expected


def _sequential_slate(events):
    """Keep an event unless both of its teams were seen in earlier events."""
    seen, kept = set(), []
    for i, (h, a) in enumerate(events):
        if not (h in seen and a in seen):
            kept.append(i)
        seen.update((h, a))
    return kept


def test_slate_equals_sequential_rule_on_random_lists(spark):
    import random
    rng = random.Random(7)
    lists = []
    for list_id in range(20):
        n = rng.randint(1, 8)
        events = []
        for _ in range(n):
            h, a = rng.sample("ABCDE", 2)
            events.append((h, a))
        lists.append(events)
    rows = [(f"{k}-{i}", i, h, a, k) for k, events in enumerate(lists)
            for i, (h, a) in enumerate(events)]
    df = spark.createDataFrame(rows, "event_id string, feed_position int, home_team string, "
                               "away_team string, list_id int")
    for k, events in enumerate(lists):
        one = df.where(f"list_id = {k}")
        got = sorted(r.feed_position for r in select_slate(one).collect())
        assert got == _sequential_slate(events), events
