"""Edge cases of the line-quality rules and feed decoding on made-up rows."""

from __future__ import annotations

import datetime as dt

from formcast.functions import columns as C
from formcast.plans import history as H
from formcast.plans import players as P
from formcast.plans import teams as TM
from formcast.sources.tables import BOX_SCORE_HISTORY, STATS_RESPONSES, TEAMS


def _line(c0, **kw):
    base = dict(_c0=c0, season="2023-24", player_name="P", team="AAA", game_id=f"g{c0}",
                game_date="OCT 24, 2023", matchup="AAA vs. BBB", wl="W", min=30, fgm=4, fga=8,
                fg_pct=0.5, fg3m=1, fg3a=2, fg3_pct=0.5, ftm=2, fta=2, ft_pct=1.0, oreb=1,
                dreb=2, reb=3, ast=1, stl=0, blk=0, tov=1, pf=2, pts=11, video_available=0)
    base.update(kw)
    return tuple(base[f.name] for f in BOX_SCORE_HISTORY.fields)


def test_quality_rules_fire_only_on_their_cases(spark):
    # Made-up history lines, one per rule, plus clean and NULL cases.
    rows = [
        _line(1),                                            # clean
        _line(2, fgm=9, fga=8, pts=21),                      # made > attempted
        _line(3, oreb=2, dreb=2, reb=3),                     # rebounds do not add up
        _line(4, pts=12),                                    # points do not add up
        _line(5, matchup="AAA v BBB"),                       # malformed matchup
        _line(6, matchup="CCC @ BBB"),                       # matchup team differs
        _line(7, fg3m=None, fg3a=None, pts=10, oreb=None),   # NULLs do not fire
        _line(8, game_date="2023-10-24"),                    # ISO text does not parse
    ]
    raw = spark.createDataFrame(rows, BOX_SCORE_HISTORY)
    got = {(r.line_id, r.rule) for r in H.box_score_quality(raw).collect()}
    assert got == {(2, "made_gt_attempted"), (3, "rebound_sum"), (4, "points_sum"),
                   (5, "matchup_form"), (6, "matchup_form"), (8, "bad_date")}


def _response(endpoint, key, hour, status, headers=None, rows=None):
    payload = None if status != 200 else {"resource": endpoint, "resultSets": [
        {"name": "r", "headers": headers, "rowSet": rows}]}
    return (endpoint, key, dt.datetime(2027, 1, 8, hour), status, payload)


def test_player_lookup_latest_answer_and_failed_fetch(spark):
    # Made-up player-info answers: 25 fields, the positions used are 0, 3, 15, 20.
    def row(pid, name, team):
        r = [None] * 25
        r[0], r[3], r[15], r[20] = pid, name, "G", team
        return r
    headers = [f"H{i}" for i in range(25)]
    data = [
        _response("player_info", "1", 1, 200, headers, [row("1", "Ann Old", "AAA")]),
        _response("player_info", "1", 2, 200, headers, [row("1", "Ann New", "")]),
        _response("player_info", "1", 3, 429),                       # failed later fetch
        _response("player_info", "2", 1, 200, headers, []),          # no rows: ignored
        _response("player_info", "3", 1, 200, headers, [row("3", "Bo", None)]),
    ]
    df = spark.createDataFrame(data, STATS_RESPONSES)
    got = {r.player_id: (r.player_name, r.team) for r in P.player_lookup(df).collect()}
    assert got == {1: ("Ann New", ""), 3: ("Bo", None)}


def test_current_team_figures_with_text_that_is_no_number(spark):
    headers = ["TEAM_ID", "TEAM_NAME", "GP", "FGM", "FGA", "FG3M", "FG3A"]
    # Made-up team-offence answers; the later one wins.
    data = [
        _response("team_offense", "season=x", 1, 200, headers,
                  [["10", "Old", "1", "1", "1", "1", "1"]]),
        _response("team_offense", "season=x", 2, 200, headers,
                  [["10", "Tides", "40", "42.0", "88.0", "12.0", "35.0"],
                   ["11", "Ravens", "39", "n/a", "80.0", "10.0", "80.0"]]),
    ]
    teams = spark.createDataFrame([(10, "Tides Full", "TID", "Tides", "X", 1990, 2027)], TEAMS)
    out = {r.team_id: r for r in TM.team_offense_current(
        spark.createDataFrame(data, STATS_RESPONSES), teams).collect()}
    assert (out[10].team_name, out[10].gp, out[10].fg2m, out[10].fg2a, out[10].fg2p,
            out[10].abbreviation) == ("Tides", 40, 30.0, 53.0, 0.566, "TID")
    assert out[11].fgm is None and out[11].fg2m is None and out[11].fg2p is None
    assert out[11].fg2a == 0.0 and out[11].abbreviation is None


def _payload(event, hour, books):
    return (event, dt.datetime(2027, 1, 9, hour),
            {"id": event, "commence_time": "2027-01-10T01:30:00Z", "home_team": "H",
             "away_team": "A", "bookmakers": books})


def _book(key, market, outcomes):
    return {"key": key, "title": key, "last_update": "", "markets": [
        {"key": market, "last_update": "", "outcomes": [
            {"description": d, "name": n, "price": p, "point": pt} for d, n, p, pt in outcomes]}]}


def test_odds_decoding_edge_cases(spark):
    from formcast.functions import columns as C
    from formcast.plans import markets as M
    from formcast.sources.odds import flatten_odds
    from formcast.sources.tables import ODDS_PAYLOADS
    # Made-up odds payloads of two events and three fetches.
    data = [
        _payload("e1", 1, [_book("alpha", "player_points", [("P", "Over", 1.9, 20.5),
                                                            ("P", "Over", 1.8, 21.5)])]),
        _payload("e1", 2, [_book("alpha", "player_points", [("P", "Over", 2.0, 22.5)])]),
        _payload("e2", 1, []),                                  # no bookmakers: no rows
    ]
    payloads = spark.createDataFrame(data, ODDS_PAYLOADS)
    assert flatten_odds(payloads.where("event_id = 'e2'")).count() == 0
    moves = M.line_movement(payloads).collect()
    # The key listed twice in the first fetch counts only from the second fetch.
    assert [(r.n_fetches, r.first_point, r.last_point, r.moved) for r in moves] == \
        [(1, 22.5, 22.5, False)]
    codes = spark.createDataFrame([("player_points",), ("player_threes",), (None,)], "k string")
    assert [r[0] for r in codes.select(C.market_code("k")).collect()] == ["pts", "unknown",
                                                                          "unknown"]
    when = spark.createDataFrame([("2027-01-10T01:30:00Z",), ("junk",)], "t string")
    assert [r[0] for r in when.select(C.event_date("t")).collect()] == [dt.date(2027, 1, 10),
                                                                        None]


def test_only_plain_numbers_count(spark):
    texts = ["5", "5.0", " -1.5 ", "1e2", ".5", "NaN", "9d", "Infinity", "", None, "1,5", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.to_number("t").alias("n"))
    assert [r.n for r in df.collect()] == [5.0, 5.0, -1.5, 100.0, 0.5] + [None] * 7
