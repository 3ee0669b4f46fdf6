"""Reference SQL (DuckDB dialect) for the board, verdicts and serving tables.

Predictions here are the last-five averages (NULL without a fixture), the
stand-in the board jobs use so that SQL can state their result.
"""

from formcast.plans.current_sql import CURRENT_GAME_LOGS_CTE, PLAYER_LOOKUP_CTE, \
    TEAM_DEFENSE_CTE
from formcast.plans.features_sql import SCORING_BASE_CTE
from formcast.plans.markets_sql import BEST_LINES_AFTER_PLAYERS

_PROPS = ["pts", "reb", "ast", "stl", "blk", "tov"]
_PROP_VALUES = ", ".join(f"('{p}')" for p in _PROPS)


def _extreme(name: str, direction: str) -> str:
    return f"""{name} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, type
    ORDER BY line {direction}, abs_diff NULLS LAST, sportsbook_name NULLS LAST, ou NULLS LAST)
    AS k FROM best_lines) WHERE k = 1
)"""


BOARD_CTE = SCORING_BASE_CTE + BEST_LINES_AFTER_PLAYERS + """,
preds AS (
  SELECT b.player_id, p.prop_type,
         CASE WHEN b.b2b_flag IS NOT NULL THEN CASE p.prop_type """ + " ".join(
    f"WHEN '{p}' THEN {p}_5_game_avg" for p in _PROPS) + """ END END AS prediction,
         b.matchup
  FROM scoring_base b CROSS JOIN (VALUES """ + _PROP_VALUES + """) p(prop_type)
),
""" + _extreme("hi", "DESC") + ",\n" + _extreme("lo", "ASC") + """,
prediction_board AS (
  SELECT pr.player_id, pr.prop_type, pr.prediction, pr.matchup, pl.player_name, pl.team,
         f.next_game AS date, hi.line AS high_line, hi.sportsbook_name AS high_sportsbook,
         hi.odds AS high_odds, lo.line AS low_line, lo.sportsbook_name AS low_sportsbook,
         lo.odds AS low_odds
  FROM preds pr
  LEFT JOIN player_lookup pl ON pl.player_id = pr.player_id
  LEFT JOIN next_fixtures f ON f.team = pl.team
  LEFT JOIN hi ON hi.player_id = pr.player_id AND hi.type = pr.prop_type
  LEFT JOIN lo ON lo.player_id = pr.player_id AND lo.type = pr.prop_type
  WHERE pl.team IS NOT NULL AND trim(pl.team) <> ''
)
"""

PREDICTION_BOARD_SQL = "WITH " + BOARD_CTE + "SELECT * FROM prediction_board"

PREDICTION_VERDICTS_SQL = "WITH " + BOARD_CTE + """
SELECT player_id, prop_type, prediction, (high_line + low_line) / 2 AS average_line,
       CASE WHEN prediction IS NULL OR high_line IS NULL OR low_line IS NULL THEN NULL
            WHEN prediction > (high_line + low_line) / 2 THEN 'Over'
            WHEN prediction < (high_line + low_line) / 2 THEN 'Under' ELSE 'Push' END AS verdict
FROM prediction_board
"""

SERVE_LINES_SQL = "WITH " + BOARD_CTE + """
SELECT CAST(player_id AS VARCHAR) AS player_id, player_name, team, prop_type,
       CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date, matchup,
       round(prediction::DECIMAL(38,12), 1)::DECIMAL(10,1) AS prediction,
       high_line::DECIMAL(10,2) AS high_line, high_odds::DECIMAL(10,2) AS high_odds,
       high_sportsbook, low_line::DECIMAL(10,2) AS low_line,
       low_odds::DECIMAL(10,2) AS low_odds, low_sportsbook
FROM prediction_board
"""

SERVE_GAME_LOGS_SQL = "WITH " + CURRENT_GAME_LOGS_CTE + """
SELECT CAST(player_id AS VARCHAR) AS player_id,
       CAST(strftime(game_date, '%Y%m%d') AS INTEGER) AS date, ast, blk,
       CASE WHEN away_flag = 1 THEN '@' || opponent ELSE opponent END AS matchup, "min",
       player_name, pts, reb, stl, team, tov
FROM current_game_logs
WHERE game_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY game_id DESC) = 1
"""

SERVE_PLAYER_INFO_SQL = "WITH " + PLAYER_LOOKUP_CTE + """
SELECT CAST(player_id AS VARCHAR) AS player_id, player_name, position, team FROM player_lookup
"""


def _ordinal(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE CAST({c} AS VARCHAR) || "
            f"CASE WHEN {c} % 100 BETWEEN 10 AND 13 THEN 'th' WHEN {c} % 10 = 1 THEN 'st' "
            f"WHEN {c} % 10 = 2 THEN 'nd' WHEN {c} % 10 = 3 THEN 'rd' ELSE 'th' END END")


SERVE_TEAM_RANKS_SQL = "WITH " + TEAM_DEFENSE_CTE + """
SELECT abbreviation AS team, """ + ", ".join(
    f"{_ordinal(p + '_rank')} AS {p}_rank" for p in ["pts", "reb", "ast", "blk", "stl", "tov"]) + """
FROM team_defense_current WHERE abbreviation IS NOT NULL
"""
