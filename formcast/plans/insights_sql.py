"""Reference SQL (DuckDB dialect) for the player-page analytics."""

from formcast.plans.current_sql import RANKED_LOGS_CTE, TEAM_DEFENSE_CTE
from formcast.plans.markets_sql import BEST_LINES_AFTER_PLAYERS

_PROPS = ["pts", "reb", "ast", "stl", "blk", "tov"]
_PROP_VALUES = ", ".join(f"('{p}')" for p in _PROPS)
_PROP_CASE = "CASE p.prop_type " + " ".join(
    f"WHEN '{p}' THEN CAST({p} AS DOUBLE)" for p in _PROPS) + " END"

AVERAGE_LINE_CTE = BEST_LINES_AFTER_PLAYERS + """,
average_line AS (
  SELECT player_id, type AS prop_type, max(line) AS high_line, min(line) AS low_line,
         (max(line) + min(line)) / 2 AS average_line
  FROM best_lines WHERE type <> 'unknown' GROUP BY player_id, type
)
"""

AVERAGE_LINE_SQL = "WITH " + RANKED_LOGS_CTE + AVERAGE_LINE_CTE + "SELECT * FROM average_line"

SPLITS_CTE = RANKED_LOGS_CTE + """,
long AS (
  SELECT r.player_id, r.recency, r.opponent, r.newest_next_opponent, p.prop_type,
         """ + _PROP_CASE + """ AS value
  FROM ranked_logs r CROSS JOIN (VALUES """ + _PROP_VALUES + """) p(prop_type)
),
member AS (
  SELECT l.*, s.split,
         CASE s.split WHEN 'last_5' THEN recency <= 5 WHEN 'last_20' THEN recency <= 20
                      WHEN 'szn' THEN true
                      ELSE coalesce(opponent = newest_next_opponent, false) END AS m
  FROM long l CROSS JOIN (VALUES ('last_5'), ('last_20'), ('szn'), ('h2h')) s(split)
)
"""

SPLIT_AVERAGES_SQL = "WITH " + SPLITS_CTE + """
SELECT player_id, prop_type, split, count(CASE WHEN m THEN value END) AS games,
       avg(CASE WHEN m THEN value END) AS average
FROM member GROUP BY player_id, prop_type, split
"""

HIT_RATES_SQL = "WITH " + SPLITS_CTE + AVERAGE_LINE_CTE + """,
agg AS (
  SELECT m.player_id, m.prop_type, m.split, a.average_line,
         count(CASE WHEN m THEN value END) AS games,
         count(CASE WHEN m AND value > a.average_line THEN 1 END) AS hits,
         avg(CASE WHEN m THEN value END) AS split_average
  FROM member m LEFT JOIN average_line a
    ON a.player_id = m.player_id AND a.prop_type = m.prop_type
  GROUP BY m.player_id, m.prop_type, m.split, a.average_line
),
rated AS (
  SELECT *, CASE WHEN average_line IS NOT NULL AND games > 0
                 THEN 100.0::DOUBLE * hits / games END AS hit_rate,
         max(CASE WHEN split = 'szn' THEN split_average END)
           OVER (PARTITION BY player_id, prop_type) AS szn_average
  FROM agg
)
SELECT player_id, prop_type, split, games,
       CASE WHEN average_line IS NOT NULL THEN hits END AS hits, hit_rate, split_average,
       CASE WHEN average_line IS NOT NULL THEN
              CASE WHEN hit_rate > 50 THEN 'above' WHEN hit_rate < 50 THEN 'below'
                   ELSE 'neutral' END
            ELSE CASE WHEN split_average > szn_average THEN 'above'
                      WHEN split_average < szn_average THEN 'below' ELSE 'neutral' END
       END AS trend
FROM rated
"""

SEASON_SUMMARY_SQL = "WITH " + RANKED_LOGS_CTE + """
SELECT player_id, count(*) AS games,
       round((sum(pts) / count(pts))::DECIMAL(38,12), 1)::DOUBLE AS pts_per_game,
       round((sum(reb) / count(reb))::DECIMAL(38,12), 1)::DOUBLE AS reb_per_game,
       round((sum(ast) / count(ast))::DECIMAL(38,12), 1)::DOUBLE AS ast_per_game
FROM current_game_logs GROUP BY player_id
"""

MATCHUP_AVERAGE_SQL = "WITH " + SPLITS_CTE + """
SELECT player_id, prop_type, any_value(newest_next_opponent) AS opponent,
       count(CASE WHEN opponent = newest_next_opponent THEN value END) AS games,
       CASE WHEN count(CASE WHEN opponent = newest_next_opponent THEN value END) > 0 THEN
         round((sum(CASE WHEN opponent = newest_next_opponent THEN value END)
                / count(CASE WHEN opponent = newest_next_opponent THEN value END))
               ::DECIMAL(38,12), 1)::DOUBLE END AS average
FROM long GROUP BY player_id, prop_type
"""

LAST_TEN_SERIES_SQL = "WITH " + RANKED_LOGS_CTE + """
SELECT player_id,
       CAST(least(count(*) OVER (PARTITION BY player_id), 10) - recency + 1 AS INTEGER) AS seq,
       game_date, pts, reb, ast, stl, blk, tov
FROM ranked_logs QUALIFY recency <= 10
"""

MATCHUP_DIFFICULTY_SQL = "WITH " + RANKED_LOGS_CTE + "," + TEAM_DEFENSE_CTE + """,
opponents AS (SELECT player_id, newest_next_opponent AS opponent FROM ranked_logs
              WHERE recency = 1),
ranks AS (
  SELECT abbreviation, p.prop_type,
         CASE p.prop_type """ + " ".join(f"WHEN '{p}' THEN {p}_rank" for p in _PROPS) + """ END
           AS rank
  FROM team_defense_current CROSS JOIN (VALUES """ + _PROP_VALUES + """) p(prop_type)
  WHERE abbreviation IS NOT NULL
)
SELECT o.player_id, p.prop_type, o.opponent, CAST(r.rank AS INTEGER) AS rank,
       CAST(30 - r.rank AS INTEGER) AS difficulty
FROM opponents o CROSS JOIN (VALUES """ + _PROP_VALUES + """) p(prop_type)
LEFT JOIN ranks r ON r.abbreviation = o.opponent AND r.prop_type = p.prop_type
"""
