"""Reference SQL of the career logs, for DuckDB."""

from formcast.plans.current_sql import CURRENT_GAME_LOGS_SQL
from formcast.plans.history_sql import HISTORY_GAMES_SQL

_STATS = """min, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts,
       fg_pct, fg3_pct, ft_pct"""

CAREER_GAME_LOGS_SQL = f"""
WITH logs AS ({CURRENT_GAME_LOGS_SQL}), games AS ({HISTORY_GAMES_SQL}),
answers AS (
  SELECT payload.resultSets[1].rowSet[1] AS r,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS k
  FROM stats_responses
  WHERE endpoint = 'player_info' AND status = 200 AND len(payload.resultSets[1].rowSet) > 0
),
careers AS (
  SELECT r[4] AS player_name, min(try_cast(r[1] AS BIGINT)) AS player_id, min(try_cast(r[24] AS BIGINT)) AS from_year
  FROM answers WHERE k = 1 AND r[4] IS NOT NULL GROUP BY r[4] HAVING count(*) = 1
)
SELECT player_id, game_id, NULL::BIGINT AS line_id, player_name,
       (year(game_date) + CASE WHEN month(game_date) >= 10 THEN 1 ELSE 0 END)::INT AS season_year,
       game_date, team, opponent, away_flag, {_STATS}
FROM logs
UNION ALL
SELECT c.player_id, game_id, line_id, player_name, season_year, game_date, team, opponent, away_flag, {_STATS}
FROM games JOIN careers c USING (player_name) WHERE season_year > from_year
"""
