"""Reference SQL of games with and without a teammate, for DuckDB."""

from formcast.plans.current_sql import CURRENT_GAME_LOGS_SQL

TEAMMATE_ABSENCES_SQL = f"""
WITH played AS (SELECT * FROM ({CURRENT_GAME_LOGS_SQL}) WHERE "min" > 0),
spells AS (SELECT player_id, team, min(game_date) AS first_day, max(game_date) AS last_day FROM played GROUP BY ALL),
pairs AS (
  SELECT p.player_id, s.player_id AS teammate_id, p.team, p.pts, p.reb, p.ast,
         EXISTS (SELECT 1 FROM played q WHERE q.player_id = s.player_id AND q.team = p.team
                 AND q.game_id = p.game_id) AS there
  FROM played p JOIN spells s ON s.team = p.team AND s.player_id <> p.player_id
    AND p.game_date BETWEEN s.first_day AND s.last_day
)
SELECT player_id, teammate_id, team, count(*) FILTER (there) AS games_with, count(*) FILTER (NOT there) AS games_without,
       avg(pts) FILTER (there) AS pts_with, avg(pts) FILTER (NOT there) AS pts_without,
       avg(reb) FILTER (there) AS reb_with, avg(reb) FILTER (NOT there) AS reb_without,
       avg(ast) FILTER (there) AS ast_with, avg(ast) FILTER (NOT there) AS ast_without
FROM pairs GROUP BY ALL HAVING games_with > 0 AND games_without > 0
"""
