"""Reference SQL of the games by player id, for DuckDB."""

from formcast.plans.history_sql import HISTORY_GAMES_SQL

_AVERAGES = ",\n".join(
    f"CASE WHEN i.player_id IS NOT NULL THEN avg({s}) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END"
    f" AS {s}_5_game_avg,\nCASE WHEN i.player_id IS NOT NULL THEN avg({s}) OVER"
    f" (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS {s}_szn_avg"
    for s in ("pts", "reb", "ast", "stl", "blk", "tov"))

HISTORY_BY_PLAYER_ID_SQL = f"""
WITH games AS ({HISTORY_GAMES_SQL}),
candidates AS (
  SELECT line_id, count(DISTINCT r.player_id) AS n_candidates, min(r.player_id) AS candidate
  FROM games g LEFT JOIN season_rosters r ON r.player_name = g.player_name AND r.team = g.team
    AND g.game_date BETWEEN try_cast(r.from_date AS DATE) AND try_cast(r.to_date AS DATE)
  GROUP BY line_id
),
identified AS (
  SELECT g.*, n_candidates, CASE WHEN n_candidates = 1 THEN candidate END AS player_id
  FROM games g JOIN candidates USING (line_id)
),
days AS (SELECT DISTINCT player_id, season_year, game_date + 1 AS next_day FROM identified)
SELECT line_id, i.player_id, n_candidates, player_name, i.season_year, game_date, team,
       CASE WHEN i.player_id IS NOT NULL THEN (next_day IS NOT NULL)::INT END AS b2b_flag,
       {_AVERAGES}
FROM identified i LEFT JOIN days d
  ON d.player_id = i.player_id AND d.season_year = i.season_year AND d.next_day = i.game_date
WINDOW w AS (PARTITION BY i.player_id, i.season_year ORDER BY game_date, line_id)
"""
