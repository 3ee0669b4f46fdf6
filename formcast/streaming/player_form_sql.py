"""Reference SQL of the player averages kept by the stream, for DuckDB."""

from formcast.plans.current_sql import GAME_LOG_MERGE_SQL

_AVERAGES = ", ".join(f"avg({s}) FILTER (recency <= 5) AS {s}_5_game_avg, avg({s}) AS {s}_szn_avg"
                      for s in ("pts", "reb", "ast", "stl", "blk", "tov"))

PLAYER_FORM_SQL = f"""
WITH landed AS (SELECT * FROM game_logs UNION ALL SELECT * FROM slate_game_logs),
merged AS ({GAME_LOG_MERGE_SQL.replace("FROM game_logs", "FROM landed")}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day DESC, game_id DESC) AS recency
  FROM (SELECT *, try_strptime(game_date, '%b %d, %Y')::DATE AS day FROM merged) WHERE day IS NOT NULL
)
SELECT player_id, count(*) AS games, max(day) AS last_game, {_AVERAGES} FROM ranked GROUP BY player_id
"""
