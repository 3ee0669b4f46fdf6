"""Reference SQL of the settled closing lines, for DuckDB."""

from formcast.plans.current_sql import GAME_LOG_MERGE_SQL, PLAYER_LOOKUP_CTE

CLOSING_LINE_SETTLEMENT_SQL = "WITH " + PLAYER_LOOKUP_CTE + """,
in_time AS (
  SELECT *, rank() OVER (PARTITION BY event_id ORDER BY fetched_at DESC) AS k
  FROM odds_payloads WHERE fetched_at <= payload.commence_time::TIMESTAMPTZ
),
closing AS (
  SELECT event_id, payload, (payload.commence_time[:19]::TIMESTAMP - INTERVAL 5 HOUR)::DATE AS game_date
  FROM in_time WHERE k = 1
),
books AS (SELECT event_id, game_date, unnest(payload.bookmakers) AS b FROM closing),
markets AS (SELECT event_id, game_date, b.key AS book, unnest(b.markets) AS m FROM books),
outs AS (SELECT event_id, game_date, book, m.key AS market, unnest(m.outcomes) AS o FROM markets),
known AS (
  SELECT player_name, min(player_id) AS player_id FROM player_lookup GROUP BY player_name HAVING count(*) = 1
),
lines AS (
  SELECT DISTINCT event_id, book AS sportsbook_name, code AS prop_type, player_id, o.name AS ou,
         o.point AS line, o.price AS odds, game_date
  FROM outs JOIN known ON o.description = player_name
  JOIN (VALUES ('player_points', 'pts'), ('player_rebounds', 'reb'), ('player_assists', 'ast'),
               ('player_steals', 'stl'), ('player_blocks', 'blk'), ('player_turnovers', 'tov')) c(market_key, code)
    ON market = market_key
  WHERE o.name IN ('Over', 'Under') AND o.point IS NOT NULL AND o.price IS NOT NULL
),
results AS (
  SELECT *, try_strptime(game_date, '%b %d, %Y')::DATE AS day FROM (
""" + GAME_LOG_MERGE_SQL.replace("FROM game_logs", "FROM slate_game_logs") + """)
),
newest AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY player_id, day ORDER BY game_id DESC) = 1),
judged AS (
  SELECT l.*, CASE prop_type WHEN 'pts' THEN pts WHEN 'reb' THEN reb WHEN 'ast' THEN ast WHEN 'stl' THEN stl
                             WHEN 'blk' THEN blk ELSE tov END AS actual
  FROM lines l LEFT JOIN newest r ON r.player_id = l.player_id AND r.day = l.game_date
),
named AS (
  SELECT *, CASE WHEN actual IS NULL THEN 'void' WHEN actual = line THEN 'push'
                 WHEN (actual > line) = (ou = 'Over') THEN 'won' ELSE 'lost' END AS result
  FROM judged
)
SELECT event_id, sportsbook_name, prop_type, player_id, ou, line, odds, game_date, actual, result,
       CASE result WHEN 'won' THEN odds - 1 WHEN 'lost' THEN -1.0::DOUBLE ELSE 0.0::DOUBLE END AS profit
FROM named
"""
