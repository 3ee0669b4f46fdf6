"""Reference SQL (DuckDB dialect) for the market jobs.

Each constant states what the matching job in ``formcast.plans.markets``
returns over the landed tables registered as views under their own names.
"""

from formcast.plans.current_sql import PLAYER_LOOKUP_CTE

# Book key made readable: each space-separated word capitalised, the rest
# lower case (DuckDB has no initcap).
def initcap_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


ODDS_EVENT_SLATE_CTE = """
latest_list AS (SELECT events FROM odds_events ORDER BY fetched_at DESC LIMIT 1),
listed AS (
  SELECT generate_subscripts(events, 1) - 1 AS feed_position, unnest(events) AS e
  FROM latest_list
),
team_first AS (
  SELECT team, min(feed_position) AS p FROM (
    SELECT e.home_team AS team, feed_position FROM listed
    UNION ALL SELECT e.away_team, feed_position FROM listed)
  WHERE team IS NOT NULL GROUP BY team
),
odds_event_slate AS (
  SELECT e.id AS event_id, CAST(feed_position AS INTEGER) AS feed_position,
         e.home_team AS home_team, e.away_team AS away_team,
         TRY_CAST(left(e.commence_time, 10) AS DATE) AS date
  FROM listed WHERE feed_position IN (SELECT p FROM team_first)
)
"""

ODDS_EVENT_SLATE_SQL = "WITH " + ODDS_EVENT_SLATE_CTE + "SELECT * FROM odds_event_slate"

ODDS_QUOTES_CTE = ODDS_EVENT_SLATE_CTE + """,
latest_payload AS (
  SELECT event_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC) AS k
    FROM odds_payloads WHERE event_id IN (SELECT event_id FROM odds_event_slate))
  WHERE k = 1
),
books AS (SELECT event_id, unnest(payload.bookmakers) AS b FROM latest_payload),
markets AS (SELECT event_id, b.key AS book, unnest(b.markets) AS m FROM books),
outs AS (SELECT event_id, book, m.key AS market, unnest(m.outcomes) AS o FROM markets),
odds_quotes AS (
  SELECT o.description AS player_name, s.home_team, s.away_team, s.date,
         book AS sportsbook_name,
         CASE market WHEN 'player_points' THEN 'pts' WHEN 'player_rebounds' THEN 'reb'
                     WHEN 'player_assists' THEN 'ast' WHEN 'player_steals' THEN 'stl'
                     WHEN 'player_blocks' THEN 'blk' WHEN 'player_turnovers' THEN 'tov'
                     ELSE 'unknown' END AS type,
         o.name AS ou, o.price AS odds, o.point AS line, abs(o.price - 1) AS abs_diff
  FROM outs JOIN odds_event_slate s USING (event_id)
)
"""

ODDS_QUOTES_SQL = "WITH " + ODDS_QUOTES_CTE + "SELECT * FROM odds_quotes"

PRICED_QUOTES_BODY = """,
resolved AS (
  SELECT q.*, p.player_id, th.abbreviation AS home_team_abbr, ta.abbreviation AS away_team_abbr
  FROM odds_quotes q
  JOIN player_lookup p ON p.player_name = q.player_name
  LEFT JOIN teams th ON th.full_name = q.home_team
  LEFT JOIN teams ta ON ta.full_name = q.away_team
),
dated AS (SELECT *, min(date) OVER (PARTITION BY player_name) AS min_date FROM resolved),
priced AS (
  SELECT * FROM dated WHERE date = min_date AND ou IN ('Over', 'Under') AND line IS NOT NULL
)
"""
PRICED_QUOTES_CTE = PLAYER_LOOKUP_CTE + "," + ODDS_QUOTES_CTE + PRICED_QUOTES_BODY

BEST_LINES_BODY = """,
best_lines AS (
  SELECT player_name, away_team, away_team_abbr, home_team, home_team_abbr, date, abs_diff,
         line, odds, ou, """ + initcap_sql("sportsbook_name") + """ AS sportsbook_name,
         type, player_id, min_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_id, type, ou
      ORDER BY CASE WHEN ou = 'Over' THEN line ELSE -line END,
               abs_diff NULLS LAST, sportsbook_name NULLS LAST, odds NULLS LAST) AS k
    FROM priced) WHERE k = 1
)
"""
# Best lines for queries that define player_lookup themselves.
BEST_LINES_AFTER_PLAYERS = "," + ODDS_QUOTES_CTE + PRICED_QUOTES_BODY + BEST_LINES_BODY
BEST_LINES_CTE = PRICED_QUOTES_CTE + BEST_LINES_BODY

BEST_LINES_SQL = "WITH " + BEST_LINES_CTE + "SELECT * FROM best_lines"

LINE_EXTREMES_SQL = "WITH " + PRICED_QUOTES_CTE + """,
hi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, type
    ORDER BY line DESC, abs_diff NULLS LAST, sportsbook_name NULLS LAST, ou NULLS LAST,
             odds NULLS LAST) AS k FROM priced) WHERE k = 1
),
lo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, type
    ORDER BY line, abs_diff NULLS LAST, sportsbook_name NULLS LAST, ou NULLS LAST,
             odds NULLS LAST) AS k FROM priced) WHERE k = 1
)
SELECT hi.player_id, hi.type, hi.line AS high_line, hi.odds AS high_odds,
       """ + initcap_sql("hi.sportsbook_name") + """ AS high_sportsbook,
       lo.line AS low_line, lo.odds AS low_odds,
       """ + initcap_sql("lo.sportsbook_name") + """ AS low_sportsbook
FROM hi JOIN lo ON hi.player_id = lo.player_id AND hi.type = lo.type
"""

QUOTED_PLAYERS_SQL = "WITH " + BEST_LINES_CTE + """
SELECT DISTINCT type, player_id FROM best_lines WHERE type <> 'unknown'
"""

FIXTURES_FROM_QUOTES_SQL = "WITH " + BEST_LINES_CTE + """
SELECT DISTINCT player_id, date, home_team_abbr, away_team_abbr FROM best_lines
"""

UNRESOLVED_QUOTES_SQL = "WITH " + PLAYER_LOOKUP_CTE + "," + ODDS_QUOTES_CTE + """
SELECT 'player' AS kind, player_name AS value, count(*) AS n_quotes FROM odds_quotes q
WHERE NOT EXISTS (SELECT 1 FROM player_lookup p WHERE p.player_name = q.player_name)
GROUP BY player_name
UNION ALL
SELECT 'team', value, count(*) FROM (
  SELECT DISTINCT rowid_ AS r, value FROM (
    SELECT row_number() OVER () AS rowid_, home_team, away_team FROM odds_quotes),
    LATERAL (SELECT unnest([home_team, away_team]) AS value))
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.full_name = value)
GROUP BY value
"""

LINE_MOVEMENT_SQL = """
WITH books AS (SELECT event_id, fetched_at, unnest(payload.bookmakers) AS b FROM odds_payloads),
markets AS (SELECT event_id, fetched_at, b.key AS bookmaker, unnest(b.markets) AS m FROM books),
outs AS (SELECT event_id, fetched_at, bookmaker, m.key AS market, unnest(m.outcomes) AS o
         FROM markets),
flat AS (SELECT event_id, fetched_at, bookmaker, market, o.description AS player_name,
                o.name AS side, o.point AS point, o.price AS price FROM outs),
single AS (
  SELECT event_id, bookmaker, market, player_name, side, fetched_at,
         any_value(point) AS point, any_value(price) AS price
  FROM flat GROUP BY ALL HAVING count(*) = 1
)
SELECT event_id, bookmaker, market, player_name, side, n_fetches,
       f.point AS first_point, f.price AS first_price, l.point AS last_point,
       l.price AS last_price, l.point IS DISTINCT FROM f.point AS moved
FROM (
  SELECT event_id, bookmaker, market, player_name, side, count(*) AS n_fetches,
         arg_min({'point': point, 'price': price}, fetched_at) AS f,
         arg_max({'point': point, 'price': price}, fetched_at) AS l
  FROM single GROUP BY event_id, bookmaker, market, player_name, side)
"""

BOOK_LINE_SPREAD_SQL = "WITH " + PRICED_QUOTES_CTE + """
SELECT player_id, type AS prop_type, count(DISTINCT sportsbook_name) AS n_books,
       count(*) AS n_quotes, max(line) AS high_line, min(line) AS low_line,
       max(line) - min(line) AS spread
FROM priced GROUP BY player_id, type
"""

ODDS_STREAM_LATEST_QUOTES_SQL = """
WITH latest AS (
  SELECT event_id, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC) AS k
    FROM odds_payloads) WHERE k = 1
),
books AS (SELECT event_id, fetched_at, unnest(payload.bookmakers) AS b FROM latest),
markets AS (SELECT event_id, fetched_at, b.key AS book, unnest(b.markets) AS m FROM books),
outs AS (SELECT event_id, fetched_at, book, m.key AS market, unnest(m.outcomes) AS o
         FROM markets)
SELECT event_id, fetched_at, book AS sportsbook_name, market,
       CASE market WHEN 'player_points' THEN 'pts' WHEN 'player_rebounds' THEN 'reb'
                   WHEN 'player_assists' THEN 'ast' WHEN 'player_steals' THEN 'stl'
                   WHEN 'player_blocks' THEN 'blk' WHEN 'player_turnovers' THEN 'tov'
                   ELSE 'unknown' END AS type,
       o.description AS player_name, o.name AS ou, o.price AS odds, o.point AS line
FROM outs
"""
