"""Reference SQL (DuckDB dialect) for the current-season jobs: feed decoding,
dimensions, fixtures, team figures and game logs.

Each constant states what the matching job returns over the landed tables
registered as views under their own names. The CTEs build on each other the
way the jobs do.
"""

STATS_RESULT_ROWS_SQL = """
WITH sets AS (
  SELECT endpoint, request_key, fetched_at,
         generate_subscripts(payload.resultSets, 1) - 1 AS set_index,
         unnest(payload.resultSets) AS rs
  FROM stats_responses WHERE status = 200 AND payload IS NOT NULL
),
rows_ AS (
  SELECT endpoint, request_key, fetched_at, set_index, rs.headers AS headers,
         generate_subscripts(rs.rowSet, 1) - 1 AS row_index, unnest(rs.rowSet) AS r
  FROM sets
),
cells AS (
  SELECT endpoint, request_key, fetched_at, set_index, row_index, headers,
         generate_subscripts(r, 1) - 1 AS pos, unnest(r) AS value
  FROM rows_
)
SELECT endpoint, request_key, fetched_at, CAST(set_index AS INTEGER) AS set_index,
       CAST(row_index AS INTEGER) AS row_index, headers[pos + 1] AS header, value
FROM cells WHERE pos < len(headers)
"""

PLAYER_LOOKUP_CTE = """
player_answers AS (
  SELECT request_key, fetched_at, payload.resultSets[1].rowSet[1] AS r,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS k
  FROM stats_responses
  WHERE endpoint = 'player_info' AND status = 200 AND payload IS NOT NULL
    AND coalesce(len(payload.resultSets[1].rowSet), 0) > 0
),
player_rows AS (
  SELECT TRY_CAST(r[1] AS BIGINT) AS player_id, r[4] AS player_name, r[16] AS position,
         r[21] AS team, fetched_at
  FROM player_answers WHERE k = 1
),
player_lookup AS (
  SELECT player_id, player_name, position, team FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) AS k
    FROM player_rows WHERE player_id IS NOT NULL) WHERE k = 1
)
"""

PLAYER_LOOKUP_SQL = "WITH " + PLAYER_LOOKUP_CTE + "SELECT * FROM player_lookup"

TEAM_LOOKUP_SQL = "SELECT team_id AS id, full_name, abbreviation FROM teams"

TEAM_ROSTERS_SQL = "WITH " + PLAYER_LOOKUP_CTE + """
SELECT team, player_id, player_name FROM player_lookup
WHERE team IN (SELECT abbreviation FROM teams)
"""

PLAYER_NAME_COLLISIONS_SQL = "WITH " + PLAYER_LOOKUP_CTE + """
SELECT player_name, count(DISTINCT player_id) AS n_ids,
       list_sort(list(DISTINCT player_id)) AS player_ids
FROM player_lookup WHERE player_name IS NOT NULL
GROUP BY player_name HAVING count(DISTINCT player_id) >= 2
"""

PLAYER_SEARCH_SQL = "WITH " + PLAYER_LOOKUP_CTE + """
SELECT player_id, player_name FROM player_lookup
WHERE contains(lower(player_name), lower('Ka'))
"""

ACTIVE_SCORERS_SQL = """
WITH answers AS (
  SELECT payload.resultSets[1] AS rs,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS k
  FROM stats_responses
  WHERE endpoint = 'player_averages' AND status = 200 AND payload IS NOT NULL
),
rows_ AS (SELECT rs.headers AS h, unnest(rs.rowSet) AS r FROM answers WHERE k = 1)
SELECT DISTINCT TRY_CAST(r[list_position(h, 'PLAYER_ID')] AS BIGINT) AS player_id
FROM rows_
WHERE TRY_CAST(r[list_position(h, 'PTS')] AS DOUBLE) > 5
  AND TRY_CAST(r[list_position(h, 'PLAYER_ID')] AS BIGINT) IS NOT NULL
"""

NEXT_FIXTURES_CTE = """
schedule_answers AS (
  SELECT payload.resultSets[1] AS rs,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS k
  FROM stats_responses
  WHERE endpoint = 'schedule' AND status = 200 AND payload IS NOT NULL
),
schedule_rows AS (SELECT rs.headers AS h, unnest(rs.rowSet) AS r FROM schedule_answers WHERE k = 1),
fixtures AS (
  SELECT r[list_position(h, 'GAME_ID')] AS game_id,
         CASE WHEN regexp_full_match(r[list_position(h, 'GAME_DATE')],
                                     '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
              THEN try_strptime(r[list_position(h, 'GAME_DATE')], '%b %d, %Y')::DATE
         END AS next_game,
         r[list_position(h, 'HOME_TEAM_ABBREVIATION')] AS home_team_abbr,
         r[list_position(h, 'VISITOR_TEAM_ABBREVIATION')] AS away_team_abbr
  FROM schedule_rows
),
fixture_teams AS (
  SELECT home_team_abbr AS team, * FROM fixtures WHERE next_game >= DATE '2027-01-09'
  UNION
  SELECT away_team_abbr AS team, * FROM fixtures WHERE next_game >= DATE '2027-01-09'
),
next_fixtures AS (
  SELECT team, next_game, home_team_abbr, away_team_abbr, game_id FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY next_game, game_id) AS k
    FROM fixture_teams WHERE team IS NOT NULL) WHERE k = 1
)
"""

NEXT_FIXTURES_SQL = "WITH " + NEXT_FIXTURES_CTE + "SELECT * FROM next_fixtures"


def _team_current_cte(name: str, endpoint: str, prefix: str, ranks: bool) -> str:
    rates = [("fgm", "FGM"), ("fga", "FGA"), ("fgp", "FG_PCT"), ("fg3m", "FG3M"),
             ("fg3a", "FG3A"), ("fg3p", "FG3_PCT"), ("ftm", "FTM"), ("fta", "FTA"),
             ("ftp", "FT_PCT"), ("oreb", "OREB"), ("dreb", "DREB"), ("reb", "REB"),
             ("ast", "AST"), ("tov", "TOV"), ("stl", "STL"), ("blk", "BLK"), ("pf", "PF"),
             ("pts", "PTS")]
    fields = ",\n         ".join(
        f"TRY_CAST(r[list_position(h, '{prefix}{src}')] AS DOUBLE) AS {dst}" for dst, src in rates)
    rank_fields = "".join(
        f",\n         CAST(TRY_CAST(r[list_position(h, 'OPP_{p.upper()}_RANK')] AS BIGINT)"
        f" AS INTEGER) AS {p}_rank" for p in ["pts", "reb", "ast", "stl", "blk", "tov"]) \
        if ranks else ""
    rank_cols = ", " + ", ".join(f"{p}_rank" for p in ["pts", "reb", "ast", "stl", "blk", "tov"]) \
        if ranks else ""
    return f"""
{name}_answer AS (
  SELECT payload.resultSets[1] AS rs FROM stats_responses
  WHERE endpoint = '{endpoint}' AND status = 200 AND payload IS NOT NULL
  ORDER BY fetched_at DESC LIMIT 1
),
{name}_rows AS (
  SELECT TRY_CAST(r[list_position(h, 'TEAM_ID')] AS BIGINT) AS team_id,
         r[list_position(h, 'TEAM_NAME')] AS team_name,
         TRY_CAST(r[list_position(h, 'GP')] AS BIGINT) AS gp,
         {fields}{rank_fields}
  FROM (SELECT rs.headers AS h, unnest(rs.rowSet) AS r FROM {name}_answer)
),
{name} AS (
  SELECT r.team_id, team_name, gp, fgm, fga, fgp, fg3m, fg3a, fg3p,
         round((fgm - fg3m)::DECIMAL(38,12), 3)::DOUBLE AS fg2m,
         round((fga - fg3a)::DECIMAL(38,12), 3)::DOUBLE AS fg2a,
         round((CASE WHEN fga - fg3a <> 0 THEN (fgm - fg3m) / (fga - fg3a) END)
               ::DECIMAL(38,12), 3)::DOUBLE AS fg2p,
         ftm, fta, ftp, oreb, dreb, reb, ast, tov, stl, blk, pf, pts,
         t.abbreviation{rank_cols}
  FROM {name}_rows r LEFT JOIN teams t ON t.team_id = r.team_id
)
"""


TEAM_OFFENSE_CTE = _team_current_cte("team_offense_current", "team_offense", "", False)
TEAM_DEFENSE_CTE = _team_current_cte("team_defense_current", "team_defense", "OPP_", True)

TEAM_OFFENSE_CURRENT_SQL = "WITH " + TEAM_OFFENSE_CTE + "SELECT * FROM team_offense_current"
TEAM_DEFENSE_CURRENT_SQL = "WITH " + TEAM_DEFENSE_CTE + "SELECT * FROM team_defense_current"

DEFENSE_RANKS_SQL = "WITH " + TEAM_DEFENSE_CTE + """
SELECT abbreviation AS team,
""" + ",\n".join(
    f"  CAST(CASE WHEN {p} IS NOT NULL THEN rank() OVER (ORDER BY {p} ASC NULLS LAST) END"
    f" AS INTEGER) AS {p}_rank" for p in ["pts", "reb", "ast", "stl", "blk", "tov"]) + """
FROM team_defense_current WHERE abbreviation IS NOT NULL
"""

GAME_LOG_MERGE_CTE = """
game_log_merge AS (
  SELECT player_id, game_id, game_date, matchup, wl, "min", fgm, fga, fg3m, fg3a, ftm, fta,
         oreb, dreb, reb, ast, stl, blk, tov, pf, pts, fg_pct, fg3_pct, ft_pct, plus_minus,
         fetched_at
  FROM (
    SELECT Player_ID AS player_id, Game_ID AS game_id, GAME_DATE AS game_date,
           MATCHUP AS matchup, WL AS wl, "MIN" AS "min", FGM AS fgm, FGA AS fga,
           FG_PCT AS fg_pct, FG3M AS fg3m, FG3A AS fg3a, FG3_PCT AS fg3_pct, FTM AS ftm,
           FTA AS fta, FT_PCT AS ft_pct, OREB AS oreb, DREB AS dreb, REB AS reb, AST AS ast,
           STL AS stl, BLK AS blk, TOV AS tov, PF AS pf, PTS AS pts, PLUS_MINUS AS plus_minus,
           fetched_at,
           row_number() OVER (PARTITION BY Player_ID, Game_ID ORDER BY fetched_at DESC) AS k
    FROM (SELECT DISTINCT * FROM game_logs) WHERE Player_ID IS NOT NULL
  ) WHERE k = 1
)
"""

GAME_LOG_MERGE_SQL = "WITH " + GAME_LOG_MERGE_CTE + "SELECT * FROM game_log_merge"

CURRENT_GAME_LOGS_CTE = (PLAYER_LOOKUP_CTE + "," + NEXT_FIXTURES_CTE + ","
                         + GAME_LOG_MERGE_CTE + """,
current_game_logs AS (
  SELECT m.player_id, m.game_id,
         CASE WHEN regexp_full_match(m.game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
              THEN try_strptime(m.game_date, '%b %d, %Y')::DATE END AS game_date,
         left(m.matchup, 3) AS team, right(m.matchup, 3) AS opponent,
         CAST(CASE WHEN m.matchup LIKE '%@%' THEN 1 ELSE 0 END AS INTEGER) AS away_flag,
         m.wl, m."min", m.fgm, m.fga, m.fg3m, m.fg3a, m.ftm, m.fta, m.oreb, m.dreb, m.reb,
         m.ast, m.stl, m.blk, m.tov, m.pf, m.pts, m.fg_pct, m.fg3_pct, m.ft_pct, m.plus_minus,
         p.player_name, f.next_game,
         CASE WHEN f.next_game IS NOT NULL THEN
              CASE WHEN left(m.matchup, 3) = f.home_team_abbr THEN f.away_team_abbr
                   ELSE f.home_team_abbr END END AS next_opponent,
         CAST(CASE WHEN f.next_game IS NOT NULL THEN
              CASE WHEN left(m.matchup, 3) = f.home_team_abbr THEN 0 ELSE 1 END END
              AS INTEGER) AS next_away_flag,
         CAST(CASE WHEN f.next_game IS NOT NULL THEN
              CASE WHEN f.next_game - try_strptime(m.game_date, '%b %d, %Y')::DATE = 1
                   THEN 1 ELSE 0 END END AS INTEGER) AS next_b2b_flag
  FROM game_log_merge m
  LEFT JOIN player_lookup p ON p.player_id = m.player_id
  LEFT JOIN next_fixtures f ON f.team = left(m.matchup, 3)
)
""")

CURRENT_GAME_LOGS_SQL = "WITH " + CURRENT_GAME_LOGS_CTE + "SELECT * FROM current_game_logs"

_TEAM_STATS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
               "stl", "blk", "tov", "pf", "pts"]

TEAM_PER_GAME_RATES_SQL = "WITH " + CURRENT_GAME_LOGS_CTE + """,
per_game AS (
  SELECT team, game_id, """ + ", ".join(f"sum({s}) AS {s}" for s in _TEAM_STATS) + """
  FROM current_game_logs GROUP BY team, game_id
)
SELECT team, count(*) AS games, """ + ", ".join(
    f"avg({s}) AS {s}_per_game" for s in _TEAM_STATS) + """,
  CASE WHEN sum(fga) <> 0 THEN sum(fgm) / sum(fga) END AS fg_pct,
  CASE WHEN sum(fg3a) <> 0 THEN sum(fg3m) / sum(fg3a) END AS fg3_pct,
  CASE WHEN sum(fta) <> 0 THEN sum(ftm) / sum(fta) END AS ft_pct
FROM per_game GROUP BY team
"""

_ALLOWED = ["pts", "reb", "ast", "stl", "blk", "tov"]

TEAM_ALLOWED_PER_GAME_SQL = "WITH " + CURRENT_GAME_LOGS_CTE + """,
per_game AS (
  SELECT opponent, game_id, """ + ", ".join(f"sum({s}) AS {s}" for s in _ALLOWED) + """
  FROM current_game_logs GROUP BY opponent, game_id
)
SELECT opponent AS team, count(*) AS games, """ + ", ".join(
    f"avg({s}) AS opp_{s}_per_game" for s in _ALLOWED) + """
FROM per_game GROUP BY opponent
"""

RANKED_LOGS_CTE = CURRENT_GAME_LOGS_CTE + """,
ranked_logs AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
                               ORDER BY game_date DESC, game_id DESC) AS recency,
         first(next_opponent) OVER (PARTITION BY player_id
                                    ORDER BY game_date DESC, game_id DESC) AS newest_next_opponent
  FROM current_game_logs
)
"""

PLAYER_RECENT_AVERAGES_SQL = "WITH " + RANKED_LOGS_CTE + """
SELECT player_id, count(*) AS games, """ + ", ".join(
    f'avg("{s}") AS {s}_per_game' for s in ["min", "pts", "reb", "ast", "stl", "blk", "tov"]) + """
FROM ranked_logs WHERE recency <= 51 GROUP BY player_id
"""

PLAYER_GAME_LOG_LISTS_SQL = "WITH " + CURRENT_GAME_LOGS_CTE + """
SELECT player_id,
       list({'game_date': game_date, 'opponent': opponent, 'min': "min", 'pts': pts,
             'reb': reb, 'ast': ast, 'stl': stl, 'blk': blk, 'tov': tov}
            ORDER BY game_date DESC, game_id DESC) AS games
FROM current_game_logs GROUP BY player_id
"""
