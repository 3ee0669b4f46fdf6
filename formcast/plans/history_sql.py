"""Reference SQL (DuckDB dialect) for the history jobs.

Each constant states, over the landed tables registered as views under their
own names, what the matching job in ``formcast.plans.history`` returns. The
tests run both and compare; the SQL is a specification, not an execution path.
"""

# Distinct lines, parsed dates and flags: the base of every history query.
HISTORY_GAMES_CTE = """
lines AS (
  SELECT min(_c0) AS line_id, season, player_name, team, game_id, game_date, matchup, wl,
         "min", fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb,
         ast, stl, blk, tov, pf, pts, video_available
  FROM box_score_history
  GROUP BY ALL
),
parsed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN try_strptime(game_date, '%b %d, %Y')::DATE END AS game_date)
  FROM lines
),
dated AS (
  SELECT *, CAST(CASE WHEN month(game_date) >= 10 THEN year(game_date) + 1
                      ELSE year(game_date) END AS INTEGER) AS season_year
  FROM parsed WHERE game_date IS NOT NULL
),
played_days AS (
  SELECT DISTINCT player_name, season_year, game_date FROM dated
),
history_games AS (
  SELECT d.line_id, d.player_name, d.team, right(d.matchup, 3) AS opponent, d.game_id,
         d.game_date, d.season_year,
         CAST(CASE WHEN d.matchup LIKE '%@%' THEN 1 ELSE 0 END AS INTEGER) AS away_flag,
         CAST(CASE WHEN p.player_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS b2b_flag,
         d."min", d.fgm, d.fga, d.fg3m, d.fg3a, d.ftm, d.fta, d.oreb, d.dreb, d.reb, d.ast,
         d.stl, d.blk, d.tov, d.pf, d.pts, d.fg_pct, d.fg3_pct, d.ft_pct
  FROM dated d
  LEFT JOIN played_days p
    ON p.player_name = d.player_name AND p.season_year = d.season_year
   AND p.game_date = d.game_date - INTERVAL 1 DAY
)
"""

HISTORY_GAMES_SQL = "WITH " + HISTORY_GAMES_CTE + "SELECT * FROM history_games"

PREGAME_FORM_SQL = "WITH " + HISTORY_GAMES_CTE + """
SELECT line_id, player_name, season_year, team, game_date, pts, b2b_flag,
       avg(pts) OVER (PARTITION BY player_name, season_year, team ORDER BY game_date, line_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS pts_prior_5_avg,
       avg(pts) OVER (PARTITION BY player_name, season_year, team ORDER BY game_date, line_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pts_prior_szn_avg
FROM history_games
"""

BOX_SCORE_QUALITY_SQL = """
WITH kept AS (
  SELECT min(_c0) AS line_id FROM box_score_history
  GROUP BY season, player_name, team, game_id, game_date, matchup, wl, "min", fgm, fga,
           fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, blk,
           tov, pf, pts, video_available
),
flags AS (
  SELECT _c0 AS line_id,
    NOT coalesce(regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                 AND try_strptime(game_date, '%b %d, %Y') IS NOT NULL, false) AS bad_date,
    _c0 NOT IN (SELECT line_id FROM kept) AS "repeat",
    coalesce(fgm > fga, false) OR coalesce(fg3m > fg3a, false)
      OR coalesce(ftm > fta, false) OR coalesce(fg3m > fgm, false) AS made_gt_attempted,
    oreb IS NOT NULL AND dreb IS NOT NULL AND coalesce(reb <> oreb + dreb, false) AS rebound_sum,
    coalesce(pts <> 2 * fgm + ftm + coalesce(fg3m, 0), false) AS points_sum,
    NOT coalesce(regexp_full_match(matchup, '[A-Za-z]{3}( vs\\. | @ )[A-Za-z]{3}'), false)
      OR coalesce(left(matchup, 3) <> team, false) AS matchup_form
  FROM box_score_history
)
SELECT line_id, rule FROM (
  SELECT line_id, 'bad_date' AS rule, bad_date AS f FROM flags
  UNION ALL SELECT line_id, 'repeat', "repeat" FROM flags
  UNION ALL SELECT line_id, 'made_gt_attempted', made_gt_attempted FROM flags
  UNION ALL SELECT line_id, 'rebound_sum', rebound_sum FROM flags
  UNION ALL SELECT line_id, 'points_sum', points_sum FROM flags
  UNION ALL SELECT line_id, 'matchup_form', matchup_form FROM flags
) WHERE f
"""

PLAYER_SEASON_AVERAGES_SQL = "WITH " + HISTORY_GAMES_CTE + """
SELECT player_name, season_year, count(*) AS games, count(DISTINCT team) AS teams,
       avg("min") AS min_per_game, avg(pts) AS pts_per_game, avg(reb) AS reb_per_game,
       avg(ast) AS ast_per_game
FROM history_games GROUP BY player_name, season_year
"""

HEAD_TO_HEAD_AVERAGES_SQL = "WITH " + HISTORY_GAMES_CTE + """
SELECT player_name, opponent, count(*) AS games, avg(pts) AS pts_avg, avg(reb) AS reb_avg,
       avg(ast) AS ast_avg
FROM history_games GROUP BY player_name, opponent
"""

BACK_TO_BACK_SPLITS_SQL = "WITH " + HISTORY_GAMES_CTE + """
SELECT season_year, b2b_flag, count(*) AS games, avg(pts) AS pts_avg, avg("min") AS min_avg
FROM history_games GROUP BY season_year, b2b_flag
"""

MID_SEASON_TRADES_SQL = "WITH " + HISTORY_GAMES_CTE + """
SELECT player_name, season_year, count(DISTINCT team) AS n_teams,
       arg_min(team, (game_date, line_id)) AS first_team,
       arg_max(team, (game_date, line_id)) AS last_team
FROM history_games GROUP BY player_name, season_year
HAVING count(DISTINCT team) >= 2
"""

SEASON_SCORING_LEADERS_SQL = "WITH " + HISTORY_GAMES_CTE + """,
totals AS (
  SELECT season_year, player_name, coalesce(sum(pts), 0)::BIGINT AS total_pts,
         count(*) AS games
  FROM history_games GROUP BY season_year, player_name
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY season_year ORDER BY total_pts DESC) AS INTEGER)
            AS rank
  FROM totals) WHERE rank <= 10
"""

HISTORY_TEAM_SEASON_RATES_SQL = "WITH " + HISTORY_GAMES_CTE + """,
per_game AS (
  SELECT team, season_year, game_id, sum(fgm) AS fgm, sum(fga) AS fga, sum(fg3m) AS fg3m,
         sum(fg3a) AS fg3a, sum(ftm) AS ftm, sum(fta) AS fta, sum(reb) AS reb,
         sum(ast) AS ast, sum(pts) AS pts
  FROM history_games GROUP BY team, season_year, game_id
)
SELECT team, season_year, count(*) AS games,
       avg(fgm) AS fgm_per_game, avg(fga) AS fga_per_game, avg(fg3m) AS fg3m_per_game,
       avg(fg3a) AS fg3a_per_game, avg(ftm) AS ftm_per_game, avg(fta) AS fta_per_game,
       avg(reb) AS reb_per_game, avg(ast) AS ast_per_game, avg(pts) AS pts_per_game,
       CASE WHEN sum(fga) <> 0 THEN sum(fgm) / sum(fga) END AS fg_pct
FROM per_game GROUP BY team, season_year
"""

TEAM_SEASON_OFFENSE_CLEAN_SQL = """
SELECT * EXCLUDE (lg, playoffs) FROM team_season_offense
"""

TEAM_SEASON_DEFENSE_CLEAN_SQL = """
SELECT * EXCLUDE (lg, playoffs, g) FROM team_season_defense
"""
