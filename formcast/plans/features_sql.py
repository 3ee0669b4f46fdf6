"""Reference SQL (DuckDB dialect) for the training and scoring features,
generated from the same ``FeatureSpec`` the jobs use."""

from formcast.plans.current_sql import CURRENT_GAME_LOGS_CTE, TEAM_DEFENSE_CTE, TEAM_OFFENSE_CTE
from formcast.plans.features import ALL_AVERAGED, CURRENT_NAMES, SPECS, opponent_column
from formcast.plans.history_sql import HISTORY_GAMES_CTE
from formcast.sources.tables import PROPS


def _q(name: str) -> str:
    return f'"{name}"'


def training_features_sql(target: str) -> str:
    spec = SPECS[target]
    window = ("PARTITION BY player_name, season_year, team ORDER BY game_date, line_id ROWS "
              "BETWEEN {} PRECEDING AND 1 PRECEDING")
    avgs = ",\n    ".join(
        f"avg({_q(s)}) OVER ({window.format(5)}) AS {s}_5_game_avg, "
        f"avg({_q(s)}) OVER ({window.format('UNBOUNDED')}) AS {s}_szn_avg"
        for s in spec.averaged)
    return ("WITH " + HISTORY_GAMES_CTE + f""",
base AS (
  SELECT line_id, player_name, game_id, game_date, season_year, team, opponent, away_flag,
    b2b_flag, {', '.join(_q(p) for p in PROPS)},
    {avgs}
  FROM history_games WHERE season_year > 2013
)
SELECT b.line_id, b.player_name, b.game_id, b.game_date, b.season_year, b.team, b.opponent,
  b.{target}, b.away_flag, b.b2b_flag, {', '.join('b.' + c for c in spec.average_columns)},
  {', '.join('d.' + c for c in spec.opponent_columns)},
  {', '.join('o.' + c for c in spec.team_columns)}
FROM base b
LEFT JOIN team_season_defense d ON d.abbreviation = b.opponent AND d.season = b.season_year
LEFT JOIN team_season_offense o ON o.abbreviation = b.team AND o.season = b.season_year
""")


SCORING_BASE_CTE = CURRENT_GAME_LOGS_CTE + "," + TEAM_DEFENSE_CTE + "," + TEAM_OFFENSE_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC)
            AS recency
  FROM current_game_logs
),
scoring_base AS (
  SELECT player_id,
    max(CASE WHEN recency = 1 THEN team END) AS team,
    max(CASE WHEN recency = 1 THEN next_opponent END) AS matchup,
    max(CASE WHEN recency = 1 THEN next_away_flag END) AS away_flag,
    max(CASE WHEN recency = 1 THEN next_b2b_flag END) AS b2b_flag,
    """ + ",\n    ".join(
    f'avg(CASE WHEN recency <= 5 THEN "{s}" END) AS {s}_5_game_avg, avg("{s}") AS {s}_szn_avg'
    for s in ALL_AVERAGED) + """
  FROM ranked GROUP BY player_id
)
"""


def scoring_features_sql(target: str) -> str:
    spec = SPECS[target]
    opp = ", ".join(f"d.{CURRENT_NAMES[s]} AS {opponent_column(s)}" for s in spec.opponent)
    own = ", ".join(f"o.{CURRENT_NAMES[s]} AS {s}_per_game" for s in spec.team)
    return ("WITH " + SCORING_BASE_CTE + f"""
SELECT b.player_id, b.team, b.matchup, b.away_flag, b.b2b_flag,
  {', '.join('b.' + c for c in spec.average_columns)}, {opp}, {own}
FROM scoring_base b
LEFT JOIN team_defense_current d ON d.abbreviation = b.matchup
LEFT JOIN team_offense_current o ON o.abbreviation = b.team
""")


TRAINING_FEATURES_PTS_SQL = training_features_sql("pts")
TRAINING_FEATURES_REB_SQL = training_features_sql("reb")
TRAINING_FEATURES_AST_SQL = training_features_sql("ast")
TRAINING_FEATURES_STL_SQL = training_features_sql("stl")
TRAINING_FEATURES_BLK_SQL = training_features_sql("blk")
TRAINING_FEATURES_TOV_SQL = training_features_sql("tov")
SCORING_FEATURES_PTS_SQL = scoring_features_sql("pts")
SCORING_FEATURES_REB_SQL = scoring_features_sql("reb")
SCORING_FEATURES_AST_SQL = scoring_features_sql("ast")
SCORING_FEATURES_STL_SQL = scoring_features_sql("stl")
SCORING_FEATURES_BLK_SQL = scoring_features_sql("blk")
SCORING_FEATURES_TOV_SQL = scoring_features_sql("tov")
