"""Declared schemas of the landed inputs and a reader that applies them.

Every input is read with its schema spelled out, never inferred: a changed
upstream type fails the read instead of silently changing results, and the
Parquet reader can prune columns and push filters from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Box-score counting statistics (whole numbers) and shooting percentages.
BOX_COUNTS = ["min", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
              "reb", "ast", "stl", "blk", "tov", "pf", "pts"]
BOX_PCTS = ["fg_pct", "fg3_pct", "ft_pct"]
# The six statistics that carry a market line ("props").
PROPS = ["pts", "reb", "ast", "stl", "blk", "tov"]
# Team-season rate stems of the statistics-site export.
TEAM_RATE_STEMS = ["fg", "fga", "x3p", "x3pa", "x2p", "x2pa", "ft", "fta", "orb",
                   "drb", "trb", "ast", "stl", "blk", "tov", "pts"]
DEFENSE_PCT_STEMS = ["fg", "x3p", "x2p", "ft"]


def _fields(spec):
    return [T.StructField(name, dtype, True) for name, dtype in spec]


_L, _S, _D, _B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampType()

TEAMS = T.StructType(_fields([
    ("team_id", _L), ("full_name", _S), ("abbreviation", _S), ("nickname", _S),
    ("city", _S), ("year_founded", _L), ("year_active_till", _L)]))

TEAM_SEASON_OFFENSE = T.StructType(_fields(
    [("season", _L), ("lg", _S), ("team", _S), ("abbreviation", _S), ("playoffs", _B)]
    + [(f"{x}_per_game", _D) for x in TEAM_RATE_STEMS]))

TEAM_SEASON_DEFENSE = T.StructType(_fields(
    [("season", _L), ("lg", _S), ("team", _S), ("abbreviation", _S), ("playoffs", _B),
     ("g", _L)]
    + [(f"opp_{x}_per_game", _D) for x in TEAM_RATE_STEMS if x != "ft"]
    + [(f"opp_{x}_percent", _D) for x in DEFENSE_PCT_STEMS]))

_BOX_LAYOUT = [("min", _L), ("fgm", _L), ("fga", _L), ("fg_pct", _D), ("fg3m", _L),
               ("fg3a", _L), ("fg3_pct", _D), ("ftm", _L), ("fta", _L), ("ft_pct", _D),
               ("oreb", _L), ("dreb", _L), ("reb", _L), ("ast", _L), ("stl", _L),
               ("blk", _L), ("tov", _L), ("pf", _L), ("pts", _L)]

BOX_SCORE_HISTORY = T.StructType(_fields(
    [("_c0", _L), ("season", _S), ("player_name", _S), ("team", _S), ("game_id", _S),
     ("game_date", _S), ("matchup", _S), ("wl", _S)]
    + _BOX_LAYOUT + [("video_available", _L)]))

GAME_LOGS = T.StructType(_fields(
    [("Player_ID", _L), ("Game_ID", _S), ("GAME_DATE", _S), ("MATCHUP", _S), ("WL", _S)]
    + [(name.upper(), dtype) for name, dtype in _BOX_LAYOUT]
    + [("PLUS_MINUS", _L), ("fetched_at", _TS)]))

SEASON_ROSTERS = T.StructType(_fields([
    ("player_id", _L), ("player_name", _S), ("season", _L), ("team", _S), ("from_date", _S), ("to_date", _S)]))

RESULT_SET = T.StructType(_fields([
    ("name", _S), ("headers", T.ArrayType(_S)), ("rowSet", T.ArrayType(T.ArrayType(_S)))]))

STATS_RESPONSES = T.StructType(_fields([
    ("endpoint", _S), ("request_key", _S), ("fetched_at", _TS), ("status", _L),
    ("payload", T.StructType(_fields([
        ("resource", _S), ("resultSets", T.ArrayType(RESULT_SET))])))]))

ODDS_EVENT = T.StructType(_fields([
    ("id", _S), ("sport_key", _S), ("commence_time", _S), ("home_team", _S),
    ("away_team", _S)]))

ODDS_EVENTS = T.StructType(_fields([
    ("fetched_at", _TS), ("sport_key", _S), ("events", T.ArrayType(ODDS_EVENT))]))

OUTCOME = T.StructType(_fields([
    ("description", _S), ("name", _S), ("price", _D), ("point", _D)]))
MARKET = T.StructType(_fields([
    ("key", _S), ("last_update", _S), ("outcomes", T.ArrayType(OUTCOME))]))
BOOKMAKER = T.StructType(_fields([
    ("key", _S), ("title", _S), ("last_update", _S), ("markets", T.ArrayType(MARKET))]))

ODDS_PAYLOADS = T.StructType(_fields([
    ("event_id", _S), ("fetched_at", _TS),
    ("payload", T.StructType(_fields([
        ("id", _S), ("commence_time", _S), ("home_team", _S), ("away_team", _S),
        ("bookmakers", T.ArrayType(BOOKMAKER))])))]))

SCHEMAS: dict[str, T.StructType] = {
    "teams": TEAMS,
    "team_season_offense": TEAM_SEASON_OFFENSE,
    "team_season_defense": TEAM_SEASON_DEFENSE,
    "box_score_history": BOX_SCORE_HISTORY,
    "game_logs": GAME_LOGS,
    "slate_game_logs": GAME_LOGS,
    "season_rosters": SEASON_ROSTERS,
    "stats_responses": STATS_RESPONSES,
    "odds_events": ODDS_EVENTS,
    "odds_payloads": ODDS_PAYLOADS,
}


def table_location(source_dir: str, name: str) -> str:
    """Location of a landed table below a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(source_dir, name))
