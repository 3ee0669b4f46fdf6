"""Prediction board, verdicts and the four keyed serving tables.

The board joins per-(player, prop) predictions with the player dimension,
the team's next fixture and the high/low best line. Serving tables are
formatted for a key-value store (text keys, yyyyMMdd dates, exact decimals)
and published only after their key is checked unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import latest_by
from formcast.plans.current import AS_OF, load_current, next_fixtures
from formcast.plans.features import scoring_base
from formcast.plans.markets import MarketInputs, board_line_extremes
from formcast.plans.players import load_players
from formcast.plans.teams import load_defense
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS, read_table

BOARD_COLUMNS = ["player_id", "prop_type", "prediction", "matchup", "player_name", "team",
                 "date", "high_line", "high_sportsbook", "high_odds", "low_line",
                 "low_sportsbook", "low_odds"]
SERVE_KEYS = {
    "serve_lines": ["player_id", "prop_type"],
    "serve_game_logs": ["player_id", "date"],
    "serve_player_info": ["player_id", "player_name"],
    "serve_team_ranks": ["team"],
}


def stand_in_predictions(base: DataFrame) -> DataFrame:
    """Last-five averages as predictions, one row per (player, prop); NULL
    for a player whose team has no fixture. Used where a check needs
    predictions that SQL can state."""
    body = ", ".join(f"'{p}', {p}_5_game_avg" for p in PROPS)
    stacked = base.select("player_id", "matchup", "b2b_flag",
                          F.expr(f"stack({len(PROPS)}, {body}) AS (prop_type, _avg)"))
    return stacked.select("player_id", "prop_type",
                          F.when(F.col("b2b_flag").isNotNull(), F.col("_avg")).alias("prediction"),
                          "matchup")


def prediction_board(predictions: DataFrame, players: DataFrame, fixtures: DataFrame,
                     best: DataFrame) -> DataFrame:
    """Each prediction with name, roster team, the team's next game date and
    the high and low best line; rows without a roster team are dropped."""
    named = predictions.join(players.select("player_id", "player_name", "team"), "player_id",
                             "left")
    dates = fixtures.select(F.col("team").alias("_fx_team"), F.col("next_game").alias("date"))
    dated = named.join(dates, named["team"] == dates["_fx_team"], "left").where(
        C.nonblank("team"))
    extremes = board_line_extremes(best).withColumnRenamed("type", "prop_type")
    return dated.join(extremes, ["player_id", "prop_type"], "left").select(*BOARD_COLUMNS)


def prediction_verdicts(board: DataFrame) -> DataFrame:
    """Over, Under or Push of each prediction against the midpoint line."""
    avg = (F.col("high_line") + F.col("low_line")) / 2
    return board.select("player_id", "prop_type", "prediction", avg.alias("average_line"),
                        C.verdict("prediction", avg).alias("verdict"))


def _money(c: str):
    return F.col(c).cast("decimal(10,2)")


def serve_lines(board: DataFrame) -> DataFrame:
    """Served board: text id, yyyyMMdd date, prediction to one decimal and
    lines and odds as two-place decimals."""
    return board.select(
        F.col("player_id").cast("string").alias("player_id"), "player_name", "team",
        "prop_type", C.date_key("date").alias("date"), "matchup",
        F.round(F.col("prediction").cast("decimal(38,12)"), 1).cast("decimal(10,1)")
        .alias("prediction"),
        _money("high_line").alias("high_line"), _money("high_odds").alias("high_odds"),
        "high_sportsbook", _money("low_line").alias("low_line"),
        _money("low_odds").alias("low_odds"), "low_sportsbook")


def serve_game_logs(logs: DataFrame) -> DataFrame:
    """Served game logs: one item per player and game date with the six stats
    and the label of that game's own matchup. Of several games on one date the
    one with the greatest game id (as text) is served; undated rows are not."""
    one_a_day = latest_by(logs.where(F.col("game_date").isNotNull()), ["player_id", "game_date"], "game_id")
    return one_a_day.select(
        F.col("player_id").cast("string").alias("player_id"),
        C.date_key("game_date").alias("date"), "ast", "blk",
        C.matchup_label("away_flag", "opponent").alias("matchup"), "min", "player_name",
        "pts", "reb", "stl", "team", "tov")


def serve_player_info(players: DataFrame) -> DataFrame:
    """Served player info keyed by text id and name."""
    return players.select(F.col("player_id").cast("string").alias("player_id"),
                          "player_name", "position", "team")


def serve_team_ranks(defense: DataFrame) -> DataFrame:
    """Served matchup difficulty: each team's six ranks as ordinal labels."""
    return defense.where(F.col("abbreviation").isNotNull()).select(
        F.col("abbreviation").alias("team"),
        *[C.ordinal(f"{p}_rank").alias(f"{p}_rank")
          for p in ["pts", "reb", "ast", "blk", "stl", "tov"]])


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish a serving table (key checked, replaced whole); return it."""
    return publish_together(spark, {name: df})[name]


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], writer=None) -> dict[str, DataFrame]:
    """Publish serving tables as one set: all are written and their keys checked
    before the first becomes current. ``writer`` receives each partition's rows
    of every table, e.g. a client of a key-value store."""
    targets = {name: table_path(spark, "serving", name) for name in tables}
    versions = {name: io.keyed_version(df, SERVE_KEYS[name], targets[name]) for name, df in tables.items()}
    for name, version in versions.items():
        io.make_current(spark, targets[name], version, writer)
    return {name: spark.read.parquet(version) for name, version in versions.items()}


# ---------------------------------------------------------------- jobs

def stand_in_board(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    m = MarketInputs(spark, source_dir)
    predictions = stand_in_predictions(scoring_base(load_current(spark, source_dir, as_of)))
    fixtures = next_fixtures(read_table(spark, source_dir, "stats_responses"), as_of)
    return prediction_board(predictions, m.players, fixtures, m.best())


def run_prediction_board(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace the stored board and return it."""
    target = table_path(spark, "predicting", source_key(source_dir), "predictions_raw")
    return io.table_overwrite(stand_in_board(spark, source_dir, as_of), target)


def run_prediction_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return prediction_verdicts(stand_in_board(spark, source_dir))


def run_serve_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, "serve_lines", serve_lines(stand_in_board(spark, source_dir)))


def run_serve_game_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, "serve_game_logs", serve_game_logs(load_current(spark, source_dir)))


def run_serve_player_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, "serve_player_info", serve_player_info(load_players(spark, source_dir)))


def run_serve_team_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, "serve_team_ranks", serve_team_ranks(load_defense(spark, source_dir)))
