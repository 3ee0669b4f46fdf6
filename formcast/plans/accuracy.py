"""How good the predictions are: a backtest over the current season, and the
board against the results once its games are played."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.windows import prior_average_columns, series_window
from formcast.plans.board import prediction_board
from formcast.plans.current import AS_OF, game_log_merge, load_current, next_fixtures
from formcast.plans.features import ALL_AVERAGED
from formcast.plans.markets import MarketInputs
from formcast.plans.models import ensure_models, load_models, predict, run_daily_predictions, \
    wide_scoring_features
from formcast.plans.teams import load_defense, load_offense
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS, read_table

LOG = logging.getLogger(__name__)


def backtest_base(logs: DataFrame) -> DataFrame:
    """One row per current-season game with what was known before it: the means
    of the player's earlier games, and this game's own opponent and place."""
    earlier = series_window(["player_id"], ["game_date", "game_id"])
    day_before = F.lag("game_date").over(earlier) == F.date_sub("game_date", 1)
    return logs.select(
        "player_id", "game_id", "game_date", "team", F.col("opponent").alias("matchup"), "away_flag",
        F.when(day_before, 1).otherwise(0).alias("b2b_flag"), *PROPS,
        *prior_average_columns(ALL_AVERAGED, earlier))


def season_backtest(logs: DataFrame, defense: DataFrame, offense: DataFrame,
                    models: dict[str, PipelineModel]) -> DataFrame:
    """Predictions of every played game from the games before it, one row per
    player, game and prop, beside the actual statistic.

    A player's first game has no averages, so it has no prediction. Statistics
    of a game or of later ones never reach its prediction.
    """
    wide = wide_scoring_features(backtest_base(logs), defense, offense, ["game_id", "game_date", *PROPS])
    props = ", ".join(f"'{p}', {p}_5_game_avg, {p}_prediction, {p}" for p in PROPS)
    return predict(wide, models).select(
        "player_id", "game_id", "game_date", "team", "matchup", "away_flag", "b2b_flag",
        F.expr(f"stack({len(PROPS)}, {props}) AS (prop_type, last_5_avg, prediction, actual)")).select(
        "player_id", "game_id", "prop_type", "game_date", "team", "matchup", "away_flag", "b2b_flag",
        "last_5_avg", "prediction", "actual", (F.col("prediction") - F.col("actual")).alias("error"))


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Mean absolute error per prop of the models and of the last-five average."""
    return backtest.groupBy("prop_type").agg(
        F.count("error").alias("n_games"), F.avg(F.abs("error")).alias("prediction_mae"),
        F.avg(F.abs(F.col("last_5_avg") - F.col("actual"))).alias("last_5_avg_mae"))


def prediction_accuracy(board: DataFrame, fixtures: DataFrame, results: DataFrame) -> DataFrame:
    """Each board prediction against the played game's statistic, once for the
    high and once for the low line.

    ``results`` are merged game logs. ``verdict`` says on which side of the line
    the prediction was and ``outcome`` on which side the statistic fell; ``hit``
    compares them and is NULL for a push or where either is missing.
    """
    games = fixtures.select("team", "game_id")
    stats = ", ".join(f"'{p}', {p}" for p in PROPS)
    actual = results.select("player_id", "game_id", F.expr(f"stack({len(PROPS)}, {stats}) AS (prop_type, actual)"))
    sides = board.join(games, "team", "left").select(
        "player_id", "prop_type", "team", "date", "game_id", "prediction",
        F.expr("stack(2, 'high', high_sportsbook, high_line, 'low', low_sportsbook, low_line)"
               " AS (bound, sportsbook, line)"))
    judged = sides.join(actual, ["player_id", "game_id", "prop_type"], "left").select(
        "player_id", "prop_type", "bound", "team", "date", "game_id", "sportsbook", "line", "prediction",
        "actual", (F.col("prediction") - F.col("actual")).alias("error"),
        C.verdict("prediction", "line").alias("verdict"), C.verdict("actual", "line").alias("outcome"))
    decided = (F.col("verdict") != "Push") & (F.col("outcome") != "Push")
    return judged.withColumn("hit", F.when(decided, F.col("verdict") == F.col("outcome")))


def book_accuracy(accuracy: DataFrame) -> DataFrame:
    """Mean absolute error and share of hits per prop and book."""
    return accuracy.groupBy("prop_type", "sportsbook").agg(
        F.count("error").alias("n_played"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.avg(F.col("hit").cast("int")).alias("hit_share"))


# ---------------------------------------------------------------- jobs

def run_current_season_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the backtest and its errors per prop; return the backtest."""
    models = load_models(ensure_models(spark, source_dir))
    backtest = season_backtest(load_current(spark, source_dir), load_defense(spark, source_dir),
                               load_offense(spark, source_dir), models)
    stored = io.table_overwrite(backtest, table_path(spark, "accuracy", source_key(source_dir), "season_backtest"))
    errors = io.table_overwrite(backtest_errors(stored),
                                table_path(spark, "accuracy", source_key(source_dir), "backtest_errors"))
    for row in errors.orderBy("prop_type").collect():
        LOG.info("backtest of %s", row.asDict())
    return stored


def run_prediction_accuracy(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Compare the board of ``as_of`` with the results landed since. Stores the
    comparison and the figures per prop and book, replacing the previous ones."""
    market = MarketInputs(spark, source_dir)
    fixtures = next_fixtures(read_table(spark, source_dir, "stats_responses"), as_of)
    board = prediction_board(run_daily_predictions(spark, source_dir, as_of), market.players, fixtures,
                             market.best())
    results = game_log_merge(read_table(spark, source_dir, "slate_game_logs"))
    stored = io.table_overwrite(prediction_accuracy(board, fixtures, results),
                                table_path(spark, "accuracy", source_key(source_dir), "predictions"))
    io.table_overwrite(book_accuracy(stored), table_path(spark, "accuracy", source_key(source_dir), "books"))
    return stored
