"""Backtest with team figures as they stood before each game.

The plain backtest takes a team's figures of today, which hold games that were
still to come. Here they are running figures, and an as-of join gives each game the
last ones before it.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators.asof import as_of_join
from formcast.plans.accuracy import backtest_base, season_backtest
from formcast.plans.current import load_current
from formcast.plans.features import CURRENT_NAMES, SPECS, opponent_column
from formcast.plans.models import ensure_models, load_models, predict
from formcast.plans.teams import load_defense, load_offense
from formcast.session import cut_lineage, source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS

LOG = logging.getLogger(__name__)

_SUMMED = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pts"]
_RATIOS = {"fgp": ("fgm", "fga"), "fg3p": ("fg3m", "fg3a"), "fg2p": ("fg2m", "fg2a"), "ftp": ("ftm", "fta")}
BACKTEST_KEY = ["player_id", "game_id", "prop_type"]


def running_figures(logs: DataFrame, side: str) -> DataFrame:
    """(code, game_date, games, figures): a team's per-game figures over all its
    games up to each of its game days. ``side`` is ``team`` for its own figures and
    ``opponent`` for what it allowed.

    A figure is the mean of the games' sums, a percentage the ratio of the totals.
    """
    games = logs.groupBy(F.col(side).alias("code"), "game_id").agg(
        F.max("game_date").alias("game_date"), *[F.sum(s).alias(s) for s in _SUMMED])
    games = games.withColumns({"fg2m": F.col("fgm") - F.col("fg3m"), "fg2a": F.col("fga") - F.col("fg3a")})
    so_far = Window.partitionBy("code").orderBy("game_date").rangeBetween(Window.unboundedPreceding, 0)

    def ratio(made: str, tried: str) -> Column:
        total = F.sum(tried).over(so_far)
        return F.when(total != 0, F.sum(made).over(so_far) / total)

    return games.select(
        "code", "game_date", F.count(F.lit(1)).over(so_far).alias("games"),
        *[F.avg(s).over(so_far).alias(s) for s in [*_SUMMED, "fg2m", "fg2a"]],
        *[ratio(*parts).alias(name) for name, parts in _RATIOS.items()]).distinct()


def with_figures_before(base: DataFrame, logs: DataFrame) -> DataFrame:
    """``base`` (see ``backtest_base``) with every model's team and opponent
    features, taken from games on earlier days only."""
    opponent = sorted({s for spec in SPECS.values() for s in spec.opponent})
    own = sorted({s for spec in SPECS.values() for s in spec.team} | {"pts"})
    allowed = running_figures(logs, "opponent").select(
        "code", "game_date", F.col("games").alias("opp_games"),
        *[F.col(CURRENT_NAMES[s]).alias(opponent_column(s)) for s in opponent])
    scored = running_figures(logs, "team").select(
        "code", "game_date", F.col("games").alias("team_games"),
        *[F.col(CURRENT_NAMES[s]).alias(f"{s}_per_game") for s in own])
    joined = as_of_join(base, allowed, {"matchup": "code"}, "game_date", "game_date")
    return as_of_join(joined, scored, {"team": "code"}, "game_date", "game_date")


def pregame_team_backtest(logs: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Predictions of every played game from what was known the day before, one row
    per player, game and prop. Statistics of this game and of games on later days
    reach only ``actual`` and ``error``."""
    props = ", ".join(f"'{p}', {p}_prediction, {p}" for p in PROPS)
    games = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("team_games", "opp_games")]
    return predict(with_figures_before(backtest_base(logs), logs), models).select(
        "player_id", "game_id", "game_date", "team", "matchup", games[0], "pts_per_game", games[1],
        "opp_pts_per_game", F.expr(f"stack({len(PROPS)}, {props}) AS (prop_type, prediction, actual)")).select(
        "player_id", "game_id", "prop_type", "game_date", "team", "matchup", "team_games", "pts_per_game",
        "opp_games", "opp_pts_per_game", "prediction", "actual", (F.col("prediction") - F.col("actual")).alias("error"))


def compared_errors(pregame: DataFrame, today: DataFrame) -> DataFrame:
    """Mean absolute error per prop with figures of the day before and with those of
    today, over the rows that both backtests predict."""
    other = today.select(*BACKTEST_KEY, F.col("error").alias("error_today"))
    both = pregame.join(other, BACKTEST_KEY).where("error is not null and error_today is not null")
    return both.groupBy("prop_type").agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(F.abs("error")).alias("pregame_mae"),
        F.avg(F.abs("error_today")).alias("current_figures_mae"))


def run_pregame_team_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the backtest and how its errors compare with those of the plain one."""
    models = load_models(ensure_models(spark, source_dir))
    logs = cut_lineage(load_current(spark, source_dir), f"pregame_logs/{source_key(source_dir)}")
    stored = io.table_overwrite(pregame_team_backtest(logs, models),
                                table_path(spark, "accuracy", source_key(source_dir), "pregame_backtest"))
    today = season_backtest(logs, load_defense(spark, source_dir), load_offense(spark, source_dir), models)
    errors = io.table_overwrite(compared_errors(stored, today),
                                table_path(spark, "accuracy", source_key(source_dir), "pregame_errors"))
    for row in errors.orderBy("prop_type").collect():
        LOG.info("backtest with figures before each game: %s", row.asDict())
    return stored
