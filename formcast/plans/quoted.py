"""Predictions for quoted players only, with the next game as the odds feed
gives it: they need no schedule."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.plans.current import load_current
from formcast.plans.features import scoring_base
from formcast.plans.markets import fixtures_from_quotes, quoted_players, run_best_lines
from formcast.plans.models import ensure_models, load_models, score, wide_scoring_features
from formcast.plans.teams import load_defense, load_offense
from formcast.session import source_key, table_path
from formcast.sources import io


def quoted_base(base: DataFrame, best: DataFrame) -> DataFrame:
    """Scoring base of the quoted players, one row per quoted fixture, with
    opponent, place and rest days taken from that fixture.

    A player whose team is not the fixture's home team counts as away, also
    where the home team's name did not resolve.
    """
    quoted = fixtures_from_quotes(best).withColumnRenamed("date", "next_game")
    home = F.col("team") == F.col("home_team_abbr")
    return base.drop("matchup", "away_flag", "b2b_flag").join(quoted, "player_id").withColumns({
        "matchup": F.when(home, F.col("away_team_abbr")).otherwise(F.col("home_team_abbr")),
        "away_flag": F.when(home, 0).otherwise(1),
        "b2b_flag": F.when(F.datediff("next_game", "last_game") == 1, 1).otherwise(0)})


def quoted_predictions(base: DataFrame, best: DataFrame, defense: DataFrame, offense: DataFrame,
                       models: dict[str, PipelineModel]) -> DataFrame:
    """Predictions of the props that some book quotes for a player."""
    fixture = ["next_game", "home_team_abbr", "away_team_abbr"]
    wide = wide_scoring_features(quoted_base(base, best), defense, offense, fixture)
    scored = score(wide, models, [*fixture, "team", "matchup", "away_flag", "b2b_flag"])
    props = quoted_players(best).withColumnRenamed("type", "prop_type")
    return scored.join(props, ["player_id", "prop_type"], "left_semi").select(
        "player_id", "prop_type", *fixture, "team", "matchup", "away_flag", "b2b_flag", "prediction")


def run_quoted_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored predictions of quoted players and return them."""
    models = load_models(ensure_models(spark, source_dir))
    predictions = quoted_predictions(
        scoring_base(load_current(spark, source_dir)), run_best_lines(spark, source_dir),
        load_defense(spark, source_dir), load_offense(spark, source_dir), models)
    return io.table_overwrite(
        predictions, table_path(spark, "predicting", source_key(source_dir), "quoted_predictions"))
