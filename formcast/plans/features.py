"""Model features for the six prop targets.

One ``FeatureSpec`` per target names the averaged statistics, the opponent
defence columns and the team offence columns, in model order. The same spec
drives training rows (history) and scoring rows (current season), so the two
cannot drift apart.

Training: one window over (player_name, season_year, team) computes the
prior five-game and season-to-date means of every statistic any target uses;
season team context joins by (code, season). Catalyst prunes the means a
target does not select, so each target's job computes only its own.

Scoring: one window numbers each player's games newest first and one
aggregate on the same partitioning takes the five-game and season means and
the newest game's next-fixture context; current team figures join by code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.windows import prior_average_columns, recency_rank, series_window
from formcast.plans.current import load_current
from formcast.plans.history import load_games
from formcast.plans.teams import load_defense, load_offense, team_season_defense_clean, \
    team_season_offense_clean
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS, read_table


@dataclass(frozen=True)
class FeatureSpec:
    """Inputs of one target's model, in model order."""

    target: str
    averaged: tuple[str, ...]
    opponent: tuple[str, ...]   # defence stems; ``x%`` marks a percentage
    team: tuple[str, ...]       # offence stems

    @property
    def average_columns(self) -> list[str]:
        return [f"{s}{suffix}" for s in self.averaged for suffix in ("_5_game_avg", "_szn_avg")]

    @property
    def opponent_columns(self) -> list[str]:
        return [opponent_column(s) for s in self.opponent]

    @property
    def team_columns(self) -> list[str]:
        return [f"{s}_per_game" for s in self.team]

    @property
    def features(self) -> list[str]:
        return (["away_flag", "b2b_flag"] + self.average_columns + self.opponent_columns
                + self.team_columns)

    @property
    def width(self) -> int:
        return len(self.features)


def opponent_column(stem: str) -> str:
    return f"opp_{stem[:-1]}_percent" if stem.endswith("%") else f"opp_{stem}_per_game"


def _spec(target: str, averaged: str, opponent: str, team: str) -> FeatureSpec:
    return FeatureSpec(target, tuple(averaged.split()), tuple(opponent.split()),
                       tuple(team.split()))


# Model inputs per target: averaged statistics, opponent defence stems, team
# offence stems (widths 46, 36, 35, 20, 29, 37).
SPECS: dict[str, FeatureSpec] = {s.target: s for s in [
    _spec("pts", "pts min fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb",
          "fga fg% x3pa x3p% x2p x2pa x2p% fta ft% orb ast stl blk tov pts",
          "fga x3pa x2pa fta pts"),
    _spec("reb", "reb oreb min dreb blk",
          "fg fga x3p x3pa x2p x2pa fta orb drb trb blk pts",
          "fg fga x3p x3pa x2p x2pa fta pts orb drb trb blk"),
    _spec("ast", "pts ast min fga fta",
          "fg fga x3p x3pa x2p x2pa fta orb ast stl blk tov pts",
          "fg fga x3p x3pa x2p x2pa ft pts ast orb"),
    _spec("stl", "min stl blk",
          "fg fga fta trb tov pts",
          "fg fga pts trb blk stl"),
    _spec("blk", "min stl reb blk pf",
          "fg fga x3p x3pa x2p x2pa fta orb trb tov pts",
          "fg fga pts trb blk stl"),
    _spec("tov", "min fgm fga fg3a pf tov ast reb",
          "fg fga x3p x3pa x2p x2pa fta trb stl blk",
          "fg fga x3p x3pa x2p x2pa pts trb tov"),
]}

ALL_AVERAGED = sorted({s for spec in SPECS.values() for s in spec.averaged})

# Current-season team columns under their training names.
CURRENT_NAMES = {
    "fg": "fgm", "fg%": "fgp", "x3p": "fg3m", "x3pa": "fg3a", "x3p%": "fg3p", "x2p": "fg2m",
    "x2pa": "fg2a", "x2p%": "fg2p", "ft": "ftm", "ft%": "ftp", "orb": "oreb", "drb": "dreb",
    "trb": "reb", "fga": "fga", "fta": "fta", "ast": "ast", "stl": "stl", "blk": "blk",
    "tov": "tov", "pts": "pts",
}


# ---------------------------------------------------------------- training

def training_base(games: DataFrame, after_season: int = 2013) -> DataFrame:
    """History games after ``after_season`` with prior means of every
    statistic any target uses (one window, one exchange)."""
    recent = games.where(F.col("season_year") > after_season)
    keys, order = ["player_name", "season_year", "team"], ["game_date", "line_id"]
    w = series_window(keys, order)
    return recent.select(
        "line_id", "player_name", "game_id", "game_date", "season_year", "team", "opponent",
        "away_flag", "b2b_flag", *PROPS, *prior_average_columns(ALL_AVERAGED, w))


def training_features(base: DataFrame, defense: DataFrame, offense: DataFrame,
                      spec: FeatureSpec) -> DataFrame:
    """Training rows of one target: keys, label and features in spec order.

    Opponent defence joins on (opponent code, season), own offence on (team
    code, season); a repeated team-season line repeats the row, a missing one
    leaves NULLs. Team-season tables are one row per team and season, so they
    are broadcast.
    """
    opp = defense.select(
        F.col("abbreviation").alias("_opp"), F.col("season").alias("_opp_season"),
        *spec.opponent_columns)
    own = offense.select(
        F.col("abbreviation").alias("_own"), F.col("season").alias("_own_season"),
        *spec.team_columns)
    joined = (base.join(opp, (base["opponent"] == opp["_opp"])
                        & (base["season_year"] == opp["_opp_season"]), "left")
                  .join(own, (base["team"] == own["_own"])
                        & (base["season_year"] == own["_own_season"]), "left"))
    return joined.select("line_id", "player_name", "game_id", "game_date", "season_year",
                         "team", "opponent", spec.target, *spec.features)


def training_inputs(spark: SparkSession, source_dir: str, stored_games: str | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training base and season team tables.

    ``stored_games`` names a stored history-games table (partitioned by
    season_year, see ``history.store_history_games``); reading it lets the
    season filter prune partitions at the scan instead of parsing every raw
    line. Without it the raw lines are read, and the season filter still
    runs before the first shuffle.
    """
    games = io.stored_table(spark, stored_games) if stored_games else load_games(spark, source_dir)
    base = training_base(games)
    defense = team_season_defense_clean(read_table(spark, source_dir, "team_season_defense"))
    offense = team_season_offense_clean(read_table(spark, source_dir, "team_season_offense"))
    return base, defense, offense


# ---------------------------------------------------------------- scoring

def scoring_base(logs: DataFrame, n: int = 5) -> DataFrame:
    """One row per player: newest-``n`` and season means of every statistic,
    and the newest game's team and next-fixture context.

    A trade does not restart anything here: the player id is the partition.
    """
    ranked = logs.withColumn("_recency", recency_rank(["player_id"], ["game_date", "game_id"]))
    newest = F.max_by(F.struct("team", "game_date", "next_opponent", "next_away_flag", "next_b2b_flag"),
                      F.struct("game_date", "game_id"))
    aggs = []
    for s in ALL_AVERAGED:
        aggs.append(F.avg(F.when(F.col("_recency") <= n, F.col(s))).alias(f"{s}_5_game_avg"))
        aggs.append(F.avg(s).alias(f"{s}_szn_avg"))
    agg = ranked.groupBy("player_id").agg(newest.alias("_ctx"), *aggs)
    return agg.select(
        "player_id", F.col("_ctx.team").alias("team"), F.col("_ctx.game_date").alias("last_game"),
        F.col("_ctx.next_opponent").alias("matchup"),
        F.col("_ctx.next_away_flag").alias("away_flag"),
        F.col("_ctx.next_b2b_flag").alias("b2b_flag"),
        *[c for s in ALL_AVERAGED for c in (f"{s}_5_game_avg", f"{s}_szn_avg")])


def scoring_features(base: DataFrame, defense: DataFrame, offense: DataFrame,
                     spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Scoring rows of one target: player id, team, matchup, the columns in
    ``keep`` and the same features, in the same order, as training."""
    opp = defense.select(
        F.col("abbreviation").alias("_opp"),
        *[F.col(CURRENT_NAMES[s]).alias(opponent_column(s)) for s in spec.opponent])
    own = offense.select(
        F.col("abbreviation").alias("_own"),
        *[F.col(CURRENT_NAMES[s]).alias(f"{s}_per_game") for s in spec.team])
    joined = (base.join(opp, base["matchup"] == opp["_opp"], "left")
                  .join(own, base["team"] == own["_own"], "left"))
    return joined.select("player_id", "team", "matchup", *keep, *spec.features)


def scoring_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (scoring_base(load_current(spark, source_dir)), load_defense(spark, source_dir),
            load_offense(spark, source_dir))


# ---------------------------------------------------------------- jobs

def run_training_features(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Replace the stored training table of ``target`` and return it."""
    rows = training_features(*training_inputs(spark, source_dir), SPECS[target])
    path = table_path(spark, "training", source_key(source_dir), f"training_{target}")
    return io.table_overwrite(rows, path)


def run_scoring_features(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Replace the stored scoring features of ``target`` and return them."""
    rows = scoring_features(*scoring_inputs(spark, source_dir), SPECS[target])
    path = table_path(spark, "predicting", source_key(source_dir), f"player_{target}")
    return io.table_overwrite(rows, path)


def run_training_features_pts(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "pts")


def run_training_features_reb(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "reb")


def run_training_features_ast(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "ast")


def run_training_features_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "stl")


def run_training_features_blk(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "blk")


def run_training_features_tov(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_training_features(spark, source_dir, "tov")


def run_scoring_features_pts(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "pts")


def run_scoring_features_reb(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "reb")


def run_scoring_features_ast(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "ast")


def run_scoring_features_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "stl")


def run_scoring_features_blk(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "blk")


def run_scoring_features_tov(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_scoring_features(spark, source_dir, "tov")
