"""Player ids for historical games, which know players by name only.

The league's register says who belonged to which team and when. A name, a team and
a day mostly leave one player, so namesakes come apart, and a player who changes
teams stays one player.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.windows import played_day_before, prior_average_columns, series_window
from formcast.plans.history import load_games
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS, read_table

LOG = logging.getLogger(__name__)


def spells(rosters: DataFrame) -> DataFrame:
    """(player_name, team, spells): the distinct spells of all players of a name with
    a team. A list holds a few seasons of a few namesakes."""
    spell = F.struct("player_id", F.try_to_date("from_date", "yyyy-MM-dd").alias("first"),
                     F.try_to_date("to_date", "yyyy-MM-dd").alias("last"))
    return rosters.where(F.col("player_id").isNotNull()).groupBy("player_name", "team").agg(
        F.collect_set(spell).alias("spells"))


def identified_games(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """``games`` with ``n_candidates``, the players of that name whom the register
    has with that team on that day, and ``player_id`` where there is exactly one."""
    there = F.filter("spells", lambda s: F.col("game_date").between(s["first"], s["last"]))
    named = games.join(spells(rosters), ["player_name", "team"], "left").withColumn(
        "_ids", F.coalesce(F.array_distinct(there["player_id"]), F.array().cast("array<bigint>"))).drop("spells")
    return named.withColumn("n_candidates", F.size("_ids").cast("bigint")) \
        .withColumn("player_id", F.when(F.size("_ids") == 1, F.col("_ids")[0])).drop("_ids")


def history_by_player_id(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Every historical game with its player id, and the player's form before it:
    averages of the last five and of all earlier games of the season, whatever the
    team, and whether they played the day before. Without an id these are NULL."""
    known = identified_games(games, rosters).withColumn(
        # A group of its own for each game without a player, instead of one large one.
        "_alone", F.when(F.col("player_id").isNull(), F.col("line_id")))
    keys = ["player_id", "season_year", "_alone"]
    played = F.when(F.col("player_id").isNotNull(), played_day_before(keys, F.unix_date("game_date")))
    averages = {name: column for s in PROPS for name, column in zip(
        (f"{s}_5_game_avg", f"{s}_szn_avg"), prior_average_columns([s], series_window(keys, ["game_date", "line_id"])))}
    return known.select("line_id", "player_id", "n_candidates", "player_name", "season_year", "game_date", "team",
                        played.alias("b2b_flag"), *[c.alias(name) for name, c in averages.items()])


def two_team_days(identified: DataFrame) -> DataFrame:
    """Days on which one player appears for more than one team: the register or the
    box scores must be wrong there."""
    return identified.where(F.col("player_id").isNotNull()).groupBy("player_id", "game_date").agg(
        F.sort_array(F.collect_set("team")).alias("teams")).where(F.size("teams") > 1)


def run_history_by_player_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the games with their ids, and the days that contradict themselves."""
    folder = ("history", source_key(source_dir))
    stored = io.table_overwrite(
        history_by_player_id(load_games(spark, source_dir), read_table(spark, source_dir, "season_rosters")),
        table_path(spark, *folder, "games_by_player_id"))
    report = io.table_overwrite(two_team_days(stored), table_path(spark, *folder, "two_team_days"))
    LOG.info("days on which a player appears for two teams: %d", report.count())
    return stored
