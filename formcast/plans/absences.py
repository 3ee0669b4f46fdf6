"""How a player's figures change in games that a teammate misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.plans.current import load_current
from formcast.session import source_key, table_path
from formcast.sources import io

COMPARED = ["pts", "reb", "ast"]


def teammate_absences(logs: DataFrame) -> DataFrame:
    """One row per player and teammate with games of both kinds: with the teammate
    and without. Only games in the teammate's time with the team are compared.

    A game is set beside as many teammates as the team had, so rows grow with the
    rosters and not with the square of the games.
    """
    played = logs.where(F.col("min") > 0)
    games = played.select("player_id", "team", "game_id", "game_date", *COMPARED)
    spells = played.groupBy(F.col("player_id").alias("teammate_id"), "team").agg(
        F.min("game_date").alias("first"), F.max("game_date").alias("last"))
    there = played.select(F.col("player_id").alias("teammate_id"), "team", "game_id").distinct() \
        .withColumn("there", F.lit(True))
    beside = games.join(spells, "team").where(
        (F.col("player_id") != F.col("teammate_id")) & F.col("game_date").between(F.col("first"), F.col("last")))
    both = beside.join(there, ["teammate_id", "team", "game_id"], "left") \
        .withColumn("there", F.coalesce("there", F.lit(False)))
    counts = [F.count_if("there").alias("games_with"), F.count_if(~F.col("there")).alias("games_without")]
    means = [F.avg(F.when(F.col("there") == with_, F.col(s))).alias(f"{s}_{name}")
             for s in COMPARED for with_, name in ((True, "with"), (False, "without"))]
    return both.groupBy("player_id", "teammate_id", "team").agg(*counts, *means) \
        .where("games_with > 0 and games_without > 0")


def run_teammate_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored comparison and return it."""
    return io.table_overwrite(teammate_absences(load_current(spark, source_dir)),
                              table_path(spark, "current", source_key(source_dir), "teammate_absences"))
