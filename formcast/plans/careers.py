"""Game logs of current players over all their seasons.

History knows players by name only. A name that only one current player has
ties a line to an id, in seasons after that player's career began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.plans.current import load_current
from formcast.plans.history import load_games
from formcast.plans.players import player_careers
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import BOX_COUNTS, BOX_PCTS, read_table

CAREER_COLUMNS = ["player_id", "game_id", "line_id", "player_name", "season_year", "game_date", "team",
                  "opponent", "away_flag", *BOX_COUNTS, *BOX_PCTS]


def career_game_logs(logs: DataFrame, games: DataFrame, careers: DataFrame) -> DataFrame:
    """Current logs and the history games that surely belong to their players.

    History lines of namesakes, of seasons before the player's first and of
    players without a known first year are left out.
    """
    owners = careers.where(F.col("player_name").isNotNull()).groupBy("player_name").agg(
        F.count(F.lit(1)).alias("n_players"), F.first("player_id").alias("player_id"),
        F.first("from_year").alias("from_year")).where("n_players = 1")
    history = games.join(owners, "player_name").where(F.col("season_year") > F.col("from_year"))
    current = logs.withColumns({"line_id": F.lit(None).cast("bigint"), "season_year": C.season_year("game_date")})
    return current.select(*CAREER_COLUMNS).unionByName(history.select(*CAREER_COLUMNS))


def run_career_game_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored career logs and return them."""
    careers = player_careers(read_table(spark, source_dir, "stats_responses"))
    logs = career_game_logs(load_current(spark, source_dir), load_games(spark, source_dir), careers)
    return io.table_overwrite(logs, table_path(spark, "history", source_key(source_dir), "career_game_logs"))
