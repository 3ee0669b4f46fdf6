"""Player and team dimensions and the small reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import latest_by
from formcast.session import source_key, table_path
from formcast.sources import feeds, io
from formcast.sources.tables import read_table

# Positions in the player-info row: id, display name, position, team code.
PLAYER_ID_POS, PLAYER_NAME_POS, POSITION_POS, TEAM_CODE_POS = 0, 3, 15, 20
# Position of the year in which the player's first season starts.
FROM_YEAR_POS = 23


def player_lookup(responses: DataFrame) -> DataFrame:
    """Player dimension from player-info responses: one row per player id.

    Per request the latest successful answer with at least one row wins; the
    fields are taken by position from its first row, unchanged.
    """
    return player_careers(responses).drop("from_year")


def player_careers(responses: DataFrame) -> DataFrame:
    """The player dimension with ``from_year``, where a player's career starts;
    NULL when the feed gives no whole number."""
    answers = feeds.latest_answers(responses, "player_info", require_rows=True)
    first = answers.select(
        "fetched_at", F.col("first_set.rowSet")[0].alias("row"))
    players = first.select(
        "fetched_at",
        C.to_whole(feeds.at(PLAYER_ID_POS)).alias("player_id"),
        feeds.at(PLAYER_NAME_POS).alias("player_name"),
        feeds.at(POSITION_POS).alias("position"),
        feeds.at(TEAM_CODE_POS).alias("team"),
        C.to_whole(feeds.at(FROM_YEAR_POS)).alias("from_year"))
    players = players.where(F.col("player_id").isNotNull())
    return latest_by(players, ["player_id"], "fetched_at").select(
        "player_id", "player_name", "position", "team", "from_year")


def team_lookup(teams: DataFrame) -> DataFrame:
    """Team dimension: id, full name and three-letter code; defunct teams stay."""
    return teams.select(F.col("team_id").alias("id"), "full_name", "abbreviation")


def team_rosters(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Player ids of each known team, one semi join instead of a query per team."""
    codes = teams.select(F.col("abbreviation").alias("_code"))
    return players.join(codes, players["team"] == codes["_code"], "left_semi").select(
        "team", "player_id", "player_name")


def player_name_collisions(players: DataFrame) -> DataFrame:
    """Names held by two or more player ids, with the ids in ascending order."""
    named = players.where(F.col("player_name").isNotNull())
    agg = named.groupBy("player_name").agg(
        F.countDistinct("player_id").alias("n_ids"),
        F.sort_array(F.collect_set("player_id")).alias("player_ids"))
    return agg.where(F.col("n_ids") >= 2)


def distinct_players(df: DataFrame, key: str = "player_id") -> DataFrame:
    """Distinct non-NULL player ids of a table (e.g. whose logs to fetch)."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def player_search(players: DataFrame, term: str) -> DataFrame:
    """Players whose name contains ``term`` ignoring case; empty term, no rows."""
    if not term:
        return players.where(F.lit(False)).select("player_id", "player_name")
    return players.where(F.lower("player_name").contains(term.lower())).select(
        "player_id", "player_name")


def active_scorers(responses: DataFrame, min_points: float = 5.0) -> DataFrame:
    """Ids of players whose feed average is strictly above ``min_points``."""
    rows = feeds.first_set_rows(feeds.latest_answers(responses, "player_averages"))
    scored = rows.select(C.to_whole(feeds.field("PLAYER_ID")).alias("player_id"),
                         C.to_number(feeds.field("PTS")).alias("pts"))
    return scored.where((F.col("pts") > min_points) & F.col("player_id").isNotNull()).select(
        "player_id").distinct()


# ---------------------------------------------------------------- jobs

def load_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_lookup(read_table(spark, source_dir, "stats_responses"))


def run_player_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored player dimension whole and return it."""
    target = table_path(spark, "dimensions", source_key(source_dir), "player_lkp")
    return io.table_overwrite(load_players(spark, source_dir), target)


def run_team_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored team dimension whole and return it."""
    target = table_path(spark, "dimensions", source_key(source_dir), "team_lkp")
    return io.table_overwrite(team_lookup(read_table(spark, source_dir, "teams")), target)


def run_team_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_rosters(load_players(spark, source_dir), read_table(spark, source_dir, "teams"))


def run_player_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_name_collisions(load_players(spark, source_dir))


def run_player_search(spark: SparkSession, source_dir: str, term: str = "Ka") -> DataFrame:
    return player_search(load_players(spark, source_dir), term)


def run_active_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_scorers(read_table(spark, source_dir, "stats_responses"))
