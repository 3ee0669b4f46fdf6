"""Team figures: historical team seasons and the current season's offence and
defence from the stats feed, with two-point splits and league ranks.

Team tables have one row per team (and season), a size fixed by the league
rather than by the data volume, so joins against them broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.session import source_key, table_path
from formcast.sources import feeds, io
from formcast.sources.tables import read_table

# Canonical rate names of the current-season team tables and the feed columns
# they are read from (defence columns carry an ``OPP_`` prefix in the feed).
CURRENT_RATE_COLUMNS = [
    ("fgm", "FGM"), ("fga", "FGA"), ("fgp", "FG_PCT"), ("fg3m", "FG3M"), ("fg3a", "FG3A"),
    ("fg3p", "FG3_PCT"), ("ftm", "FTM"), ("fta", "FTA"), ("ftp", "FT_PCT"),
    ("oreb", "OREB"), ("dreb", "DREB"), ("reb", "REB"), ("ast", "AST"), ("tov", "TOV"),
    ("stl", "STL"), ("blk", "BLK"), ("pf", "PF"), ("pts", "PTS"),
]
# Output order of the current-season team tables.
CURRENT_TEAM_COLUMNS = [
    "team_id", "team_name", "gp", "fgm", "fga", "fgp", "fg3m", "fg3a", "fg3p", "fg2m",
    "fg2a", "fg2p", "ftm", "fta", "ftp", "oreb", "dreb", "reb", "ast", "tov", "stl", "blk",
    "pf", "pts", "abbreviation"]
RANK_COLUMNS = [f"{p}_rank" for p in ["pts", "reb", "ast", "stl", "blk", "tov"]]


def team_season_offense_clean(offense: DataFrame) -> DataFrame:
    """Team offence by season without the league and playoff columns; every
    line stays, league-average lines included."""
    return offense.drop("lg", "playoffs")


def team_season_defense_clean(defense: DataFrame) -> DataFrame:
    """Team defence by season without league, playoff and games columns."""
    return defense.drop("lg", "playoffs", "g")


def two_point_splits(df: DataFrame) -> DataFrame:
    """Add fg2m, fg2a (rounded half up to 3 places) and fg2p, the ratio of the
    unrounded differences rounded to 3 places; NULL for a zero divisor."""
    made = F.col("fgm") - F.col("fg3m")
    tried = F.col("fga") - F.col("fg3a")
    return (df.withColumn("fg2m", C.round_half_up(made, 3))
              .withColumn("fg2a", C.round_half_up(tried, 3))
              .withColumn("fg2p", C.round_half_up(
                  F.when(tried != 0, F.try_divide(made, tried)), 3)))


def _current_team_rows(responses: DataFrame, endpoint: str, prefix: str) -> DataFrame:
    answers = feeds.latest_answers(responses, endpoint, per=("endpoint",))
    rows = feeds.first_set_rows(answers)
    return rows.select(
        C.to_whole(feeds.field("TEAM_ID")).alias("team_id"),
        feeds.field("TEAM_NAME").alias("team_name"),
        C.to_whole(feeds.field("GP")).alias("gp"),
        *[C.to_number(feeds.field(prefix + src)).alias(name)
          for name, src in CURRENT_RATE_COLUMNS],
        *[C.to_whole(feeds.field(f"OPP_{p.upper()}_RANK")).cast("int").alias(f"{p}_rank")
          for p in ["pts", "reb", "ast", "stl", "blk", "tov"]])


def _with_team_code(df: DataFrame, teams: DataFrame) -> DataFrame:
    codes = teams.select(F.col("team_id").alias("_tid"), "abbreviation")
    return df.join(codes, df["team_id"] == codes["_tid"], "left").drop("_tid")


def team_offense_current(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Current-season offence per game from the latest team-offence answer."""
    rows = two_point_splits(_current_team_rows(responses, "team_offense", ""))
    return _with_team_code(rows, teams).select(*CURRENT_TEAM_COLUMNS)


def team_defense_current(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Current-season figures allowed per game, with the feed's six ranks."""
    rows = two_point_splits(_current_team_rows(responses, "team_defense", "OPP_"))
    return _with_team_code(rows, teams).select(*CURRENT_TEAM_COLUMNS, *RANK_COLUMNS)


def defense_ranks(defense: DataFrame) -> DataFrame:
    """League rank of each figure allowed per game; 1 is fewest, ties share.

    The table holds one row per team, so the global ordering is over a few
    dozen rows.
    """
    teams = defense.where(F.col("abbreviation").isNotNull())
    ranks = []
    for p in ["pts", "reb", "ast", "stl", "blk", "tov"]:
        w = Window.orderBy(F.col(p).asc_nulls_last())
        ranks.append(F.when(F.col(p).isNull(), F.lit(None))
                     .otherwise(F.rank().over(w)).cast("int").alias(f"{p}_rank"))
    return teams.select(F.col("abbreviation").alias("team"), *ranks)


# ---------------------------------------------------------------- jobs

def run_team_season_offense_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored clean offence table and return it."""
    target = table_path(spark, "history", source_key(source_dir), "team_season_off_raw")
    return io.table_overwrite(team_season_offense_clean(
        read_table(spark, source_dir, "team_season_offense")), target)


def run_team_season_defense_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored clean defence table and return it."""
    target = table_path(spark, "history", source_key(source_dir), "team_season_def_raw")
    return io.table_overwrite(team_season_defense_clean(
        read_table(spark, source_dir, "team_season_defense")), target)


def load_offense(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_offense_current(read_table(spark, source_dir, "stats_responses"),
                                read_table(spark, source_dir, "teams"))


def load_defense(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_defense_current(read_table(spark, source_dir, "stats_responses"),
                                read_table(spark, source_dir, "teams"))


def run_team_offense_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored current offence table whole and return it."""
    target = table_path(spark, "current", source_key(source_dir), "team_offense_raw")
    return io.table_overwrite(load_offense(spark, source_dir), target)


def run_team_defense_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored current defence table whole and return it."""
    target = table_path(spark, "current", source_key(source_dir), "team_defense_raw")
    return io.table_overwrite(load_defense(spark, source_dir), target)


def run_defense_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return defense_ranks(load_defense(spark, source_dir))

