"""Current-season game logs: merged batches, next fixtures, canonical logs and
the per-team and per-player figures derived from them.

Merging is an aggregate on (player_id, game_id) that keeps the latest fetch,
so applying the landed batches in any order, grouping or twice gives the same
table. Everything per player is partitioned by ``player_id`` once and reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import asc, first_by, latest_by
from formcast.operators.windows import last_n
from formcast.plans.players import player_lookup
from formcast.session import source_key, table_path
from formcast.sources import feeds, io
from formcast.sources.tables import BOX_COUNTS, BOX_PCTS, GAME_LOGS, read_table

AS_OF = dt.date(2027, 1, 9)

# Merged log columns: feed names in lower case, Player_ID as player_id.
MERGED_COLUMNS = (["player_id", "game_id", "game_date", "matchup", "wl"] + BOX_COUNTS + BOX_PCTS
                  + ["plus_minus", "fetched_at"])
CURRENT_COLUMNS = (
    ["player_id", "game_id", "game_date", "team", "opponent", "away_flag", "wl"]
    + BOX_COUNTS + BOX_PCTS
    + ["plus_minus", "player_name", "next_game", "next_opponent", "next_away_flag",
       "next_b2b_flag"])
GAME_KEY = ["player_id", "game_id"]


def game_log_merge(batches: DataFrame) -> DataFrame:
    """One row per (player, game): the version with the latest fetch.

    Rows without a player id are left out; identical repeats count once and
    the rest of the row breaks ties on ``fetched_at`` deterministically.
    """
    feed_names = {f.name.lower(): f.name for f in GAME_LOGS.fields}
    feed_names["player_id"] = "Player_ID"
    renamed = batches.where(F.col("Player_ID").isNotNull()).select(
        *[F.col(feed_names[n]).alias(n) for n in MERGED_COLUMNS])
    return latest_by(renamed, GAME_KEY, "fetched_at").select(*MERGED_COLUMNS)


def merge_into(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert already-merged ``batch`` rows into a stored merged table."""
    return latest_by(stored.unionByName(batch), GAME_KEY, "fetched_at").select(*MERGED_COLUMNS)


def next_fixtures(responses: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each team's earliest fixture on or after ``as_of`` (ties: smaller game id).

    A fixture counts for both of its teams, whichever team's schedule listed
    it; teams without one have no row.
    """
    rows = feeds.first_set_rows(feeds.latest_answers(responses, "schedule"))
    fixtures = rows.select(
        feeds.field("GAME_ID").alias("game_id"),
        C.parse_game_date(feeds.field("GAME_DATE")).alias("next_game"),
        feeds.field("HOME_TEAM_ABBREVIATION").alias("home_team_abbr"),
        feeds.field("VISITOR_TEAM_ABBREVIATION").alias("away_team_abbr"))
    upcoming = fixtures.where(F.col("next_game") >= F.lit(as_of))
    per_team = upcoming.select(
        F.explode(F.array_distinct(F.array("home_team_abbr", "away_team_abbr"))).alias("team"),
        "next_game", "home_team_abbr", "away_team_abbr", "game_id")
    per_team = per_team.where(F.col("team").isNotNull())
    return first_by(per_team, ["team"], asc("next_game") + asc("game_id")).select(
        "team", "next_game", "home_team_abbr", "away_team_abbr", "game_id")


def current_game_logs(merged: DataFrame, players: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Canonical logs: parsed date, team and opponent, player name and the
    team's next fixture context (NULL when the team has none)."""
    logs = merged.select(
        "player_id", "game_id",
        C.parse_game_date("game_date").alias("game_date"),
        C.matchup_team("matchup").alias("team"),
        C.matchup_opponent("matchup").alias("opponent"),
        C.away_flag("matchup").alias("away_flag"),
        "wl", *BOX_COUNTS, *BOX_PCTS, "plus_minus")
    names = players.select("player_id", "player_name")
    fx = fixtures.select(F.col("team").alias("_fx_team"), "next_game",
                         "home_team_abbr", "away_team_abbr")
    joined = (logs.join(names, "player_id", "left")
                  .join(fx, F.col("team") == F.col("_fx_team"), "left"))
    return joined.select(
        *[c for c in CURRENT_COLUMNS if not c.startswith("next_")],
        "next_game",
        _if_fixture(C.next_opponent("team", "home_team_abbr", "away_team_abbr"))
        .alias("next_opponent"),
        _if_fixture(C.next_away_flag("team", "home_team_abbr")).alias("next_away_flag"),
        _if_fixture(C.day_after_flag("next_game", "game_date")).alias("next_b2b_flag"))


def _if_fixture(c):
    return F.when(F.col("next_game").isNotNull(), c)


_TEAM_STATS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
               "stl", "blk", "tov", "pf", "pts"]


def team_per_game_rates(logs: DataFrame) -> DataFrame:
    """Per-game team figures: sum each game, then average over games;
    percentages are ratios of season totals."""
    per_game = logs.groupBy("team", "game_id").agg(*[F.sum(s).alias(s) for s in _TEAM_STATS])
    agg = per_game.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(s).alias(f"{s}_per_game") for s in _TEAM_STATS],
        *[F.sum(s).alias(f"_{s}") for s in ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]])

    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return agg.select(
        "team", "games", *[f"{s}_per_game" for s in _TEAM_STATS],
        ratio("_fgm", "_fga").alias("fg_pct"), ratio("_fg3m", "_fg3a").alias("fg3_pct"),
        ratio("_ftm", "_fta").alias("ft_pct"))


def team_allowed_per_game(logs: DataFrame) -> DataFrame:
    """Per-game statistics each team allowed, from its opponents' lines."""
    stats = ["pts", "reb", "ast", "stl", "blk", "tov"]
    per_game = logs.groupBy("opponent", "game_id").agg(*[F.sum(s).alias(s) for s in stats])
    return per_game.groupBy(F.col("opponent").alias("team")).agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(s).alias(f"opp_{s}_per_game") for s in stats])


def player_recent_averages(logs: DataFrame, n: int = 51) -> DataFrame:
    """Per-game averages of each player over the newest ``n`` games."""
    stats = ["min", "pts", "reb", "ast", "stl", "blk", "tov"]
    recent = last_n(logs, ["player_id"], ["game_date", "game_id"], n)
    return recent.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(s).alias(f"{s}_per_game") for s in stats])


GAME_ENTRY_FIELDS = ["game_date", "opponent", "min", "pts", "reb", "ast", "stl", "blk", "tov"]


def player_game_log_lists(logs: DataFrame) -> DataFrame:
    """Each player's season log as one list, newest game first.

    A season bounds the list (about a hundred games at most), and the list
    is the product a player page reads.
    """
    entry = F.struct(F.col("game_date").alias("_d"), F.col("game_id").alias("_g"),
                     *[F.col(c) for c in GAME_ENTRY_FIELDS])
    lists = logs.groupBy("player_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("_l"))
    return lists.select("player_id", F.transform(
        "_l", lambda e: F.struct(*[e[c].alias(c) for c in GAME_ENTRY_FIELDS])).alias("games"))


# ---------------------------------------------------------------- jobs

def load_current(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    responses = read_table(spark, source_dir, "stats_responses")
    merged = game_log_merge(read_table(spark, source_dir, "game_logs"))
    return current_game_logs(merged, player_lookup(responses), next_fixtures(responses, as_of))


def merge_landed(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Merge the log files that are new since the last run into the keyed table
    stored at ``root``; return it.

    Every version of the table lists the files merged into it, and both become
    current together, so a stop loses nothing and a restart merges the same
    files again. Without new files the table stays as it is.
    """
    version = io.latest_published(spark, root)
    files = io.source_files(landed)
    if version is None:
        return spark.read.parquet(io.publish_version(spark, root, game_log_merge(landed), files))
    known = io.version_sources(spark, version)
    # File names only: as many as have landed since.
    new = [row.file for row in files.join(known, "file", "left_anti").collect()]
    if not new:
        return spark.read.parquet(version)
    merged = merge_into(spark.read.parquet(version), game_log_merge(landed.where(io.source_file().isin(new))))
    files = known.unionByName(files.where(F.col("file").isin(new)))
    return spark.read.parquet(io.publish_version(spark, root, merged, files))


def run_game_log_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored keyed table up to date with the landed files; return it."""
    root = table_path(spark, "current", source_key(source_dir), "player_game_logs_merged")
    return merge_landed(spark, read_table(spark, source_dir, "game_logs"), root)


def run_stats_result_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed stats response as long (header, value) rows."""
    return feeds.result_rows(read_table(spark, source_dir, "stats_responses"))


def run_next_fixtures(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace the stored fixtures whole and return them."""
    target = table_path(spark, "current", source_key(source_dir), "next_games")
    return io.table_overwrite(next_fixtures(read_table(spark, source_dir, "stats_responses"), as_of), target)


def run_current_game_logs(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace the stored current logs and return them."""
    target = table_path(spark, "current", source_key(source_dir), "player_game_logs_raw")
    return io.table_overwrite(load_current(spark, source_dir, as_of), target)


def run_team_per_game_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_per_game_rates(load_current(spark, source_dir))


def run_team_allowed_per_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_allowed_per_game(load_current(spark, source_dir))


def run_player_recent_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_recent_averages(load_current(spark, source_dir))


def run_player_game_log_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_game_log_lists(load_current(spark, source_dir))
