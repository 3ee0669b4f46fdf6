"""Player-page analytics: average line, hit rates, split averages, season
summary, matchup averages, last-ten series, matchup difficulty and the nested
player profile.

All of them read the current logs numbered newest first per player. The
window partitions by ``player_id`` once; the prop unpivot (``stack``) and the
per-(player, prop) aggregates reuse that partitioning, so one exchange serves
the whole report. The small per-player line table joins on ``player_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.plans.current import load_current, player_game_log_lists
from formcast.plans.markets import MarketInputs
from formcast.plans.teams import load_defense
from formcast.session import run_concurrently, source_key, table_path
from formcast.sources import io
from formcast.sources.tables import PROPS

SPLITS = ["last_5", "last_20", "szn", "h2h"]


def average_line(best: DataFrame) -> DataFrame:
    """One market line per player and prop: midpoint of the highest and
    lowest best line."""
    agg = best.where(F.col("type") != "unknown").groupBy("player_id", "type").agg(
        F.max("line").alias("high_line"), F.min("line").alias("low_line"))
    return agg.select("player_id", F.col("type").alias("prop_type"), "high_line", "low_line",
                      ((F.col("high_line") + F.col("low_line")) / 2).alias("average_line"))


def ranked_logs(logs: DataFrame) -> DataFrame:
    """Logs with ``recency`` (1 = newest) and the newest row's next opponent."""
    w = Window.partitionBy("player_id").orderBy(F.col("game_date").desc(),
                                                F.col("game_id").desc())
    return logs.select(
        "*", F.row_number().over(w).alias("recency"),
        F.first("next_opponent").over(w).alias("newest_next_opponent"))


def _long(ranked: DataFrame) -> DataFrame:
    """One row per game and prop, with the split memberships."""
    return ranked.select(
        "player_id", "recency", "opponent", "newest_next_opponent", C.prop_stack(PROPS))


def _split_aggregates(long: DataFrame, line: str | None) -> DataFrame:
    member = {
        "last_5": F.col("recency") <= 5,
        "last_20": F.col("recency") <= 20,
        "szn": F.lit(True),
        "h2h": F.coalesce(F.col("opponent") == F.col("newest_next_opponent"), F.lit(False)),
    }
    aggs = []
    for split, cond in member.items():
        value = F.when(cond, F.col("value"))
        aggs += [F.count(value).alias(f"{split}_games"), F.avg(value).alias(f"{split}_avg")]
        if line is not None:
            aggs.append(F.count(F.when(cond & (F.col("value") > F.col(line)), 1))
                        .alias(f"{split}_hits"))
    keys = ["player_id", "prop_type"] + ([line] if line is not None else [])
    return long.groupBy(*keys).agg(*aggs)


def _unstack_splits(agg: DataFrame, fields: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(s).alias("split"), *[F.col(f"{s}_{f}").alias(f) for f in fields])
               for s in SPLITS]
    return agg.select("*", F.explode(F.array(*entries)).alias("_s"))


def split_averages(logs: DataFrame) -> DataFrame:
    """Mean of each prop statistic per player over last 5, last 20, season
    and head-to-head (against the next opponent) games."""
    agg = _split_aggregates(_long(ranked_logs(logs)), None)
    out = _unstack_splits(agg, ["games", "avg"])
    return out.select("player_id", "prop_type", "_s.split", F.col("_s.games").alias("games"),
                      F.col("_s.avg").alias("average"))


def hit_rates(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """How often each player went over the average line per split, with a
    trend label; without a line the trend compares the split with the season."""
    long = _long(ranked_logs(logs))
    per_player = lines.select("player_id", F.struct("prop_type", "average_line").alias("e")) \
        .groupBy("player_id").agg(F.map_from_entries(F.collect_list("e")).alias("_lines"))
    with_line = long.join(per_player, "player_id", "left").withColumn(
        "average_line", F.try_element_at(F.col("_lines"), F.col("prop_type"))).drop("_lines")
    agg = _split_aggregates(with_line, "average_line")
    out = _unstack_splits(agg, ["games", "avg", "hits"]).withColumn("_szn_avg", F.col("szn_avg"))
    has_line = F.col("average_line").isNotNull()
    games, hits = F.col("_s.games"), F.col("_s.hits")
    rate = F.when(has_line & (games > 0), 100.0 * hits / games)
    return out.select(
        "player_id", "prop_type", "_s.split", games.alias("games"),
        F.when(has_line, hits).alias("hits"), rate.alias("hit_rate"),
        F.col("_s.avg").alias("split_average"),
        C.trend_class(rate, has_line, F.col("_s.avg"), F.col("_szn_avg")).alias("trend"))


def season_summary(logs: DataFrame) -> DataFrame:
    """Points, rebounds and assists per game this season, to one decimal."""
    return logs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[C.round_half_up(F.sum(s) / F.count(s), 1).alias(f"{s}_per_game")
          for s in ["pts", "reb", "ast"]])


def _newest_opponent(logs: DataFrame) -> DataFrame:
    return logs.groupBy("player_id").agg(
        F.max_by("next_opponent", F.struct("game_date", "game_id")).alias("opponent"))


def matchup_average(logs: DataFrame) -> DataFrame:
    """Each player's per-game statistic this season against the next opponent,
    to one decimal; NULL without an opponent or a game against it."""
    ranked = ranked_logs(logs)
    long = _long(ranked).withColumn(
        "_vs", F.col("opponent") == F.col("newest_next_opponent"))
    agg = long.groupBy("player_id", "prop_type").agg(
        F.first("newest_next_opponent").alias("opponent"),
        F.count(F.when(F.col("_vs"), F.col("value"))).alias("games"),
        F.sum(F.when(F.col("_vs"), F.col("value"))).alias("_sum"))
    return agg.select(
        "player_id", "prop_type", "opponent", "games",
        F.when(F.col("games") > 0, C.round_half_up(F.col("_sum") / F.col("games"), 1))
        .alias("average"))


def last_ten_series(logs: DataFrame, n: int = 10) -> DataFrame:
    """Each player's newest ``n`` games, numbered from 1 for the oldest."""
    ranked = ranked_logs(logs).where(F.col("recency") <= n)
    total = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    return ranked.select(
        "player_id", (total - F.col("recency") + 1).cast("int").alias("seq"), "game_date",
        *PROPS)


def matchup_difficulty(logs: DataFrame, defense: DataFrame, teams_in_league: int = 30) -> DataFrame:
    """The next opponent's defensive rank per prop and its complement to the
    league size."""
    opponents = _newest_opponent(logs)
    per_prop = opponents.select("player_id", "opponent",
                                F.explode(F.array(*[F.lit(p) for p in PROPS])).alias("prop_type"))
    ranks = defense.where(F.col("abbreviation").isNotNull()).select(
        F.col("abbreviation").alias("_code"),
        F.expr("stack(6, " + ", ".join(f"'{p}', {p}_rank" for p in PROPS)
               + ") AS (_prop, rank)"))
    joined = per_prop.join(ranks, (per_prop["opponent"] == ranks["_code"])
                           & (per_prop["prop_type"] == ranks["_prop"]), "left")
    return joined.select("player_id", "prop_type", "opponent", F.col("rank").cast("int"),
                         (F.lit(teams_in_league) - F.col("rank")).cast("int").alias("difficulty"))


def player_profile(players: DataFrame, logs: DataFrame, lines: DataFrame,
                   defense: DataFrame) -> DataFrame:
    """One nested record per current player for the player page, as JSON.

    Pieces: info, the last ten games (oldest first), the season log (newest
    first), season averages, hit rates per prop and split, matchup averages,
    matchup difficulty and the prop lines. Lists inside are sorted, so the
    document is the same on every run.
    """
    # Every piece groups by player or by player and prop, so none shuffles again.
    logs = logs.repartition("player_id")
    info = players.select("player_id", F.struct("player_name", "position", "team").alias("player_info"))
    ten = last_ten_series(logs).groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "game_date", *PROPS))).alias("game_log_10"))
    season_log = player_game_log_lists(logs).withColumnRenamed("games", "game_log_szn")
    summary = season_summary(logs).select(
        "player_id", F.struct("games", "pts_per_game", "reb_per_game", "ast_per_game")
        .alias("szn_avgs"))
    hrs = hit_rates(logs, lines).groupBy("player_id").agg(F.sort_array(F.collect_list(
        F.struct("prop_type", "split", "games", "hits", "hit_rate", "split_average", "trend")))
        .alias("hrs"))
    matchup = matchup_average(logs).groupBy("player_id").agg(F.sort_array(F.collect_list(
        F.struct("prop_type", "opponent", "games", "average"))).alias("matchup_avgs"))
    difficulty = matchup_difficulty(logs, defense).groupBy("player_id").agg(F.sort_array(
        F.collect_list(F.struct("prop_type", "rank", "difficulty")))
        .alias("matchup_difficulty_ranks"))
    prop_lines = lines.groupBy("player_id").agg(F.sort_array(F.collect_list(
        F.struct("prop_type", "high_line", "low_line", "average_line"))).alias("prop_lines"))
    current = logs.select("player_id").distinct()
    doc = current
    for part in [info, ten, season_log, summary, hrs, matchup, difficulty, prop_lines]:
        doc = doc.join(part, "player_id", "left")
    fields = ["player_info", "game_log_10", "game_log_szn", "szn_avgs", "hrs", "matchup_avgs",
              "matchup_difficulty_ranks", "prop_lines"]
    return doc.select("player_id", F.to_json(F.struct(*fields)).alias("profile"))


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_line(MarketInputs(spark, source_dir).best())


def run_average_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lines(spark, source_dir)


def run_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return hit_rates(load_current(spark, source_dir), _lines(spark, source_dir))


def run_split_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_averages(load_current(spark, source_dir))


def run_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_summary(load_current(spark, source_dir))


def run_matchup_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return matchup_average(load_current(spark, source_dir))


def run_last_ten_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return last_ten_series(load_current(spark, source_dir))


def run_matchup_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    return matchup_difficulty(load_current(spark, source_dir), load_defense(spark, source_dir))


def run_player_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logs and lines are stored first, as each of them serves several pieces."""
    m = MarketInputs(spark, source_dir)
    folder = table_path(spark, "profiles", source_key(source_dir))
    logs, lines = run_concurrently([
        lambda: io.table_overwrite(load_current(spark, source_dir), f"{folder}/game_logs"),
        lambda: io.table_overwrite(average_line(m.best()), f"{folder}/average_lines")])
    return player_profile(m.players, logs, lines, load_defense(spark, source_dir))
