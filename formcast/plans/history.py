"""Historical box scores: dated, flagged games and the reports built on them.

``history_games`` is the base of everything historical: it collapses repeated
export lines, parses dates, derives the season, opponent, away and
back-to-back flags. The other functions here read its result.

Plan shape: whole lines are shuffled once, by (player_name, season_year). Equal
lines meet there too, so the same exchange serves the removal of repeated lines,
the back-to-back window and every per-(player, season, team) window after it,
because partitioning on a subset of their keys already clusters them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.windows import played_day_before, prior_average_columns, series_window
from formcast.session import cut_lineage, source_key, table_path
from formcast.sources import io
from formcast.sources.tables import BOX_COUNTS, BOX_PCTS, BOX_SCORE_HISTORY, read_table

LOG = logging.getLogger(__name__)

# Column order of a history game row.
HISTORY_GAME_COLUMNS = (
    ["line_id", "player_name", "team", "opponent", "game_id", "game_date", "season_year",
     "away_flag", "b2b_flag"] + BOX_COUNTS + BOX_PCTS)
LINE_COLUMNS = [f.name for f in BOX_SCORE_HISTORY.fields if f.name != "_c0"]
#: Lines that one task of a shuffle gets, so that its memory does not grow with the input.
LINES_PER_TASK = 250_000
#: Fingerprints of a season's lines and of the games that came of them.
LEDGER_SCHEMA = "season_year int, lines string, games string"


def task_number(lines: int) -> list[int]:
    """How many tasks to shuffle ``lines`` to, for ``repartition``; empty for few lines,
    where Spark's own choice is fine."""
    tasks = -(-lines // LINES_PER_TASK)
    return [tasks] if tasks >= 8 else []


def smallest_number(*keys: str) -> Column:
    """The smallest ``_c0`` of all lines equal in every other column. ``keys`` come first
    in the order of lines, so that a window over them can use the same sort."""
    return F.min("_c0").over(Window.partitionBy(*keys, *[c for c in LINE_COLUMNS if c not in keys]))


def first_of_equal(*keys: str) -> Column:
    """1 for one line with the smallest ``_c0`` of all lines equal in every other column."""
    equal = Window.partitionBy(*keys, *[c for c in LINE_COLUMNS if c not in keys])
    return F.row_number().over(equal.orderBy(F.asc_nulls_last("_c0")))


def dated_lines(raw: DataFrame, start_month: int = 10) -> DataFrame:
    """Raw lines whose date text parses, with its day number ``day`` and ``season_year``."""
    return (raw.withColumn("day", F.unix_date(C.parse_game_date("game_date"))).where(F.col("day").isNotNull())
            .withColumn("season_year", C.season_year(F.date_from_unix_date("day"), start_month)))


def flagged_games(lines: DataFrame) -> DataFrame:
    """Games of ``dated_lines``. Lines that are partitioned by player name and season,
    or one of them, are not shuffled again."""
    games = lines.withColumn("_place", first_of_equal("player_name", "season_year", "day")).where("_place = 1")
    return games.select(
        F.col("_c0").alias("line_id"), "player_name", "team", C.matchup_opponent("matchup").alias("opponent"), "game_id",
        F.date_from_unix_date("day").alias("game_date"), "season_year", C.away_flag("matchup").alias("away_flag"),
        played_day_before(["player_name", "season_year"], "day").alias("b2b_flag"), *BOX_COUNTS, *BOX_PCTS)


def history_games(raw: DataFrame, start_month: int = 10) -> DataFrame:
    """Dated, flagged player games from raw history lines.

    Lines whose date text does not parse are left out (``box_score_quality``
    reports them). Namesakes count as one player for the back-to-back flag.
    """
    return flagged_games(dated_lines(raw, start_month).repartition(
        *task_number(raw.count()), "player_name", "season_year"))


def unparsable_dates(raw: DataFrame) -> DataFrame:
    """Raw lines whose date text does not parse (left out of the games).

    A narrow scan of one column with a filter; no shuffle.
    """
    return raw.where(C.parse_game_date("game_date").isNull())


def pregame_form(games: DataFrame, stat: str = "pts", n: int = 5) -> DataFrame:
    """Going into each game: the mean of the up to ``n`` earlier games and of
    all earlier games of the same (player, season, team), plus the b2b flag.

    A trade starts a new partition, so the averages restart.
    """
    keys, order = ["player_name", "season_year", "team"], ["game_date", "line_id"]
    w = series_window(keys, order)
    recent, season = prior_average_columns([stat], w, n)
    return games.select(
        "line_id", "player_name", "season_year", "team", "game_date", stat, "b2b_flag",
        recent.alias(f"{stat}_prior_5_avg"), season.alias(f"{stat}_prior_szn_avg"))


_MATCHUP_FORM = r"^[A-Za-z]{3}( vs\. | @ )[A-Za-z]{3}$"


def box_score_quality(raw: DataFrame) -> DataFrame:
    """Quarantine report: one row per (line_id, rule) that a raw line breaks.

    Rules: bad_date, repeat (an earlier line equal in every other column),
    made_gt_attempted, rebound_sum, points_sum, matchup_form.
    """
    lines = raw.repartition(*task_number(raw.count()), "player_name", "game_id").withColumn(
        "_first", smallest_number("player_name", "game_id"))

    def fires(cond):
        return F.coalesce(cond, F.lit(False))

    made = (fires(F.col("fgm") > F.col("fga")) | fires(F.col("fg3m") > F.col("fg3a"))
            | fires(F.col("ftm") > F.col("fta")) | fires(F.col("fg3m") > F.col("fgm")))
    rebounds = (F.col("oreb").isNotNull() & F.col("dreb").isNotNull()
                & fires(F.col("reb") != F.col("oreb") + F.col("dreb")))
    points = fires(F.col("pts") != 2 * F.col("fgm") + F.col("ftm")
                   + F.coalesce(F.col("fg3m"), F.lit(0)))
    form = ~fires(F.col("matchup").rlike(_MATCHUP_FORM)) | fires(
        C.matchup_team("matchup") != F.col("team"))
    checks = [("bad_date", C.parse_game_date("game_date").isNull()),
              ("made_gt_attempted", made), ("rebound_sum", rebounds),
              ("points_sum", points), ("matchup_form", form),
              ("repeat", ~fires(F.col("_c0") == F.col("_first")))]
    fired = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                     lambda x: x.isNotNull())
    return lines.select(F.col("_c0").alias("line_id"), F.explode(fired).alias("rule"))


def player_season_averages(games: DataFrame) -> DataFrame:
    """Per player name and season: games, teams and per-game averages."""
    return games.groupBy("player_name", "season_year").agg(
        F.count(F.lit(1)).alias("games"),
        F.countDistinct("team").alias("teams"),
        *[F.avg(s).alias(f"{s}_per_game") for s in ["min", "pts", "reb", "ast"]])


def head_to_head_averages(games: DataFrame) -> DataFrame:
    """Per player name and opponent over all seasons: games and averages."""
    return games.groupBy("player_name", "opponent").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(s).alias(f"{s}_avg") for s in ["pts", "reb", "ast"]])


def back_to_back_splits(games: DataFrame) -> DataFrame:
    """Per season: scoring and minutes on back-to-back nights against rest."""
    return games.groupBy("season_year", "b2b_flag").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("pts_avg"), F.avg("min").alias("min_avg"))


def mid_season_trades(games: DataFrame) -> DataFrame:
    """Names that played for two or more teams in one season, first and last team."""
    order_first = F.struct("game_date", "line_id")
    agg = games.groupBy("player_name", "season_year").agg(
        F.countDistinct("team").alias("n_teams"),
        F.min_by("team", order_first).alias("first_team"),
        F.max_by("team", order_first).alias("last_team"))
    return agg.where(F.col("n_teams") >= 2)


def season_scoring_leaders(games: DataFrame, top: int = 10) -> DataFrame:
    """Top scorers of each season by total points; ties at the cut all stay."""
    totals = games.groupBy("season_year", "player_name").agg(
        F.coalesce(F.sum("pts"), F.lit(0)).alias("total_pts"),
        F.count(F.lit(1)).alias("games"))
    w = series_window(["season_year"], [F.col("total_pts").desc()])
    return totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def season_stat_percentiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of points, rebounds and assists
    per season (rank error well under 1% of the count)."""
    long = games.select("season_year", C.prop_stack(["pts", "reb", "ast"]))
    long = long.withColumnRenamed("prop_type", "stat")
    agg = long.groupBy("season_year", "stat").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("season_year", "stat", "n",
                      F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"))


def distinct_players_per_season_approx(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct player names per season."""
    return games.groupBy("season_year").agg(
        F.approx_count_distinct("player_name", rsd).alias("players_approx"))


_RATE_STATS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "reb", "ast", "pts"]


def history_team_season_rates(games: DataFrame) -> DataFrame:
    """Per-game team offence of every historical team and season, rebuilt
    from player lines: sum each game, then average over games."""
    per_game = games.groupBy("team", "season_year", "game_id").agg(
        *[F.sum(s).alias(s) for s in _RATE_STATS])
    totals = per_game.groupBy("team", "season_year").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(s).alias(f"{s}_per_game") for s in _RATE_STATS],
        F.sum("fgm").alias("_fgm"), F.sum("fga").alias("_fga"))
    return totals.select(
        "team", "season_year", "games", *[f"{s}_per_game" for s in _RATE_STATS],
        F.when(F.col("_fga") != 0, F.col("_fgm") / F.col("_fga")).alias("fg_pct"))


# ---------------------------------------------------------------- stored jobs

def store_history_games(spark: SparkSession, raw: DataFrame, root: str) -> dict:
    """Make the table stored below ``root``, partitioned by season_year, hold the
    games of ``raw``; return a summary.

    A season's games depend on its own lines only, so those of seasons whose lines
    were stored before are not worked out again, and a corrected line costs one
    season. A season with the same games as before keeps its files. A restart after a
    stop skips the seasons already written, and readers keep the previous table until
    all are.
    """
    lines, ledger = dated_lines(raw), f"{root}/lines"
    found = io.partition_prints(lines, "season_year")
    known = {(r.season_year, r.lines): r.games for r in spark.read.schema(LEDGER_SCHEMA).json(ledger).collect()} \
        if io.table_exists(spark, ledger, "json") else {}
    prints = {season: known[season, mark] for season, mark in found.items() if (season, mark) in known}
    new = sorted(found.keys() - prints.keys())
    # In ranges of seasons each task holds few of them, and so writes few files.
    changed = lines.where(F.col("season_year").isin(new)) if prints else lines
    tasks = task_number(sum(int(found[season].split("-")[0]) for season in new))
    games = flagged_games(changed.repartitionByRange(*tasks, "season_year", "player_name"))
    games = cut_lineage(games, f"history_games/{source_key(root)}")
    prints |= io.partition_prints(games, "season_year")
    written = io.write_partitions(games, root, "season_year", prints, clustered=True)
    if new:
        spark.createDataFrame([(s, found[s], prints[s]) for s in new], LEDGER_SCHEMA).coalesce(1) \
            .write.mode("append").json(ledger)
    return {"target": root, "seasons_written": written, "unparsable_dates": unparsable_dates(raw).count()}


def season_changes(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """(season_year, n_before, n_after, rewritten): how two states of the stored games
    differ, by their fingerprints (see ``sources.io.stored_prints``)."""
    def rows(mark: str | None) -> int:
        return int(mark.split("-")[0]) if mark else 0

    return spark.createDataFrame(
        [(int(s), rows(before.get(s)), rows(after.get(s)), before.get(s) != after.get(s))
         for s in sorted({*before, *after})],
        "season_year int, n_before bigint, n_after bigint, rewritten boolean")


def run_history_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored history games up to date and return them."""
    summary = store_history_games(
        spark, read_table(spark, source_dir, "box_score_history"),
        table_path(spark, "history", source_key(source_dir), "player_game_off_raw"))
    LOG.info("history games stored at %s: seasons written %s, lines left out for "
             "unparsable dates %d", summary["target"], summary["seasons_written"],
             summary["unparsable_dates"])
    return io.stored_table(spark, summary["target"]).select(*HISTORY_GAME_COLUMNS)


def season_players(games: DataFrame, precision: int = 14) -> DataFrame:
    """(season_year, players): a sketch of each season's player names. Sketches can be
    merged, so they answer for any seasons together."""
    return games.groupBy("season_year").agg(F.hll_sketch_agg("player_name", precision).alias("players"))


def players_over_season_ranges(sketches: DataFrame) -> DataFrame:
    """Approximate number of distinct players from each season to each later one.

    Seasons are few. For each last season, one more is merged at a time.
    """
    last = sketches.select(F.col("season_year").alias("last_season"))
    back = Window.partitionBy("last_season").orderBy(F.desc("season_year"))
    ranges = sketches.join(last, F.col("season_year") <= F.col("last_season"))
    return ranges.select(F.col("season_year").alias("first_season"), "last_season",
                         F.hll_sketch_estimate(F.hll_union_agg("players").over(back)).alias("players_approx"))


def run_players_over_season_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch the seasons that are new or changed, keep the others' sketches, and
    answer every range from the stored ones."""
    games = run_history_games(spark, source_dir)
    folder = ("history", source_key(source_dir))
    prints = io.stored_prints(spark, table_path(spark, *folder, "player_game_off_raw"))
    sketches = table_path(spark, *folder, "season_players")
    io.write_partitions(season_players(games), sketches, "season_year", {int(s): mark for s, mark in prints.items()})
    return players_over_season_ranges(io.stored_table(spark, sketches))


def load_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_games(read_table(spark, source_dir, "box_score_history"))


def run_pregame_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return pregame_form(load_games(spark, source_dir))


def run_box_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flagged lines to the quarantine table and return them."""
    report = box_score_quality(read_table(spark, source_dir, "box_score_history"))
    target = table_path(spark, "quarantine", source_key(source_dir), "box_score_quality")
    return io.table_overwrite(report, target)


def run_player_season_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_season_averages(load_games(spark, source_dir))


def run_head_to_head_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return head_to_head_averages(load_games(spark, source_dir))


def run_back_to_back_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    return back_to_back_splits(load_games(spark, source_dir))


def run_mid_season_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return mid_season_trades(load_games(spark, source_dir))


def run_season_scoring_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_scoring_leaders(load_games(spark, source_dir))


def run_season_stat_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_stat_percentiles(load_games(spark, source_dir))


def run_distinct_players_per_season_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_players_per_season_approx(load_games(spark, source_dir))


def run_history_team_season_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_team_season_rates(load_games(spark, source_dir))
