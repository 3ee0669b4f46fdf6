"""What every line in force at tip-off would have returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.plans.current import game_log_merge
from formcast.plans.markets import SIDES
from formcast.plans.players import player_lookup
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.odds import flatten_odds
from formcast.sources.tables import PROPS, read_table

#: Hours from local time to UTC: a late game's UTC date is often the day after.
LOCAL_OFFSET_HOURS = 5


def closing_fetches(payloads: DataFrame) -> DataFrame:
    """The last fetch of each event before it began, with the event's ``game_date``.

    Older fetches don't count, not even for outcomes that the last one lacks.
    """
    text = F.col("payload.commence_time")
    local = F.try_to_timestamp(F.regexp_replace(F.substring(text, 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")) \
        - F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")
    in_time = payloads.where(F.col("fetched_at") <= F.try_to_timestamp(text)).withColumn("game_date", F.to_date(local))
    last = in_time.groupBy("event_id").agg(F.max("fetched_at").alias("fetched_at"))
    return in_time.join(last, ["event_id", "fetched_at"])


def closing_lines(payloads: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct priced outcomes in force at tip-off, for names that one player has."""
    fetches = closing_fetches(payloads)
    dates = fetches.groupBy("event_id").agg(F.max("game_date").alias("game_date"))
    named = players.where(F.col("player_name").isNotNull()).groupBy("player_name").agg(
        F.count(F.lit(1)).alias("n"), F.first("player_id").alias("player_id")).where("n = 1")
    outcomes = flatten_odds(fetches).withColumn("prop_type", C.market_code("market")).where(
        F.col("ou").isin(*SIDES) & F.col("line").isNotNull() & F.col("odds").isNotNull()
        & (F.col("prop_type") != "unknown"))
    return outcomes.join(named, "player_name").join(dates, "event_id").select(
        "event_id", F.col("bookmaker").alias("sportsbook_name"), "prop_type", "player_id", "ou", "line", "odds",
        "game_date").distinct()


def settled_lines(lines: DataFrame, results: DataFrame) -> DataFrame:
    """``lines`` with what the player did and what a unit stake returned.

    ``results`` are merged game logs. A player without a game that day makes a line
    void; a statistic equal to the line is a push. Both give the stake back.
    """
    stats = ", ".join(f"'{p}', {p}" for p in PROPS)
    played = results.withColumn("game_date", C.parse_game_date("game_date")).groupBy("player_id", "game_date").agg(
        F.max_by(F.struct(*PROPS), "game_id").alias("r")).select("player_id", "game_date", "r.*")
    actual = played.select("player_id", "game_date", F.expr(f"stack({len(PROPS)}, {stats}) AS (prop_type, actual)"))
    result = F.when(F.col("actual").isNull(), "void").when(F.col("actual") == F.col("line"), "push").when(
        (F.col("actual") > F.col("line")) == (F.col("ou") == "Over"), "won").otherwise("lost")
    profit = F.when(F.col("result") == "won", F.col("odds") - 1).when(F.col("result") == "lost", -1.0).otherwise(0.0)
    return lines.join(actual, ["player_id", "game_date", "prop_type"], "left").withColumn("result", result).select(
        "event_id", "sportsbook_name", "prop_type", "player_id", "ou", "line", "odds", "game_date", "actual",
        "result", profit.alias("profit"))


def book_returns(settled: DataFrame) -> DataFrame:
    """Per book and prop: bets that stood, bets won and the mean profit of a unit stake."""
    return settled.where("result != 'void'").groupBy("sportsbook_name", "prop_type").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(F.col("result") == "won").alias("won"),
        F.avg("profit").alias("mean_profit"))


def run_closing_line_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settle the lines with the results landed so far. Both stored tables are
    replaced, so late and corrected results count once."""
    lines = closing_lines(read_table(spark, source_dir, "odds_payloads"),
                          player_lookup(read_table(spark, source_dir, "stats_responses")))
    settled = settled_lines(lines, game_log_merge(read_table(spark, source_dir, "slate_game_logs")))
    stored = io.table_overwrite(settled, table_path(spark, "markets", source_key(source_dir), "settled_lines"))
    io.table_overwrite(book_returns(stored), table_path(spark, "markets", source_key(source_dir), "book_returns"))
    return stored
