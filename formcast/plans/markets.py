"""Market lines: the slate of events, flat quotes, best lines per side, line
extremes, quarantine of unmatched names and line movement between fetches.

Per-key choices (best line, extremes, first and last fetch) are aggregates
(``min_by`` / ``max_by`` over ordered structs), so a player or book quoted
far more often than others is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import asc, desc_num, first_by, latest_by
from formcast.plans.players import player_lookup
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.odds import decode_events, flatten_odds, latest_event_list, select_slate
from formcast.sources.tables import read_table

BEST_LINE_COLUMNS = ["player_name", "away_team", "away_team_abbr", "home_team",
                     "home_team_abbr", "date", "abs_diff", "line", "odds", "ou",
                     "sportsbook_name", "type", "player_id", "min_date"]
SIDES = ["Over", "Under"]


def odds_event_slate(odds_events: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Events to price from the latest event list (see ``select_slate``),
    without those before ``since`` if it is given."""
    events = decode_events(latest_event_list(odds_events))
    if since is not None:
        events = events.where(F.coalesce(F.col("date") >= F.lit(since), F.lit(True)))
    return select_slate(events).select(
        "event_id", "feed_position", "home_team", "away_team", "date")


def odds_quotes(slate: DataFrame, payloads: DataFrame) -> DataFrame:
    """Flat quotes of the slate's events from each event's latest payload.

    The slate is one event list, a size fixed by the league's schedule, so it
    is broadcast both to filter payloads and to attach teams and dates.
    """
    events = slate.select("event_id", "home_team", "away_team", "date")
    wanted = payloads.join(events.select("event_id"), "event_id", "left_semi")
    latest = latest_by(wanted, ["event_id"], "fetched_at")
    flat = flatten_odds(latest).join(events, "event_id")
    return flat.select(
        "player_name", "home_team", "away_team", "date",
        F.col("bookmaker").alias("sportsbook_name"), C.market_code("market").alias("type"),
        "ou", "odds", "line", C.odds_distance("odds").alias("abs_diff"))


def resolve_quotes(quotes: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Quotes with player ids and team codes, kept on the player's nearest date.

    Names match exactly; a name held by k ids gives k rows and a name with
    none is dropped. Team codes come from full names, NULL when unmatched.
    """
    ids = players.where(F.col("player_name").isNotNull()).select("player_name", "player_id")
    named = quotes.join(ids, "player_name")
    full = teams.select("full_name", "abbreviation")
    home = full.select(F.col("full_name").alias("_h"),
                                   F.col("abbreviation").alias("home_team_abbr"))
    away = full.select(F.col("full_name").alias("_a"),
                                   F.col("abbreviation").alias("away_team_abbr"))
    coded = (named.join(home, named["home_team"] == home["_h"], "left")
                  .join(away, named["away_team"] == away["_a"], "left").drop("_h", "_a"))
    # One pass: the nearest date rides along each name's quotes (a name's
    # quotes are bounded by books x markets x sides of its events).
    dated = coded.withColumn("min_date", F.min("date").over(Window.partitionBy("player_name")))
    return dated.where(F.col("date") == F.col("min_date"))


def _priced(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("ou").isin(*SIDES) & F.col("line").isNotNull())


def best_lines(quotes: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Best Over and Under quote per player and prop on the nearest date.

    Over takes the lowest line, Under the highest (one signed sort key);
    ties go to the smaller ``abs_diff``, then book key, then odds.
    """
    candidates = _priced(resolve_quotes(quotes, players, teams))
    signed = F.when(F.col("ou") == "Over", F.col("line")).otherwise(-F.col("line"))
    order = asc(signed) + asc("abs_diff") + asc("sportsbook_name") + asc("odds")
    best = first_by(candidates, ["player_id", "type", "ou"], order)
    return best.withColumn("sportsbook_name", C.sportsbook_label("sportsbook_name")).select(
        *BEST_LINE_COLUMNS)


def _extremes(df: DataFrame, keys: list[str], ties: list[Column]) -> DataFrame:
    """Highest and lowest ``line`` per key in one aggregate; ``ties`` (sort
    keys) break equal lines the same way for both ends."""
    def key(line_order):
        return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(line_order + ties)])

    row = F.struct("line", "odds", F.col("sportsbook_name").alias("book"))
    agg = df.groupBy(*keys).agg(F.min_by(row, key(desc_num("line"))).alias("hi"),
                                F.min_by(row, key(asc("line"))).alias("lo"))
    return agg.select(
        *keys, F.col("hi.line").alias("high_line"), F.col("hi.odds").alias("high_odds"),
        F.col("hi.book").alias("high_sportsbook"), F.col("lo.line").alias("low_line"),
        F.col("lo.odds").alias("low_odds"), F.col("lo.book").alias("low_sportsbook"))


def line_extremes(quotes: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Highest and lowest line any book offers per player and prop on the
    nearest date, both sides together, with that quote's odds and book label.
    Ties: smaller ``abs_diff``, then book key, then side, then odds."""
    candidates = _priced(resolve_quotes(quotes, players, teams))
    ties = asc("abs_diff") + asc("sportsbook_name") + asc("ou") + asc("odds")
    out = _extremes(candidates, ["player_id", "type"], ties)
    return out.select(
        "player_id", "type", "high_line", "high_odds",
        C.sportsbook_label("high_sportsbook").alias("high_sportsbook"),
        "low_line", "low_odds", C.sportsbook_label("low_sportsbook").alias("low_sportsbook"))


def board_line_extremes(best: DataFrame) -> DataFrame:
    """High and low line per player and prop among the best lines (at most
    one per side). Ties: smaller ``abs_diff``, then book label, then side."""
    ties = asc("abs_diff") + asc("sportsbook_name") + asc("ou")
    return _extremes(best, ["player_id", "type"], ties)


def book_line_spread(quotes: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """How far books disagree on a player's prop line on the nearest date:
    books and quotes counted, highest and lowest line and their spread
    (Over and Under quotes with a line, both sides together)."""
    candidates = _priced(resolve_quotes(quotes, players, teams))
    agg = candidates.groupBy("player_id", "type").agg(
        F.countDistinct("sportsbook_name").alias("n_books"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.max("line").alias("high_line"), F.min("line").alias("low_line"))
    return agg.select("player_id", F.col("type").alias("prop_type"), "n_books", "n_quotes",
                      "high_line", "low_line",
                      (F.col("high_line") - F.col("low_line")).alias("spread"))


def quoted_players(best: DataFrame) -> DataFrame:
    """Players with at least one best line per known prop."""
    return best.where(F.col("type") != "unknown").select("type", "player_id").distinct()


def fixtures_from_quotes(best: DataFrame) -> DataFrame:
    """Each quoted player's next game as the quotes give it."""
    return best.select("player_id", "date", "home_team_abbr", "away_team_abbr").distinct()


def players_with_line(df: DataFrame, best: DataFrame, prop: str) -> DataFrame:
    """Rows of ``df`` whose player has a best line for ``prop`` (a semi join;
    used to score only quoted players)."""
    quoted = best.where(F.col("type") == prop).select("player_id")
    return df.join(quoted, "player_id", "left_semi")


def stamp_quoted_fixtures(logs: DataFrame, best: DataFrame) -> DataFrame:
    """Each log row with its player's next game as the quotes give it (date
    and team codes), for players the quotes cover; others get NULLs."""
    fixtures = fixtures_from_quotes(best).select(
        "player_id", F.col("date").alias("quoted_game"),
        F.col("home_team_abbr").alias("quoted_home_team_abbr"),
        F.col("away_team_abbr").alias("quoted_away_team_abbr"))
    return logs.join(fixtures, "player_id", "left")


def unresolved_quotes(quotes: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Quarantine report: quote names that match no player or team exactly,
    with how many quotes carry each."""
    names = players.select(F.col("player_name").alias("_known")).where("_known IS NOT NULL")
    player_miss = (quotes.join(names, quotes["player_name"] == names["_known"], "left_anti")
                   .groupBy(F.col("player_name").alias("value")).agg(F.count(F.lit(1)).alias("n_quotes"))
                   .select(F.lit("player").alias("kind"), "value", "n_quotes"))
    carried = quotes.select(F.explode(F.array_distinct(F.array("home_team", "away_team")))
                            .alias("value"))
    known = teams.select(F.col("full_name").alias("_known"))
    team_miss = (carried.join(known, carried["value"] == known["_known"], "left_anti")
                 .groupBy("value").agg(F.count(F.lit(1)).alias("n_quotes"))
                 .select(F.lit("team").alias("kind"), "value", "n_quotes"))
    return player_miss.unionByName(team_miss)


def line_movement(payloads: DataFrame) -> DataFrame:
    """How each outcome's line and price moved from its first to its last fetch.

    An outcome listed more than once within one fetch is ignored for that
    fetch. Two NULL lines count as equal.
    """
    flat = flatten_odds(payloads)
    key = ["event_id", "bookmaker", "market", "player_name", "ou"]
    per_fetch = flat.groupBy(*key, "fetched_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("line").alias("line"),
        F.first("odds").alias("odds")).where(F.col("_n") == 1)
    quote = F.struct(F.col("line").alias("point"), F.col("odds").alias("price"))
    agg = per_fetch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min_by(quote, "fetched_at").alias("f"), F.max_by(quote, "fetched_at").alias("l"))
    return agg.select(
        "event_id", "bookmaker", "market", "player_name", F.col("ou").alias("side"),
        "n_fetches", F.col("f.point").alias("first_point"), F.col("f.price").alias("first_price"),
        F.col("l.point").alias("last_point"), F.col("l.price").alias("last_price"),
        (~F.col("l.point").eqNullSafe(F.col("f.point"))).alias("moved"))


# ---------------------------------------------------------------- jobs

class MarketInputs:
    """The landed inputs of the market jobs, read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.events = read_table(spark, source_dir, "odds_events")
        self.payloads = read_table(spark, source_dir, "odds_payloads")
        self.players = player_lookup(read_table(spark, source_dir, "stats_responses"))
        self.teams = read_table(spark, source_dir, "teams")

    def quotes(self) -> DataFrame:
        return odds_quotes(odds_event_slate(self.events), self.payloads)

    def best(self) -> DataFrame:
        return best_lines(self.quotes(), self.players, self.teams)


def run_odds_event_slate(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds_event_slate(read_table(spark, source_dir, "odds_events"))


def run_odds_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored quotes and return them."""
    target = table_path(spark, "markets", source_key(source_dir), "lines_stg")
    return io.table_overwrite(MarketInputs(spark, source_dir).quotes(), target)


def run_best_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored best lines and return them."""
    target = table_path(spark, "markets", source_key(source_dir), "lines_raw")
    return io.table_overwrite(MarketInputs(spark, source_dir).best(), target)


def run_line_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = MarketInputs(spark, source_dir)
    return line_extremes(m.quotes(), m.players, m.teams)


def run_book_line_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    m = MarketInputs(spark, source_dir)
    return book_line_spread(m.quotes(), m.players, m.teams)


def run_quoted_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return quoted_players(MarketInputs(spark, source_dir).best())


def run_fixtures_from_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return fixtures_from_quotes(MarketInputs(spark, source_dir).best())


def run_unresolved_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unmatched quote names to the quarantine table and return them."""
    m = MarketInputs(spark, source_dir)
    target = table_path(spark, "quarantine", source_key(source_dir), "unresolved_quotes")
    return io.table_overwrite(unresolved_quotes(m.quotes(), m.players, m.teams), target)


def run_line_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_movement(read_table(spark, source_dir, "odds_payloads"))
