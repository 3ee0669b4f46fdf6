"""Decoding of the landed odds feed: event lists and nested player-prop odds.

Odds payloads nest bookmakers -> markets -> outcomes. Flattening is three
``explode`` steps on the executors; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions import columns as C


def latest_event_list(odds_events: DataFrame) -> DataFrame:
    """The most recent event-list fetch (one row)."""
    return odds_events.orderBy(F.col("fetched_at").desc()).limit(1)


def decode_events(event_lists: DataFrame) -> DataFrame:
    """Events of each list in feed order: position, id, teams and date."""
    events = event_lists.select(F.posexplode("events").alias("feed_position", "e"))
    return events.select(
        F.col("e.id").alias("event_id"), F.col("feed_position").cast("int"),
        F.col("e.home_team").alias("home_team"), F.col("e.away_team").alias("away_team"),
        C.event_date("e.commence_time").alias("date"))


def select_slate(events: DataFrame) -> DataFrame:
    """Keep an event unless both of its teams appeared in an earlier event.

    A skipped event adds no new team, so the teams seen before any event are
    exactly the teams of all earlier events; an event therefore stays exactly
    when it is the first listed for one of its teams. That turns a sequential
    scan into an aggregate (first position per team) and a semi join.
    """
    teams = events.select(
        F.explode(F.array("home_team", "away_team")).alias("team"), "feed_position")
    firsts = (teams.where(F.col("team").isNotNull()).groupBy("team")
              .agg(F.min("feed_position").alias("first_position"))
              .select("first_position").distinct())
    return events.join(firsts, events["feed_position"] == firsts["first_position"],
                       "left_semi")


def flatten_odds(payloads: DataFrame) -> DataFrame:
    """One row per bookmaker x market x outcome of each payload.

    A payload without bookmakers (or an empty market) yields no rows.
    """
    books = payloads.select("event_id", "fetched_at",
                            F.explode("payload.bookmakers").alias("b"))
    markets = books.select("event_id", "fetched_at", F.col("b.key").alias("bookmaker"),
                           F.explode("b.markets").alias("m"))
    outcomes = markets.select("event_id", "fetched_at", "bookmaker",
                              F.col("m.key").alias("market"),
                              F.explode("m.outcomes").alias("o"))
    return outcomes.select(
        "event_id", "fetched_at", "bookmaker", "market",
        F.col("o.description").alias("player_name"), F.col("o.name").alias("ou"),
        F.col("o.price").alias("odds"), F.col("o.point").alias("line"))
