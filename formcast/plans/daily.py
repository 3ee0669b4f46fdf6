"""The whole daily refresh: lookups, fixtures, current logs, team figures,
odds and best lines, six feature tables, model scores, the board and the four
published serving tables.

Each step stores its table under the warehouse folder and later steps read
the stored table, so every intermediate is computed once, lineage stays
short, and a rerun with the same input publishes the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.plans.board import prediction_board, publish_together, serve_game_logs, serve_lines, \
    serve_player_info, serve_team_ranks
from formcast.plans.current import AS_OF, current_game_logs, game_log_merge, next_fixtures
from formcast.plans.features import SPECS, scoring_base, scoring_features
from formcast.plans.markets import best_lines, odds_event_slate, odds_quotes
from formcast.plans.models import ensure_models, load_models, score, wide_scoring_features
from formcast.plans.players import player_lookup, team_lookup
from formcast.plans.teams import team_defense_current, team_offense_current
from formcast.session import run_concurrently, source_key, table_path
from formcast.sources import io
from formcast.sources.tables import read_table


Store = Callable[[DataFrame, str, str], DataFrame]
FEEDS = ["game_logs", "stats_responses", "odds_events", "odds_payloads"]


def landed_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The feeds that the daily job reads, and the team table."""
    return {name: read_table(spark, source_dir, name) for name in [*FEEDS, "teams"]}


def landed_by(feeds: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The feeds as they were at the end of ``day`` (UTC)."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return feeds | {name: feeds[name].where(F.col("fetched_at") < F.lit(end)) for name in FEEDS}


def day_tables(feeds: dict[str, DataFrame], as_of: dt.date, models: dict[str, PipelineModel], store: Store,
               quoted_only: bool = False) -> dict[str, DataFrame]:
    """All tables of one day, from the lookups to the board.

    ``store`` takes a table, its area and its name, and returns the table to go
    on with. With ``quoted_only`` a player is scored for a prop only when the
    market quotes that prop for the player (a semi join on the best lines).
    """
    responses, teams = feeds["stats_responses"], feeds["teams"]
    players = store(player_lookup(responses), "dimensions", "player_lkp")
    fixtures = store(next_fixtures(responses, as_of), "current", "next_games")
    logs = store(current_game_logs(game_log_merge(feeds["game_logs"]), players, fixtures),
                 "current", "player_game_logs_raw")
    offense = store(team_offense_current(responses, teams), "current", "team_offense_raw")
    defense = store(team_defense_current(responses, teams), "current", "team_defense_raw")

    slate = odds_event_slate(feeds["odds_events"], since=as_of)
    quotes = store(odds_quotes(slate, feeds["odds_payloads"]), "markets", "lines_stg")
    best = store(best_lines(quotes, players, teams), "markets", "lines_raw")

    base = store(scoring_base(logs), "predicting", "scoring_base")
    scored = score(wide_scoring_features(base, defense, offense), models)
    if quoted_only:
        quoted = best.select("player_id", F.col("type").alias("prop_type")).distinct()
        scored = scored.join(quoted, ["player_id", "prop_type"], "left_semi")
    predictions = store(scored, "predicting", "predictions_stg")
    board = store(prediction_board(predictions, players, fixtures, best), "predicting", "predictions_raw")
    return {"players": players, "logs": logs, "offense": offense, "defense": defense, "base": base, "board": board}


def daily_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                  quoted_only: bool = False) -> DataFrame:
    """Run the daily job, store every table of it, publish the four serving
    tables and return the served lines."""
    def store(df: DataFrame, area: str, name: str) -> DataFrame:
        return io.table_overwrite(df, table_path(spark, area, source_key(source_dir), name))

    feeds, models = landed_feeds(spark, source_dir), load_models(ensure_models(spark, source_dir))
    store(team_lookup(feeds["teams"]), "dimensions", "team_lkp")
    day = day_tables(feeds, as_of, models, store, quoted_only)
    run_concurrently([lambda t=t: store(
        scoring_features(day["base"], day["defense"], day["offense"], SPECS[t]), "predicting", f"player_{t}")
        for t in SPECS])
    return publish_together(spark, {
        "serve_lines": serve_lines(day["board"]), "serve_game_logs": serve_game_logs(day["logs"]),
        "serve_player_info": serve_player_info(day["players"]), "serve_team_ranks": serve_team_ranks(day["defense"]),
    })["serve_lines"]


def board_of_day(spark: SparkSession, source_dir: str, feeds: dict[str, DataFrame], day: dt.date,
                 models: dict[str, PipelineModel]) -> DataFrame:
    """Store the served lines of a past day, from what had landed by its end,
    replacing only that day's. What is published now stays as it is."""
    area = ["backfill", source_key(source_dir), day.isoformat()]
    used_again = {"player_game_logs_raw", "lines_raw"}

    def store(df: DataFrame, _: str, name: str) -> DataFrame:
        return io.table_overwrite(df, table_path(spark, *area, name)) if name in used_again else df

    board = day_tables(landed_by(feeds, day), day, models, store)["board"]
    served = serve_lines(board).select(F.lit(day).alias("as_of"), "*")
    return spark.read.parquet(io.keyed_publish(
        served, ["as_of", "player_id", "prop_type"], table_path(spark, *area, "board")))


def daily_backfill(spark: SparkSession, source_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Boards of every day from ``first`` to ``last``, all by the same models."""
    feeds, models = landed_feeds(spark, source_dir), load_models(ensure_models(spark, source_dir))
    feeds["game_logs"] = feeds["game_logs"].unionByName(read_table(spark, source_dir, "slate_game_logs"))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    boards = run_concurrently([lambda d=d: board_of_day(spark, source_dir, feeds, d, models) for d in days],
                              max_workers=4)
    return io.union_batches(*boards)


def run_daily_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The week that starts with the current day."""
    return daily_backfill(spark, source_dir, AS_OF, AS_OF + dt.timedelta(days=6))


def run_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_refresh(spark, source_dir)

