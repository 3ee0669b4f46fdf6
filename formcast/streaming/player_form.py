"""Each player's averages, kept up to date while game logs land.

Every micro-batch stores its logs, as the log stream does, and then works out the
figures of the players it holds from their stored games. Figures of other players
stay as they are. A late game takes its place by date, and the latest version of a
game counts whenever it arrives, because a player's games are ordered anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import latest_by
from formcast.operators.windows import recency_rank
from formcast.plans.current import GAME_KEY, MERGED_COLUMNS, game_log_merge
from formcast.session import source_key, table_path
from formcast.sources.tables import GAME_LOGS, PROPS
from formcast.streaming.jobs import BATCH, COMPACT_EVERY, _run, compact, stored_rows, write_batch

FORM_SCHEMA = "player_id bigint, games bigint, last_game date, " + ", ".join(
    f"{s}_{kind}_avg double" for s in PROPS for kind in ("5_game", "szn"))


def player_form(merged: DataFrame, n: int = 5) -> DataFrame:
    """Per player: games, the last one's date, and the means of the newest ``n`` games
    and of all of them. Logs whose date doesn't parse are left out."""
    dated = merged.withColumn("game_date", C.parse_game_date("game_date")).where(F.col("game_date").isNotNull())
    ranked = dated.withColumn("_recency", recency_rank(["player_id"], ["game_date", "game_id"]))
    return ranked.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"), F.max("game_date").alias("last_game"),
        *[c for s in PROPS for c in (F.avg(F.when(F.col("_recency") <= n, F.col(s))).alias(f"{s}_5_game_avg"),
                                     F.avg(s).alias(f"{s}_szn_avg"))])


def stored_form(spark: SparkSession, target: str) -> DataFrame:
    """The newest figures of each player that the stream has stored."""
    rows = stored_rows(spark, f"{target}/form")
    if rows is None:
        return spark.createDataFrame([], FORM_SCHEMA)
    return latest_by(rows, ["player_id"], BATCH).where("games > 0").drop(BATCH)


def start_player_form(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY):
    """Start the stream; returns the ``StreamingQuery``. A batch that is run again after
    a stop replaces what it has stored."""
    reader = spark.readStream.schema(GAME_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(game_log_merge(batch), f"{target}/games", batch_id)
        players = session.read.parquet(f"{target}/games/{BATCH}={batch_id}").select("player_id").distinct()
        stored = stored_rows(session, f"{target}/games").join(players, "player_id", "left_semi")
        games = latest_by(stored.drop(BATCH), GAME_KEY, "fetched_at").select(*MERGED_COLUMNS)
        # A player whose last dated game was corrected away gets a row without games.
        form = players.join(player_form(games), "player_id", "left").fillna(0, ["games"])
        write_batch(form, f"{target}/form", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(session, f"{target}/games", GAME_KEY)
            compact(session, f"{target}/form", ["player_id"], BATCH)

    return _run(reader.parquet(landing), checkpoint, handle, available_now)


def run_player_form_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process the landed logs of the season and of the slate, and return the figures."""
    state = table_path(spark, "streams", source_key(source_dir), "player_form")
    landing = f"{source_dir.rstrip('/')}/{{game_logs,slate_game_logs}}.parque[t]"
    start_player_form(spark, landing, f"{state}/table", f"{state}/progress").awaitTermination()
    return stored_form(spark, f"{state}/table")
