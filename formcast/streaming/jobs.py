"""Structured Streaming jobs over landed files.

* ``game_log_stream_merge``: keeps the keyed (player, game) log table up to
  date as log batches land; the latest fetch wins, late rows still apply and
  an older version never replaces a newer one.
* ``odds_stream_latest_quotes``: keeps each event's newest odds payload as
  payloads land and serves its flat quotes; a late older fetch is ignored.

Both read the landing folder as a file stream and write each micro-batch,
reduced to its latest rows, to a folder of its own named by the batch id;
readers take the latest row per key over all of them. A batch that is run again
after a stop replaces its own folder only, so nothing is lost or doubled. Every
``COMPACT_EVERY`` batches the rows so far are reduced to one committed table,
which readers take in place of the batches in it. A table belongs to its
stream's progress folder: neither may be used with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import columns as C
from formcast.operators.selection import latest_by
from formcast.plans.current import GAME_KEY, MERGED_COLUMNS, game_log_merge
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.odds import flatten_odds
from formcast.sources.tables import GAME_LOGS, ODDS_PAYLOADS

BATCH = "batch"
COMPACT_EVERY = 50
EVENT_KEY = ["event_id"]


def _run(source: DataFrame, checkpoint: str, handle, available_now: bool):
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Store a micro-batch's rows; running it again gives the same folder."""
    rows.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def _compacted(target: str) -> str:
    return f"{target}_compacted"


def stored_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows of the last compaction and of all batches after it."""
    if not io.table_exists(spark, target):
        return None
    batches, version = spark.read.parquet(target), io.latest_published(spark, _compacted(target))
    if version is None:
        return batches
    done = spark.read.parquet(version)
    return done.unionByName(batches.where(F.col(BATCH) > done.agg(F.max(BATCH)).first()[0]))


def compact(spark: SparkSession, target: str, keys: list[str], newest: str = "fetched_at") -> None:
    """Reduce all batches stored so far to the latest row per key, by ``newest``."""
    rows = stored_rows(spark, target)
    last = rows.agg(F.max(BATCH)).first()[0] if rows else None
    if last is not None:
        columns = [c for c in rows.columns if c != BATCH]
        latest = latest_by(rows, keys, newest, [*columns, BATCH] if newest == BATCH else columns) \
            .select(*columns).withColumn(BATCH, F.lit(last))
        io.publish_version(spark, _compacted(target), latest)


def stored_game_logs(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of each game log that the stream has stored."""
    rows = stored_rows(spark, target)
    if rows is None:
        return game_log_merge(spark.createDataFrame([], GAME_LOGS))
    return latest_by(rows.drop(BATCH), GAME_KEY, "fetched_at").select(*MERGED_COLUMNS)


def stored_payloads(spark: SparkSession, target: str) -> DataFrame:
    """The newest payload of each event that the stream has stored."""
    rows = stored_rows(spark, target)
    if rows is None:
        return spark.createDataFrame([], ODDS_PAYLOADS)
    return latest_by(rows.drop(BATCH), EVENT_KEY, "fetched_at")


def start_game_log_merge(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the game-log upsert stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(GAME_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(game_log_merge(batch), target, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, target, GAME_KEY)

    return _run(source, checkpoint, handle, available_now)


def start_latest_odds(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the newest-payload-per-event stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(ODDS_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_by(batch, EVENT_KEY, "fetched_at"), target, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, target, EVENT_KEY)

    return _run(source, checkpoint, handle, available_now)


def latest_quotes(state: DataFrame) -> DataFrame:
    """Flat quotes of each event's newest payload."""
    flat = flatten_odds(state)
    return flat.select(
        "event_id", "fetched_at", F.col("bookmaker").alias("sportsbook_name"), "market",
        C.market_code("market").alias("type"), "player_name", "ou", "odds", "line")


def landing_glob(source_dir: str, name: str) -> str:
    """File-stream path of a landed table below a source folder. The stream reads
    a single file only by a pattern, so this is one that fits nothing else."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def run_game_log_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every landed log batch and return the keyed table."""
    state = table_path(spark, "streams", source_key(source_dir), "game_logs")
    target = f"{state}/table"
    query = start_game_log_merge(spark, landing_glob(source_dir, "game_logs"), target,
                                 f"{state}/progress")
    query.awaitTermination()
    return stored_game_logs(spark, target)


def run_odds_stream_latest_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every landed odds payload and return the newest quotes."""
    state = table_path(spark, "streams", source_key(source_dir), "odds")
    target = f"{state}/table"
    query = start_latest_odds(spark, landing_glob(source_dir, "odds_payloads"), target,
                              f"{state}/progress")
    query.awaitTermination()
    return latest_quotes(stored_payloads(spark, target))
