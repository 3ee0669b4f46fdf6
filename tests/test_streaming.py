"""Streaming upserts: batches landing in any order give the batch result;
a restart reprocesses nothing; a late older fetch never wins."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formcast.plans.current import game_log_merge
from formcast.sources.tables import read_table, table_location
from formcast.streaming import jobs


def _land(src_path: str, folder, n: int) -> list[str]:
    """Cut one landed table into ``n`` files, newest rows first, so later
    files carry older fetches."""
    table = pq.read_table(src_path)
    order = sorted(range(table.num_rows), key=lambda i: table.column("fetched_at")[i].as_py(),
                   reverse=True)
    table = table.take(order)
    step = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = str(folder / f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_game_log_stream_equals_batch_merge(spark, sf_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(table_location(sf_dir, "game_logs"), landing, 5)
    target, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    q = jobs.start_game_log_merge(spark, str(landing), target, progress,
                                  max_files_per_trigger=1)
    q.awaitTermination()
    got = jobs.stored_game_logs(spark, target)
    want = game_log_merge(read_table(spark, sf_dir, "game_logs"))
    assert sorted(got.collect()) == sorted(want.collect())
    # Restart: nothing new landed, so nothing changes.
    q = jobs.start_game_log_merge(spark, str(landing), target, progress)
    q.awaitTermination()
    assert jobs.stored_game_logs(spark, target).count() == want.count()
    # A batch that is run again after a stop replaces itself.
    stored = spark.read.parquet(f"{target}/batch=2")
    jobs.write_batch(spark.createDataFrame(stored.collect(), stored.schema), target, 2)
    assert sorted(jobs.stored_game_logs(spark, target).collect()) == sorted(want.collect())


def test_odds_stream_ignores_late_older_fetch(spark, sf_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(table_location(sf_dir, "odds_payloads"), landing, 4)
    target, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    q = jobs.start_latest_odds(spark, str(landing), target, progress,
                               max_files_per_trigger=1)
    q.awaitTermination()
    got = jobs.latest_quotes(jobs.stored_payloads(spark, target))
    payloads = read_table(spark, sf_dir, "odds_payloads")
    latest = payloads.groupBy("event_id").agg(F.max("fetched_at").alias("fetched_at"))
    want = jobs.latest_quotes(payloads.join(latest, ["event_id", "fetched_at"]))
    assert sorted(got.collect()) == sorted(want.collect())


def test_compaction_keeps_the_table_and_later_batches(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(table_location(small_dir, "game_logs"), landing, 5)
    target, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    jobs.start_game_log_merge(spark, str(landing), target, progress, max_files_per_trigger=1,
                              compact_every=2).awaitTermination()
    want = game_log_merge(read_table(spark, small_dir, "game_logs"))
    assert sorted(jobs.stored_game_logs(spark, target).collect()) == sorted(want.collect())
    # Four of the five batches are in the compacted table, so the fifth alone is read beside it.
    batches = {r[0] for r in jobs.stored_rows(spark, target).select("batch").distinct().collect()}
    assert batches == {3, 4}


def test_nothing_landed_gives_empty_tables(spark, tmp_path):
    assert jobs.stored_game_logs(spark, str(tmp_path / "none")).count() == 0
    assert jobs.latest_quotes(jobs.stored_payloads(spark, str(tmp_path / "none"))).count() == 0
