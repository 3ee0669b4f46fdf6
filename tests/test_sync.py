"""Changes of a served table bring the store up to date."""

from __future__ import annotations

import os
import tempfile

from formcast.plans.sync import apply_changes, item_changes, run_serving_store_sync

SCHEMA = "player_id string, date int, pts long, team string"


def test_changes_turn_held_items_into_wanted_ones(spark):
    held = [("1", 1, 10, "A"), ("1", 2, None, "A"), ("2", 1, 5, "B"), ("3", 1, 7, None)]
    wanted = [("1", 1, 11, "A"), ("1", 2, None, "A"), ("3", 1, 7, "C"), ("4", 1, None, None)]
    changes = item_changes(spark.createDataFrame(held, SCHEMA), spark.createDataFrame(wanted, SCHEMA),
                           ["player_id", "date"]).collect()
    assert sorted((r.player_id, r.action) for r in changes) == [("1", "put"), ("2", "delete"), ("3", "put"), ("4", "put")]
    store = {r[:2]: r for r in held}
    for r in changes + changes[::-1]:
        if r.action == "put":
            store[r.player_id, r.date] = (r.player_id, r.date, r.pts, r.team)
        else:
            store.pop((r.player_id, r.date), None)
    assert sorted(store.values(), key=str) == sorted(wanted, key=str)


def test_writer_gets_bounded_batches(spark):
    folder = tempfile.mkdtemp(prefix="formcast-sync-")

    def write(rows):
        handle, _ = tempfile.mkstemp(dir=folder, prefix=f"{len(rows)}-")
        os.close(handle)

    apply_changes(spark.range(70).repartition(1), write, batch_size=30)
    assert sorted(int(name.split("-")[0]) for name in os.listdir(folder)) == [10, 30, 30]


def test_slate_results_become_puts(spark, small_dir):
    changes = run_serving_store_sync(spark, small_dir)
    assert changes.where("date >= 20270109").count() > 0
    assert changes.count() == changes.select("player_id", "date").distinct().count()
