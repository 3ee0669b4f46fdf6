"""Player averages from a stream of game logs."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.plans.current import game_log_merge
from formcast.sources.tables import table_location
from formcast.streaming import player_form as P
from formcast.streaming.player_form_sql import PLAYER_FORM_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_full_computation_after_every_batch(spark, sf_dir, tmp_path, seed):
    logs = pa.concat_tables([pq.read_table(table_location(sf_dir, name)) for name in ("game_logs", "slate_game_logs")])
    order = list(range(logs.num_rows)) + list(range(0, logs.num_rows, 9))  # some rows land twice
    random.Random(seed).shuffle(order)
    landing, target, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")
    landing.mkdir()
    for n, part in enumerate((order[:90], order[90:140], order[140:])):
        pq.write_table(logs.take(part), landing / f"part-{n}.parquet")
        P.start_player_form(spark, str(landing), target, progress, compact_every=2).awaitTermination()
        arrived = spark.read.parquet(str(landing))
        want = P.player_form(game_log_merge(arrived)).collect()
        got = P.stored_form(spark, target).select(*P.player_form(game_log_merge(arrived)).columns).collect()
        assert sorted(got, key=str) == sorted(want, key=str) and len(got) > 5
        written = spark.read.parquet(f"{target}/form/batch={n}")
        batch = {i for i in logs.take(part).column("Player_ID").to_pylist() if i is not None}
        assert {r.player_id for r in written.collect()} == batch  # nobody else's figures


def test_stream_over_landed_tables_equals_sql(spark, sf_dir, duck):
    for _ in range(2):  # a restart finds nothing new
        assert_same(P.run_player_form_stream(spark, sf_dir), duck, PLAYER_FORM_SQL)
