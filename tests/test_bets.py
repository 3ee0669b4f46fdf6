"""Settled lines and the chances of bets."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from formcast.plans import settlement as S
from formcast.plans.features import SPECS
from formcast.plans.settlement_sql import CLOSING_LINE_SETTLEMENT_SQL
from formcast.sources import io
from formcast.sources.tables import ODDS_PAYLOADS
from tests.compare import assert_same


def test_settlement_equals_sql(spark, duck, sf_dir):
    settled = S.run_closing_line_settlement(spark, sf_dir)
    assert_same(settled, duck, CLOSING_LINE_SETTLEMENT_SQL)
    assert {"won", "lost", "void"} <= {r.result for r in settled.select("result").distinct().collect()}


def test_only_the_last_fetch_before_tip_off_counts(spark):
    # Made-up prices of one event; the game begins at 01:30 UTC, the evening before in local time.
    def fetch(hour, odds, names=("A",)):
        outcomes = [(name, "Over", odds, 10.5) for name in names] * 2 + [("A", "Yes", 3.0, None)]
        books = [("book", "Book", None, [("player_points", None, outcomes), ("player_threes", None, outcomes)])]
        return ("e1", dt.datetime(2027, 1, 10, hour, tzinfo=dt.timezone.utc),
                ("e1", "2027-01-10T01:30:00Z", "X", "Y", books))

    payloads = spark.createDataFrame([fetch(0, 1.5, ("A", "B")), fetch(1, 1.9, ("A", "C", "D")), fetch(2, 9.0)],
                                     ODDS_PAYLOADS)
    players = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "D")], "player_id long, player_name string")
    lines = S.closing_lines(payloads, players)
    assert sorted((r.player_id, r.odds, r.game_date) for r in lines.collect()) == [
        (1, 1.9, dt.date(2027, 1, 9)), (3, 1.9, dt.date(2027, 1, 9))]


def test_a_batch_replaces_itself(spark, tmp_path):
    target = str(tmp_path / "log")
    io.append_batch(spark.range(3), target, "day", "2027-01-01")
    io.append_batch(spark.range(5), target, "day", "2027-01-02")
    assert io.append_batch(spark.range(2), target, "day", "2027-01-01").count() == 2
    assert spark.read.parquet(target).count() == 7
