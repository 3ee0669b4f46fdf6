"""The whole daily job and the holdout evaluation on real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formcast.plans import board, daily, markets
from formcast.sources import io


def test_daily_refresh_publishes_served_lines(spark, small_dir):
    served = daily.daily_refresh(spark, small_dir)
    stand_in = board.serve_lines(board.stand_in_board(spark, small_dir))
    assert served.columns == stand_in.columns
    assert dict(served.dtypes) == dict(stand_in.dtypes)
    io.assert_unique(served, ["player_id", "prop_type"])
    rest = [c for c in served.columns if c != "prediction"]
    assert sorted(served.select(rest).collect()) == sorted(stand_in.select(rest).collect())
    # A player without a fixture has no prediction; others are scored.
    unscheduled = served.where(F.col("date").isNull() & F.col("prediction").isNotNull()).count()
    assert unscheduled == 0
    assert served.where(F.col("prediction").isNotNull()).count() > 0
    # A rerun with the same input publishes the same table.
    first = sorted(served.collect())
    again = daily.daily_refresh(spark, small_dir)
    assert sorted(again.collect()) == first
    # Scoring only quoted props keeps every row but predicts only quoted ones.
    quoted = {(str(r.player_id), r.type) for r in
              markets.MarketInputs(spark, small_dir).best().select("player_id", "type").collect()}
    only = daily.daily_refresh(spark, small_dir, quoted_only=True)
    scored = {(r.player_id, r.prop_type) for r in only.where("prediction IS NOT NULL").collect()}
    assert scored and scored <= quoted


def test_backfilled_day_sees_only_what_had_landed(spark, small_dir):
    first, second = dt.date(2027, 1, 9), dt.date(2027, 1, 10)
    week = sorted(daily.daily_backfill(spark, small_dir, first, second).collect(), key=str)
    alone = sorted(daily.daily_backfill(spark, small_dir, second, second).collect(), key=str)
    assert [r for r in week if r.as_of == second] == alone
    # The first day had no results of the slate yet, as the daily job itself.
    served = daily.daily_refresh(spark, small_dir, first)
    assert [r[1:] for r in week if r.as_of == first] == sorted(map(tuple, served.collect()), key=str)
    # Served dates never lie before their day.
    assert all(r.date is None or r.date >= int(r.as_of.strftime("%Y%m%d")) for r in week)
