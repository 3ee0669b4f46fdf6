"""Window building blocks for per-entity time series.

A player's games form an irregular series; frames count rows, not days. All
averages of one partitioning are emitted in one ``select`` so Catalyst plans a
single exchange and sort for them, however many statistics are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def prior_average_columns(stats: Sequence[str], window: Window, n: int = 5,
                          recent_suffix: str = "_5_game_avg",
                          expanding_suffix: str = "_szn_avg") -> list[Column]:
    """Means of up to ``n`` earlier rows and of all earlier rows, per stat.

    A NULL value takes a slot in the ``n``-row frame but is not averaged; the
    first row of a partition has no earlier rows and gets NULL. Only rows
    before the current one are read, so a game's own statistics never leak
    into its features.
    """
    recent = window.rowsBetween(-n, -1)
    expanding = window.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for s in stats:
        cols.append(F.avg(s).over(recent).alias(f"{s}{recent_suffix}"))
        cols.append(F.avg(s).over(expanding).alias(f"{s}{expanding_suffix}"))
    return cols


def played_day_before(keys: Sequence[str], day: Column | str) -> Column:
    """1 when the same entity has another row exactly one day earlier. ``day`` is a
    day number, as of ``unix_date``.

    A range frame over the day number looks at that single earlier day, so
    rows sharing a date (namesakes, double headers) cannot hide it the way a
    plain ``lag`` would.
    """
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-1, -1)
    return F.when(F.count(F.lit(1)).over(w) > 0, 1).otherwise(0).cast("int")


def recency_rank(keys: Sequence[str], order_desc: Sequence[str]) -> Column:
    """1 for an entity's newest row, 2 for the one before, and so on."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return F.row_number().over(w)


def last_n(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str], n: int,
           rank_name: str = "recency") -> DataFrame:
    """The newest ``n`` rows of every entity (all rows if fewer).

    The filter sits directly on the rank so Spark plans a per-partition
    group limit before the exchange.
    """
    return df.withColumn(rank_name, recency_rank(keys, order_desc)).where(
        F.col(rank_name) <= n)
