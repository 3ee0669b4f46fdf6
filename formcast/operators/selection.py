"""Pick one row per key by an ordering, as an aggregate.

``row_number() = 1`` needs every row of a key in one task; ``min_by`` over a
struct is an ordinary aggregate with a map-side partial step, so a key that
holds a large share of the rows is reduced before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: str | Column) -> list[Column]:
    """Ascending sort key with NULLs last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def desc_num(c: str | Column) -> list[Column]:
    """Descending sort key for a number, NULLs last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -c]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    ``order`` is a flat list of sort-key columns (see ``asc`` / ``desc_num``);
    ties on the whole order keep an arbitrary row, so callers end ``order``
    with enough columns to make it total where that matters.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_by(df: DataFrame, keys: Sequence[str], ts: str = "fetched_at",
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one with the latest ``ts``.

    The rest of the row breaks ties, so the choice never depends on input
    order or partitioning.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    rest = [c for c in columns if c != ts]
    ordered = F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(ordered).alias("_row"))
    return picked.select(*keys, F.col("_row._ts").alias(ts),
                         *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*keys, *columns)
