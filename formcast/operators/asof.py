"""As-of join: each row with what was known just before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: dict[str, str], left_time: str, right_time: str,
               same_time: bool = False) -> DataFrame:
    """``left`` with the other columns of the latest earlier row of ``right`` whose
    keys are equal; NULLs where there is none.

    ``keys`` maps columns of ``left`` to columns of ``right``. With ``same_time``, a
    row of the same time counts as earlier. If several rows share keys and time, the
    greatest one by its other columns is taken.

    The search runs over the distinct keys and times of both sides, a row each, and
    its result goes back to ``left`` by an equality join. So a key with a large
    share of the rows is no group that one task has to hold.
    """
    values = [c for c in right.columns if c not in (*keys.values(), right_time)]
    names = [f"_key{i}" for i in range(len(keys))]
    known = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(c).alias(n) for n, c in zip(names, keys.values())], F.col(right_time).alias("_time"),
        F.struct(*values).alias("_known")).groupBy(*names, "_time").agg(F.max("_known").alias("_known"))
    asked = left.select(*[F.col(c).alias(n) for n, c in zip(names, keys)], F.col(left_time).alias("_time")).distinct()
    events = known.withColumn("_asks", F.lit(False)).unionByName(
        asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    order = F.col("_asks") if same_time else ~F.col("_asks")
    earlier = Window.partitionBy(*names).orderBy("_time", order).rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("_found", F.last("_known", ignorenulls=True).over(earlier)).where("_asks") \
        .select(*names, "_time", "_found")
    matches = F.col(left_time) == F.col("_time")
    for name, column in zip(names, keys):
        matches = matches & (F.col(column) == F.col(name))
    return left.join(found, matches, "left").select(*[left[c] for c in left.columns],
                                                    *[F.col(f"_found.{c}").alias(c) for c in values])
