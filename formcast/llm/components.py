"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); the root is
    the smallest node of the component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links itself and its
    smaller neighbours to the smallest. Components of any shape become stars
    in a number of rounds that grows with the logarithm of their size. All
    steps are joins and aggregates with partial sums, so a node that a third
    of all others link to is no group held in one task.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(nearest.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        links = stage(small, "links")
