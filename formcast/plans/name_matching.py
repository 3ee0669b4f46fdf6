"""Proposals for quoted names that match no player or team exactly.

Two names within k edits of each other differ in at most k of k + 1 pieces, however
one of them is cut. So names are compared only if they share a piece near the same
place; the edit distance then decides.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.plans.markets import MarketInputs, unresolved_quotes
from formcast.session import source_key, table_path
from formcast.sources import io


@F.pandas_udf(T.StringType())
def without_marks(names: pd.Series) -> pd.Series:
    """Letters without their accents. Spark has no function that decomposes Unicode."""
    return names.map(lambda name: name if name is None else "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))


def folded_name(name: Column) -> Column:
    """A name without accents, case, full stops, extra white space and a last word
    such as Jr. or III."""
    plain = F.translate(F.lower(without_marks(name)), "đ.", "d")
    plain = F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
    return F.regexp_replace(plain, r" (jr|sr|ii|iii|iv)$", "")


def similar_names(asked: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """(value, id, distance) for the pairs of ``asked`` (value, name) and ``known``
    (id, name) whose names differ by at most ``max_edits`` single-character edits."""
    pieces = max_edits + 1
    size = F.length("name")

    def cut(i: int) -> Column:
        start = F.floor(size * i / pieces)
        return F.struct(F.lit(i).alias("piece"), size.alias("size"),
                        F.substring("name", start + 1, F.floor(size * (i + 1) / pieces) - start).alias("text"))

    # Every known name is cut into pieces; an asked one offers what could be a piece of a
    # name of its own length, give or take the edits, moved by as many characters at most.
    cuts = known.select("id", F.col("name").alias("known"), F.explode(F.array(*map(cut, range(pieces)))).alias("p")) \
        .select("id", "known", "p.*")
    lengths = F.explode(F.sequence(F.greatest(size - max_edits, F.lit(0)), size + max_edits)).alias("size")
    offers = asked.select("value", "name", lengths)
    offers = offers.select("value", "name", "size", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece"),
                           F.lit(max_edits).alias("k"))
    start = F.floor(F.col("size") * F.col("piece") / pieces)
    offers = offers.withColumns({"start": start, "wide": F.floor(F.col("size") * (F.col("piece") + 1) / pieces) - start})
    moved = F.explode(F.sequence(F.greatest(F.col("start") - max_edits, F.lit(0)), F.col("start") + max_edits))
    offers = offers.select("value", "name", "size", "piece", "wide", moved.alias("at")).select(
        "value", "name", "size", "piece", F.expr("substring(name, int(at) + 1, int(wide))").alias("text")).distinct()
    pairs = offers.join(cuts, ["piece", "size", "text"]).select("value", "id", "name", "known").distinct()
    return pairs.select("value", "id", F.levenshtein("name", "known").alias("distance")) \
        .where(F.col("distance") <= max_edits)


def name_proposals(unresolved: DataFrame, players: DataFrame, teams: DataFrame, max_edits: int = 2) -> DataFrame:
    """The players or teams that each unresolved name may mean, the likeliest first;
    one row with NULLs for a name without any."""
    known = {"player": players.select(F.col("player_id").alias("id"), F.col("player_name").alias("proposed_name")),
             "team": teams.select(F.col("team_id").alias("id"), F.col("full_name").alias("proposed_name"))}
    out = None
    for kind, names in known.items():
        names = names.where("proposed_name is not null").distinct()
        asked = unresolved.where(F.col("kind") == kind)
        near = similar_names(asked.where("value is not null").select("value", folded_name(F.col("value")).alias("name")),
                             names.select("id", folded_name(F.col("proposed_name")).alias("name")), max_edits)
        found = asked.join(near.groupBy("value", "id").agg(F.min("distance").alias("distance"))
                           .join(names, "id"), "value", "left")
        out = found if out is None else out.unionByName(found)
    closer = F.rank().over(Window.partitionBy("kind", "value").orderBy("distance"))
    return out.select("kind", "value", "n_quotes", F.col("id").alias("proposed_id"), "proposed_name", "distance",
                      F.when(F.col("distance").isNotNull(), closer).cast("int").alias("rank"))


def run_quote_name_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the proposals beside the quarantined names and return them."""
    market = MarketInputs(spark, source_dir)
    proposals = name_proposals(unresolved_quotes(market.quotes(), market.players, market.teams),
                               market.players, market.teams)
    return io.table_overwrite(proposals, table_path(spark, "quarantine", source_key(source_dir), "quote_names"))
