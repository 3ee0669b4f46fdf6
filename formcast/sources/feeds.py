"""Decoding of landed stats-feed responses.

A response holds result sets of positional rows (``rowSet``) named by a
``headers`` list. Decoding is a chain of ``posexplode`` calls on the
executors; fields are fetched by header name with ``get`` so a missing header
or a short row gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators.selection import latest_by


def answered(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Successful responses (status 200, payload present), of one endpoint."""
    ok = responses.where((F.col("status") == 200) & F.col("payload").isNotNull())
    if endpoint is not None:
        ok = ok.where(F.col("endpoint") == endpoint)
    return ok


def result_rows(responses: DataFrame) -> DataFrame:
    """Every successful response as long rows of (set, row, header, value).

    Values beyond the headers' length are ignored; a short row simply yields
    fewer positions. No deduplication across fetches.
    """
    sets = answered(responses).select(
        "endpoint", "request_key", "fetched_at",
        F.posexplode("payload.resultSets").alias("set_index", "rs"))
    rows = sets.select(
        "endpoint", "request_key", "fetched_at", "set_index",
        F.col("rs.headers").alias("headers"),
        F.posexplode("rs.rowSet").alias("row_index", "row"))
    cells = rows.select(
        "endpoint", "request_key", "fetched_at", "set_index", "row_index", "headers",
        F.posexplode("row").alias("pos", "value"))
    return cells.where(F.col("pos") < F.size("headers")).select(
        "endpoint", "request_key", "fetched_at",
        F.col("set_index").cast("int"), F.col("row_index").cast("int"),
        F.get(F.col("headers"), F.col("pos")).alias("header"), "value")


def latest_answers(responses: DataFrame, endpoint: str,
                   per: Sequence[str] = ("request_key",),
                   require_rows: bool = False) -> DataFrame:
    """The latest successful response of ``endpoint`` per ``per`` keys.

    Failed fetches and older answers never win. With ``require_rows`` a
    response must have at least one row in its first result set to count.
    """
    ok = answered(responses, endpoint)
    if require_rows:
        ok = ok.where(F.coalesce(F.size(F.get("payload.resultSets", 0)["rowSet"]), F.lit(0)) > 0)
    slim = ok.select("endpoint", "request_key", "fetched_at",
                     F.get("payload.resultSets", 0).alias("first_set"))
    return latest_by(slim, list(per), "fetched_at")


def first_set_rows(answers: DataFrame) -> DataFrame:
    """Rows of each answer's first result set, with the headers beside them."""
    return answers.select(
        "endpoint", "request_key", "fetched_at",
        F.col("first_set.headers").alias("headers"),
        F.explode("first_set.rowSet").alias("row"))


def field(name: str) -> Column:
    """Text of the column named ``name`` in a decoded row; NULL when absent."""
    return F.get(F.col("row"), (F.array_position("headers", F.lit(name)) - 1).cast("int"))


def at(position: int) -> Column:
    """Text at a fixed position of a decoded row; NULL when the row is short."""
    return F.get(F.col("row"), position)
