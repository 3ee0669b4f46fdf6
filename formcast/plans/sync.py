"""Changes that bring a published key-value table up to date.

Writing only what changed leaves the store readable all the time; dropping and
refilling it does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formcast.plans.board import SERVE_KEYS, serve_game_logs
from formcast.plans.current import current_game_logs, game_log_merge, next_fixtures
from formcast.plans.players import player_lookup
from formcast.session import source_key, table_path
from formcast.sources import io
from formcast.sources.tables import read_table


def item_changes(held: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What to do to a store that holds ``held`` so that it holds ``wanted``.

    ``action`` is ``put`` for a new or different item, with its columns, and
    ``delete`` for one that is gone, with NULLs. Each key has at most one row, so
    the rows can be applied in any order and more than once.
    """
    values = [c for c in wanted.columns if c not in keys]
    old = held.select(*keys, F.struct(*values).alias("old"))
    new = wanted.select(*keys, F.struct(*values).alias("new"))
    differs = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    action = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull() | differs, "put")
    return old.join(new, list(keys), "full").withColumn("action", action).where(
        F.col("action").isNotNull()).select(*keys, "action", "new.*")


def apply_changes(changes: DataFrame, writer: Callable[[list[Row]], None], batch_size: int = 25) -> None:
    """Pass the changes to ``writer`` on the executors, ``batch_size`` rows a call.

    A task that is repeated passes its rows again, which changes nothing.
    """
    def run(rows: Iterator[Row]) -> None:
        while batch := list(islice(rows, batch_size)):
            writer(batch)

    changes.foreachPartition(run)


def run_serving_store_sync(spark: SparkSession, source_dir: str,
                           writer: Callable[[list[Row]], None] | None = None) -> DataFrame:
    """Changes to the served game logs that the slate's results bring; stored,
    passed to ``writer`` if one is given, and returned."""
    responses = read_table(spark, source_dir, "stats_responses")
    landed = read_table(spark, source_dir, "game_logs")
    players, fixtures = player_lookup(responses), next_fixtures(responses)

    def items(batches: DataFrame) -> DataFrame:
        return serve_game_logs(current_game_logs(game_log_merge(batches), players, fixtures))

    changes = io.table_overwrite(
        item_changes(items(landed), items(landed.unionByName(read_table(spark, source_dir, "slate_game_logs"))),
                     SERVE_KEYS["serve_game_logs"]),
        table_path(spark, "serving", "changes", source_key(source_dir), "serve_game_logs"))
    if writer is not None:
        apply_changes(changes, writer)
    return changes
